"""Quality rules with cutoffs calibrated to give a statistical bound on the false rejection rate.

A rule rejects a document if its metric, a ratio from 0 to 1, exceeds a cutoff. The rules are fixed
in advance, so all labelled documents serve as a holdout set. For each stratum and rule, a cutoff is
*certified* if an exact binomial test shows that it stays within the rule's share of the false rejection
budget. Rejections increase monotonically as the cutoff falls, so one rule's cutoffs form a fixed-sequence
test and need no correction; the significance level is divided by strata times rules (Bonferroni). All certified
cutoffs then hold simultaneously, and the one with the fewest holdout errors is used.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from chainlog.functions.expressions import text_literal
from chainlog.llm.expressions import WORD_PATTERN, null_safe_key, words
from chainlog.operators.groups import (
    derive_columns,
    lookup,
    salted_lookup,
    aggregate_by_key,
)
from chainlog.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
QUALITY_METRICS = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repetition": "try_divide(n_repeat_words, n_words)",
}

# Cutoffs are multiples of 1 / _CUTOFF_STEPS.
_CUTOFF_STEPS = 1000


@dataclass(frozen=True)
class RiskPolicy:
    """Caps each stratum's combined false rejection rate at ``max_false_rejection``, with probability ``confidence``.

    The rate is measured over good documents that pass the base rules. ``measures`` maps each rule to a SQL
    expression over the columns of ``compute_quality_signals``.
    """

    max_false_rejection: float = 0.1
    confidence: float = 0.95
    measures: Mapping[str, str] = field(default_factory=QUALITY_METRICS.copy)


def compute_quality_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each row's ``doc_id``, the value of the ``stratum`` SQL expression, and signals from its full ``text``.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_lines`` and ``n_dup_lines``: lines containing a word, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence
    - ``base_failed``: whether the text is too short or too repetitive

    Null or empty text has zero counts and fails. Repeats are detected by sorting, which scales to long texts.
    """
    texts = docs.selectExpr(
        "doc_id", f"{null_safe_key(stratum)} AS stratum", "coalesce(text, '') AS text"
    )
    tokenized = derive_columns(
        texts,
        words=words("text"),
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})",
    )
    tokenized = _with_repeated_trigrams(tokenized)
    repeated_positions = (
        "flatten(transform(repeated_runs, start -> array(start, start + 1, start + 2)))"
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "length(text) - length(regexp_replace(text, '[#*$%&|<>]+', ''))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct({repeated_positions}))",
    }
    signals = tokenized.selectExpr(
        "doc_id",
        "stratum",
        *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
    )
    is_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return derive_columns(
        signals, base_failed=f"n_words < {MIN_WORDS} OR {is_repetitive}"
    )


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Calibrate a ``cutoff`` per ``stratum`` and ``rule`` from all documents with a ``quality`` label of 0 or 1.

    Also returns the stratum's count of ``good`` documents and how many a rule is ``allowed`` to reject. A
    document is good if any of its labels is 1. Ties in accuracy go to the most permissive cutoff, so a rule
    that rejects no bad documents is omitted, as is a stratum with too few labels to certify a cutoff.
    """
    doc_labels = aggregate_by_key(
        labels.where("quality IN (0, 1)"), ["doc_id"], is_good="max(quality) = 1"
    )
    holdout = signals.where("NOT base_failed").join(doc_labels, "doc_id")
    binned = holdout.selectExpr(
        "stratum", "is_good", f"explode({_min_passing_cutoffs(policy)}) AS (rule, step)"
    )
    histogram = aggregate_by_key(
        binned,
        ["stratum", "rule", "step"],
        goods="count_if(is_good)",
        bads="count_if(NOT is_good)",
    )
    descending_window = "OVER (PARTITION BY stratum, rule ORDER BY step DESC)"
    candidates = derive_columns(
        histogram,
        lost=f"sum(goods) {descending_window}",
        caught=f"sum(bads) {descending_window}",
        good="sum(goods) OVER (PARTITION BY stratum, rule)",
        cut=f"(step - 1 + lead(step, 1, 0) {descending_window}) DIV 2",
    )
    candidates = materialize(candidates)
    n_tests = max(candidates.select("stratum", "rule").distinct().count(), 1)
    risk = policy.max_false_rejection / len(policy.measures)
    bounds = compute_allowed_failures(
        candidates.selectExpr("good AS trials"), risk, (1 - policy.confidence) / n_tests
    )
    certified = lookup(
        candidates, bounds.withColumnRenamed("trials", "good"), ["good"]
    ).where("lost <= allowed")
    eligible_cutoffs = certified.where("step > 0 AND caught > lost")
    best_cutoff = f"max(struct(caught - lost, cut)).cut / {_CUTOFF_STEPS}"
    return aggregate_by_key(
        eligible_cutoffs, ["stratum", "rule", "good", "allowed"], cutoff=best_cutoff
    )


def compute_allowed_failures(
    samples: DataFrame, risk: float, alpha: float
) -> DataFrame:
    """Return, per number of ``trials``, the maximum ``allowed`` failures that certify a failure rate below ``risk``.

    This is the largest k with P(Binomial(trials, risk) <= k) <= alpha; the row is omitted if no such k exists.
    The CDF is accumulated from the ratios of consecutive terms. Terms further than twelve standard
    deviations plus fifty from the mean sum to less than 1e-30 and are skipped.
    """
    mean = f"trials * {risk}D"
    half_width = f"(12 * sqrt(trials * {risk * (1 - risk)}D) + 50)"
    outcomes = f"explode(sequence(greatest(floor({mean} - {half_width}), 0), least(ceil({mean} + {half_width}), trials)))"
    terms = (
        samples.select("trials")
        .distinct()
        .selectExpr("trials", f"{outcomes} AS failures")
    )
    log_ratio = f"if(failures = 0, 0, ln((trials - failures + 1) / failures * {risk / (1 - risk)}D))"
    running_window = "OVER (PARTITION BY trials ORDER BY failures)"
    full_window = "OVER (PARTITION BY trials)"
    terms = derive_columns(terms, log_weight=f"sum({log_ratio}) {running_window}")
    terms = derive_columns(
        terms, weight=f"exp(log_weight - max(log_weight) {full_window})"
    )
    cdf = derive_columns(
        terms, tail=f"sum(weight) {running_window} / sum(weight) {full_window}"
    )
    return aggregate_by_key(
        cdf.where(f"tail <= {alpha}D"), ["trials"], allowed="max(failures)"
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Return the signals from ``compute_quality_signals`` with sorted ``broken_rules`` and a ``kept`` flag.

    A row is kept if it passes the base rules and every calibrated rule. A metric equal to its cutoff passes.
    Null is its own stratum, and a stratum without cutoffs uses only the base rules. Rows with null or duplicate
    ids are evaluated independently. Empty input returns no rows, and other columns are ignored. Texts are
    read once and never shuffled.
    """
    signals = materialize(compute_quality_signals(docs, stratum))
    cutoff_map = (
        f"map_from_entries(collect_list(struct(rule, round(cutoff * {_CUTOFF_STEPS}))))"
    )
    cutoffs = materialize(
        aggregate_by_key(
            calibrate_cutoffs(signals, labels, policy), ["stratum"], limits=cutoff_map
        )
    )
    violations = f"map_filter({_min_passing_cutoffs(policy)}, (rule, step) -> step > try_element_at(limits, rule))"
    evaluated = salted_lookup(signals, cutoffs, ["stratum"], "doc_id", "left")
    evaluated = derive_columns(
        evaluated, broken_rules=f"sort_array(map_keys({violations}))"
    ).drop("limits", "stratum")
    return derive_columns(evaluated, kept="NOT base_failed AND size(broken_rules) = 0")


def _with_repeated_trigrams(tokenized: DataFrame) -> DataFrame:
    """Add ``repeated_runs``, the start positions in ``words`` of trigrams that occur more than once.

    Integers sort much faster than strings, so each trigram is first packed into one, with its hash in the high
    bits and its position in the low bits. Only trigrams that share a hash are then compared as text.
    """

    def filter_duplicates(column: str, key: Callable[[str], str]) -> str:
        adjacent_keys = ", ".join(
            key(f"get({column}, rank {offset})") for offset in ("- 1", "+ 1")
        )
        return f"filter({column}, (item, rank) -> {key('item')} IN ({adjacent_keys}))"

    trigram = "words[place], words[place + 1], words[place + 2]"
    packed_keys = f"transform(slice(words, 3, size(words)), (third, place) -> shiftleft(xxhash64({trigram}), 32) | place)"
    candidate_positions = f"transform({filter_duplicates('tags', 'shiftright({}, 32)'.format)}, tag -> int(tag & {2**31 - 1}))"
    phrases = f"transform({candidate_positions}, place -> struct(concat_ws(' ', {trigram}) AS phrase, place AS start))"
    with_phrases = derive_columns(
        derive_columns(tokenized, tags=f"sort_array({packed_keys})"),
        phrases=f"sort_array({phrases})",
    )
    return derive_columns(
        with_phrases,
        repeated_runs=f"{filter_duplicates('phrases', '{}.phrase'.format)}.start",
    )


def _min_passing_cutoffs(policy: RiskPolicy) -> str:
    """Build a SQL map from each rule to the lowest cutoff, in steps, that a document passes."""
    entries = (
        f"{text_literal(rule)}, ceil(least(greatest({metric}, 0), 1) * {_CUTOFF_STEPS})"
        for rule, metric in policy.measures.items()
    )
    return f"map({', '.join(entries)})"
