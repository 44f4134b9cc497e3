"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and
store one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of the matching
languages. Hits are counted per text and language, then corrected for each filter's false positive
rate; otherwise unknown text would be assigned to the language with the most saturated filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc

from chainlog.llm.batches import (
    Terms,
    map_batches,
    map_text,
    slice_batches,
    split_words,
)
from chainlog.operators.groups import derive_columns, aggregate_by_key
from chainlog.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_SIZES = (2, 4)

# An n-gram's slot indices are three bit fields of its 64-bit hash.
_SLOT_BITS = 20
_SLOT_SHIFTS = (4, 24, 44)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``. Language ``i`` uses bit ``i % 8`` of each slot in ``planes[i // 8]``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top-scoring language and its n-gram hit rate, corrected for false positives."""
        words = split_words(texts)
        ngrams, vocab_indices = _hash_letter_ngrams(words)
        ngram_counts = words.totals(
            np.bincount(vocab_indices, minlength=len(words.vocabulary))
        )
        best_indices = np.zeros(len(texts), np.int64)
        best_scores = np.zeros(len(texts))
        for lang_index, hit_mask in enumerate(self._members(ngrams)):
            hits = words.totals(
                np.bincount(vocab_indices[hit_mask], minlength=len(words.vocabulary))
            )
            fp_rate = self.false_positive_rates[lang_index]
            scores = (hits / np.maximum(ngram_counts, 1) - fp_rate) / (1 - fp_rate)
            best_indices[scores > best_scores] = lang_index
            best_scores = np.maximum(best_scores, scores)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(ngram_counts > 0, best_indices, len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [predictions, best_scores], ["lang_pred", "score"]
        )

    def _members(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one boolean mask per language, marking the n-grams that match its Bloom filter."""
        slots = [
            (ngrams.view(np.int64) >> shift) & (2**_SLOT_BITS - 1)
            for shift in _SLOT_SHIFTS
        ]
        for plane_index, plane in enumerate(self.planes):
            masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
            for bit in range(min(8, len(self.languages) - 8 * plane_index)):
                yield (masks >> bit & 1).view(bool)


def train_language_filters(
    docs: DataFrame, min_frequency: float = 1e-5, min_ratio: float = 0.2
) -> LanguageFilters:
    """Train the Bloom filters on every ``text`` with a non-null ``lang``. Rows are not deduplicated.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_frequency``, which caps
    the filter at ``1 / min_frequency`` n-grams, and at least ``min_ratio`` times its maximum across languages,
    which excludes quoted foreign text. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.where("lang IS NOT NULL").select("lang", "text")
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang STRING, gram BIGINT, uses BIGINT"
    )
    ngram_counts = materialize(
        aggregate_by_key(partial_counts, ["lang", "gram"], uses="sum(uses)")
    )
    lang_totals = aggregate_by_key(ngram_counts, ["lang"], volume="sum(uses)").orderBy(
        desc("volume"), "lang"
    )
    totals_table = lang_totals.limit(MAX_LANGUAGES + 1).toArrow()
    if len(totals_table) > MAX_LANGUAGES:
        raise ValueError(f"the filters hold at most {MAX_LANGUAGES} languages")
    languages = tuple(totals_table["lang"].to_pylist())

    lang_totals = broadcast(docs.sparkSession.createDataFrame(totals_table))
    frequencies = derive_columns(
        ngram_counts.join(lang_totals, "lang"), share="uses / volume"
    )
    frequent_ngrams = derive_columns(
        frequencies.where(f"share >= {min_frequency}"),
        highest="max(share) OVER (PARTITION BY gram)",
    )
    slot_exprs = ", ".join(
        f"CAST(shiftright(gram, {shift}) & {2**_SLOT_BITS - 1} AS INT)"
        for shift in _SLOT_SHIFTS
    )
    selected_ngrams = frequent_ngrams.where(f"share >= {min_ratio} * highest")
    filters = aggregate_by_key(
        derive_columns(selected_ngrams, slot=f"explode(array({slot_exprs}))"),
        ["lang"],
        slots="collect_set(slot)",
    ).toArrow()

    planes = np.zeros((-(-len(languages) // 8), 2**_SLOT_BITS), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, slots in zip(
        filters["lang"].to_pylist(), filters["slots"], strict=True
    ):
        lang_index = languages.index(language)
        planes[lang_index // 8, slots.values.to_numpy()] |= 1 << lang_index % 8
        fp_rates[lang_index] = (len(slots) / 2**_SLOT_BITS) ** len(_SLOT_SHIFTS)
    return LanguageFilters(languages, planes, fp_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` (0 to 1) columns, computed from the full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if no language was trained.
    Ties go to the language with the most training text. Each row is scored independently, including duplicates.
    """
    prediction = _predict_language(docs, filters)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose ``identify_languages`` score exceeds ``min_score``, leaving their columns unchanged."""
    return docs.where(_predict_language(docs, filters)["score"] > min_score)


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    return map_text(docs, filters.identify, "lang_pred STRING, score DOUBLE")


def _letter_code(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _hash_letter_ngrams(words: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary's n-gram hashes and the vocabulary index of each.

    N-grams consist of lowercase letters, with an optional boundary at either end. Any non-letter is a boundary.
    """
    char_codes, offsets = words.spelling(_letter_code)
    char_to_vocab = np.repeat(
        np.arange(len(words.vocabulary), dtype=np.int32), np.diff(offsets)
    )
    ngrams, vocab_indices = [], []
    for size in NGRAM_SIZES:
        is_letter = [
            char_codes[shift : max(len(char_codes) - size + 1, 0) + shift] > 0
            for shift in range(size)
        ]
        starts = np.flatnonzero(
            np.logical_and.reduce([np.logical_or.reduce(is_letter), *is_letter[1:-1]])
        )
        hashes = np.full(len(starts), size, np.uint64)
        for shift in range(size):
            hashes += char_codes[shift:][starts]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        ngrams.append(hashes)
        vocab_indices.append(char_to_vocab[starts])
    return np.concatenate(ngrams), np.concatenate(vocab_indices)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for sub_batch in slice_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                words = split_words(sub_batch["text"])
                ngrams, vocab_indices = _hash_letter_ngrams(words)
                counts = np.bincount(words.codes, minlength=len(words.vocabulary))[
                    vocab_indices
                ]
                ngram_counts = pa.table({"gram": ngrams.view(np.int64), "uses": counts})
                totals = ngram_counts.group_by("gram", use_threads=False).aggregate(
                    [("uses", "sum")]
                )
                columns = {
                    "lang": pa.repeat(language, len(totals)),
                    "gram": totals["gram"],
                    "uses": totals["uses_sum"],
                }
                yield from pa.table(columns).to_batches()
