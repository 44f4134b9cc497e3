"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and applies one operator to a full table in that directory.

The ``.sql`` files next to this module are independent DuckDB reference implementations of some of the jobs.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from chainlog.llm.boilerplate import drop_boilerplate
from chainlog.llm.expressions import word_count
from chainlog.llm.jaccard_join import ShingleJoin
from chainlog.llm.language_id import identify_languages, train_language_filters
from chainlog.llm.license_scan import scan_licenses
from chainlog.llm.mixing import assign_round_robin_weights, mix_sources
from chainlog.llm.neighbours import nearest_neighbours
from chainlog.llm.packing import SequenceLimits, pack_pieces
from chainlog.llm.quality_classifier import (
    add_text_statistics,
    score_quality,
    train_quality_model,
)
from chainlog.llm.quality_rules import apply_quality_rules
from chainlog.llm.secret_scan import BASE_RULES, find_secrets
from chainlog.llm.tables import read_corpus
from chainlog.llm.tokens import tokenize_into_chunks, tokenizer_path
from chainlog.operators.groups import derive_columns
from chainlog.workspace import materialize

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LIMITS = SequenceLimits(tokens=4096)


def get_reference_sql(job_name: str) -> str:
    """Return a job's reference SQL, which expects views named after the corpus tables."""
    return (files(__package__) / f"{job_name}.sql").read_text(encoding="utf-8")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with 20% of the labels held out, then score every document."""
    holdout_expr = _in_fold(0, of=5)
    features = materialize(
        add_text_statistics(read_corpus(spark, data_dir)).select("doc_id", "statistics")
    )
    model = train_quality_model(
        features, read_corpus(spark, data_dir, "labels").where(f"NOT {holdout_expr}")
    )
    prediction_expr = f"CAST(score >= {MIN_QUALITY_SCORE}D AS INT) AS predicted"
    return score_quality(features, model).selectExpr(
        "doc_id", f"{holdout_expr} AS held_out", "score", prediction_expr
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language filters with 25% of the documents held out, then predict every document's language."""
    docs = derive_columns(read_corpus(spark, data_dir), held_out=_in_fold(2, of=4))
    filters = train_language_filters(docs.where("NOT held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that match all or part of each document."""
    return scan_licenses(read_corpus(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return ShingleJoin(read_corpus(spark, data_dir)).groups()


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-site boilerplate lines from every document, using ``source`` as the site."""
    cleaned = drop_boilerplate(read_corpus(spark, data_dir), count_as="n_dropped_lines")
    return cleaned.select("doc_id", "source", "text", "n_dropped_lines")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with per-kind counts and a span digest for the base rules."""
    kinds = [rule.kind for rule in BASE_RULES]
    count_exprs = [
        f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    ]
    base_spans_expr = f"filter(secrets, span -> span.kind IN {tuple(kinds)})"
    return find_secrets(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({_format_spans(base_spans_expr)}, 256) AS base_sha256",
        f"{_format_spans('secrets')} AS spans",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences."""
    return build_packing_manifest(read_corpus(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a checksum to avoid shuffling tokens."""
    chunks = tokenize_into_chunks(
        docs, tokenizer_path(TOKENIZER), END_ID, SEQUENCE_LIMITS.tokens
    )
    return pack_pieces(
        derive_columns(chunks, ids_crc32="crc32(ids)").drop("ids"), SEQUENCE_LIMITS
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the label-validated rules for its language."""
    results = apply_quality_rules(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "broken_rules")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    doc_sizes = materialize(
        read_corpus(spark, data_dir).selectExpr(
            "doc_id", "source", f"{word_count('text')} AS size"
        )
    )
    mix = mix_sources(
        doc_sizes,
        assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_EPOCHS,
        size="size",
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _in_fold(fold: int, of: int) -> str:
    return f"(crc32(CAST(doc_id AS STRING)) % {of} = {fold})"


def _format_spans(spans_expr: str) -> str:
    return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
