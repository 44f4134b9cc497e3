"""Pipeline that turns a table of documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the document schema. Stage outputs are materialized as Parquet tables in ``spark.checkpoint.dir``,
with at most two existing at a time.
"""

from pyspark.sql import DataFrame, SparkSession

from chainlog.llm.boilerplate import drop_boilerplate
from chainlog.llm.jaccard_join import drop_near_duplicates
from chainlog.llm.jobs import (
    MAX_EPOCHS,
    MIX_VOLUME,
    SOURCE_WEIGHTS,
    build_packing_manifest,
)
from chainlog.llm.language_id import filter_by_language_score, train_language_filters
from chainlog.llm.mixing import assign_round_robin_weights, build_mixed_corpus
from chainlog.llm.tables import read_corpus
from chainlog.operators.groups import derive_columns
from chainlog.workspace import materialize, drop_scratch_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on rows with a ``lang`` label, and drop rows whose text matches none of the languages.

    Null, empty and letterless texts are dropped. If no row has a label, all rows are dropped.
    """
    return filter_by_language_score(docs, train_language_filters(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. All rows are kept; null texts stay null."""
    return derive_columns(drop_boilerplate(docs), n_chars="bigint(length(text))")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target word share. Repeated rows keep their ids."""
    return build_mixed_corpus(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including repeats, into sequences. Null or empty text yields only the end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_scratch_tables(previous_docs)
    return docs
