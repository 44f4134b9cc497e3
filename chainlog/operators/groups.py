"""Aggregation and join helpers for heavily skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr

# At eight bytes per key hash, this caps the broadcast at tens of megabytes.
MAX_BROADCAST_HASHES = 2_000_000

# Keep salt buckets smaller than a partition, so a few buckets hashing to the same partition do not overload it.
_SALT_BUCKETS_PER_PARTITION = 8


def named_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def aggregate_by_key(
    frame: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute one column per SQL aggregate."""
    return frame.groupBy(*keys).agg(*named_columns(aggregates))


def aggregate_grouping_sets(
    frame: DataFrame, grouping_sets: Sequence[Sequence[str]], /, **aggregates: str
) -> DataFrame:
    """Aggregate over several grouping sets in one pass. Keys outside a row's grouping set are null."""
    keys = dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    return frame.groupingSets(grouping_sets, *keys).agg(*named_columns(aggregates))


def derive_columns(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace a column for each SQL expression."""
    return frame.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def derive_column_once(frame: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column through a generator, so downstream filters do not re-evaluate it."""
    return frame.selectExpr("*", f"explode(array({expression})) AS {name}")


def top_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    For limits up to 1000, Spark plans a window group limit on both sides of the shuffle, so each
    map task emits at most ``limit`` rows per key regardless of skew.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return frame.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").where(
        f"{rank_col} <= {limit}"
    )


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_per_key(frame, keys, order_by, 1, "_rank").drop("_rank")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a lookup table, keeping the join eligible for AQE skew handling.

    Spark splits a skewed join partition across tasks only if both inputs come directly from
    a shuffle and nothing downstream relies on the join's partitioning. An aggregation on the same keys,
    before or after the join, silently disables this. Adding a hash of the keys as an extra join key gives
    the join its own partitioning. Spark still broadcasts the table if it is small enough.
    """
    hash_expr = _digest(keys)
    joined = rows.selectExpr("*", hash_expr).join(
        table.selectExpr("*", hash_expr), ["_digest", *keys], how
    )
    return joined.drop("_digest")


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup``, but salt hot keys instead of relying on AQE.

    Keys with more rows than an average partition are salted by hashing the SQL expressions in ``salt_by``,
    and matching table rows are replicated to each salt bucket. There are fewer hot keys than partitions, which
    bounds their broadcast. Detecting them takes an extra scan of the keys in ``rows``, or ``sized_by`` if given.
    A table within the session's broadcast threshold is broadcast instead, without salting.
    """
    if _is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_counts = aggregate_by_key(
        (rows if sized_by is None else sized_by).selectExpr(_digest(keys)),
        ["_digest"],
        size="count(*)",
    )
    rows, table = (df.selectExpr("*", _digest(keys)) for df in (rows, table))
    skew_ratio = col("size") * num_partitions / key_counts.agg(F.sum("size")).scalar()
    hot_keys = key_counts.select(
        "_digest", ceil(skew_ratio * _SALT_BUCKETS_PER_PARTITION).alias("_shares")
    )
    hot_keys = broadcast(hot_keys.where(f"_shares > {_SALT_BUCKETS_PER_PARTITION}"))
    salted = derive_columns(
        rows.join(hot_keys, "_digest", "left"),
        _salt=f"pmod(xxhash64({salt_by}), coalesce(_shares, 1))",
    )
    replicated = derive_columns(
        table.join(hot_keys, "_digest", "left"),
        _salt="explode(sequence(0, coalesce(_shares, 1) - 1))",
    )
    joined = salted.drop("_shares").join(
        replicated.drop("_shares"), ["_digest", "_salt", *keys], how
    )
    return joined.drop("_digest", "_salt")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Filter history to the batch's keys, so a later join does not shuffle the full history.

    This is only an optimization: hash collisions may leave a few unmatched rows, and filtering is
    skipped if ``batch_size``, an upper bound on the batch's row count, is too large to broadcast.
    """
    if batch_size > MAX_BROADCAST_HASHES:
        return history
    batch_hashes = broadcast(batch.selectExpr(_digest(keys)))
    return (
        history.selectExpr("*", _digest(keys))
        .join(batch_hashes, "_digest", "left_semi")
        .drop("_digest")
    )


def _is_broadcastable(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _digest(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)}) AS _digest"
