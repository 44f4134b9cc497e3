"""Approximate aggregations using bounded-size sketches, which merge across tasks and so tolerate key skew."""

from pyspark.sql import DataFrame, SparkSession

from chainlog.operators.decoding import explode_legs, transfers
from chainlog.operators.groups import derive_columns, aggregate_by_key
from chainlog.protocol import ZERO_ADDRESS
from chainlog.sources.folders import AppendTable, unique_label

# 2^13 registers give a standard error of about 1.2% for distinct counts.
_REGISTER_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch that tracks this many addresses overcounts by less than 0.025% of all occurrences.
_TRACKED_ADDRESSES = 10_000
_MERGE_GROUPS = 256


class ActiveWallets:
    """Persisted HyperLogLog sketches per token and day, for estimating active wallets over any date range."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(
            spark,
            path,
            "token STRING, block_day BIGINT, transfers BIGINT, wallets BINARY",
        )

    def rebuild(self, events: DataFrame) -> None:
        """Recompute all sketches from ``events``, replacing the previous version."""
        sketches = aggregate_by_key(
            explode_legs(transfers(events)),
            ["token", "block_day"],
            transfers="count_if(incoming)",
            wallets=f"hll_sketch_agg(nullif(address, '{ZERO_ADDRESS}'), {_REGISTER_BITS})",
        )
        self._table.append(sketches, unique_label())

    def estimates(self) -> DataFrame:
        """Estimate daily and trailing 7-day active wallets using only the stored sketches."""
        weekly_window = "PARTITION BY token ORDER BY block_day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"
        return self._table.read_latest().selectExpr(
            "token",
            "block_day",
            "transfers",
            "hll_sketch_estimate(wallets) AS daily_wallets",
            f"hll_sketch_estimate(hll_union_agg(wallets) OVER ({weekly_window})) AS weekly_wallets",
        )


def estimate_amount_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each token's non-zero transfer amounts."""
    quantiles = f"percentile_approx(CAST(amount AS DOUBLE), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    token_stats = aggregate_by_key(
        transfers(events).where("has_value"),
        ["token"],
        transfers="count(*)",
        amounts=quantiles,
    )
    return token_stats.selectExpr(
        "token",
        "transfers",
        "amounts[0] AS p50",
        "amounts[1] AS p90",
        "amounts[2] AS p99",
    )


def find_frequent_addresses(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find addresses estimated to account for at least ``min_share`` of all sender and recipient occurrences.

    Per-task sketches are merged in two stages so that no single task has to read them all.
    """
    legs = derive_columns(
        explode_legs(transfers(events)),
        merge_group=f"spark_partition_id() % {_MERGE_GROUPS}",
    )
    sketch_expr = f"approx_top_k_accumulate(address, {_TRACKED_ADDRESSES})"
    partial = aggregate_by_key(
        legs, ["merge_group"], sketch=sketch_expr, total="count(*)"
    )
    # Group by a constant because a global aggregate would fail on the empty sketch of an empty partition.
    merge_expr = f"approx_top_k_combine(sketch, {_TRACKED_ADDRESSES})"
    merged = aggregate_by_key(
        derive_columns(partial, merge_group="0"),
        ["merge_group"],
        sketch=merge_expr,
        total="sum(total)",
    )
    estimates = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {_TRACKED_ADDRESSES}))"
    )
    return estimates.where(f"count >= {min_share}D * total").selectExpr(
        "item AS address", "count AS appearances"
    )
