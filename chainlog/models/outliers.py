"""Detect transfers that are unusually large or small for their token."""

from pyspark.sql import DataFrame, SparkSession

from chainlog.operators.decoding import transfers
from chainlog.operators.groups import derive_columns, lookup, aggregate_by_key
from chainlog.sources.folders import AppendTable, unique_label

MIN_TRANSFERS = 30
MIN_DEVIATION = 0.01
OUTLIER_Z_THRESHOLD = 3


class AmountModel:
    """Outlier model that stores the mean and standard deviation of log10 transfer amounts per token."""

    def __init__(self, spark: SparkSession, path: str):
        self.fitted = AppendTable(
            spark, path, "token STRING, transfers BIGINT, mean DOUBLE, deviation DOUBLE"
        )

    def fit(self, events: DataFrame) -> None:
        """Compute and save per-token statistics, skipping tokens with too few transfers or near-zero variance."""
        stats = aggregate_by_key(
            _compute_log10_amounts(events),
            ["token"],
            transfers="count(*)",
            mean="avg(size)",
            deviation="stddev(size)",
        )
        eligible_stats = stats.where(
            f"transfers >= {MIN_TRANSFERS} AND deviation >= {MIN_DEVIATION}"
        )
        self.fitted.append(eligible_stats, unique_label())

    def score(self, events: DataFrame) -> DataFrame:
        """Return ``z_score`` and ``is_outlier`` per nonzero transfer; both are null for tokens without a model."""
        with_stats = lookup(
            _compute_log10_amounts(events), self.fitted.read_latest(), ["token"], "left"
        )
        scored = with_stats.selectExpr(
            "id", "token", "(size - mean) / deviation AS z_score"
        )
        return derive_columns(
            scored, is_outlier=f"abs(z_score) > {OUTLIER_Z_THRESHOLD}"
        )


def _compute_log10_amounts(events: DataFrame) -> DataFrame:
    return (
        transfers(events)
        .where("has_value")
        .selectExpr("id", "token", "log10(CAST(amount AS DOUBLE)) AS size")
    )
