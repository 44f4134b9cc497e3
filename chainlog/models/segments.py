"""Segment wallets by activity using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from chainlog.operators.groups import derive_columns, aggregate_by_key
from chainlog.sources.folders import AppendTable, unique_label
from chainlog.workspace import materialize_measured

_FEATURE_COLUMNS = ("sent_count", "received_count", "tokens", "active_days")
_FEATURE_VECTOR = f"array({', '.join(f'ln(1 + {name})' for name in _FEATURE_COLUMNS)})"


class WalletSegments:
    """Segmentation model that stores centroids of the log-transformed ``features.wallet_activity`` counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.centres = AppendTable(spark, path, "segment INT, centre ARRAY<DOUBLE>")

    def fit(self, activity: DataFrame, num_segments: int = 8) -> None:
        """Fit and save the centroids. Most wallets share the same small counts, so points are deduplicated and weighted."""
        points, metrics = materialize_measured(
            aggregate_by_key(activity, _FEATURE_COLUMNS, wallets="count(*)"),
            points="count(*)",
        )
        if metrics["points"] <= num_segments:
            centroids = sorted(
                point for (point,) in points.selectExpr(_FEATURE_VECTOR).collect()
            )
        else:
            kmeans = KMeans(
                k=num_segments, weightCol="wallets", maxIter=100, tol=1e-3, seed=1
            )
            model = kmeans.fit(
                points.withColumn("features", array_to_vector(expr(_FEATURE_VECTOR)))
            )
            centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        centroid_array = lit(centroids).cast("ARRAY<ARRAY<DOUBLE>>")
        self.centres.append(
            self.spark.tvf.posexplode(centroid_array).toDF("segment", "centre"),
            unique_label(),
        )

    def assign(self, activity: DataFrame) -> DataFrame:
        """Add the ``segment`` of the nearest stored centroid, including for wallets not seen in training."""
        distances = []
        for segment, centroid in self.centres.read_latest().collect():
            squared_diffs = (
                f"pow(ln(1 + {name}) - {value}D, 2)"
                for name, value in zip(_FEATURE_COLUMNS, centroid, strict=True)
            )
            distances.append(
                f"struct({' + '.join(squared_diffs)} AS distance, {segment} AS segment)"
            )
        return derive_columns(
            activity,
            segment=(
                f"array_min(array({', '.join(distances)})).segment"
                if distances
                else "0"
            ),
        )
