"""A quality classifier using boosted trees over document-level text statistics.

Feature extraction, training and scoring are separate steps so that features are computed only once per corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from chainlog.llm.batches import map_text
from chainlog.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from chainlog.llm.statistics import compute_text_statistics
from chainlog.operators.groups import derive_columns, aggregate_by_key
from chainlog.workspace import materialize_measured

MAX_TRAINING_ROWS = 50_000


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add or overwrite the ``statistics`` feature array computed from ``text``. Null text is treated as empty."""
    return docs.withColumn(
        "statistics", map_text(docs, _extract_features, "ARRAY<FLOAT>")
    )


def train_quality_model(
    features: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train a model to predict ``quality`` (0 or 1) from ``statistics`` alone, joining ``labels`` on ``doc_id``.

    The trees are fitted on the driver, using at most ``max_rows`` documents sampled by a hash of the id.
    Null labels and null or unknown ids are ignored, and multiple labels for a document are averaged.
    With no labels, the model always predicts 0.5.
    """
    doc_labels = aggregate_by_key(
        labels.where("quality IN (0, 1)"), ["doc_id"], quality="avg(quality)"
    )
    labelled = derive_columns(
        features.select("doc_id", "statistics").join(doc_labels, "doc_id"),
        draw="xxhash64(doc_id)",
    )
    labelled, metrics = materialize_measured(labelled, rows="count(*)")
    # Downsample first so that each task does not send ``max_rows`` candidates.
    downsampled = labelled.where(
        f"draw / {2.0**64} + 0.5 <= {2 * max_rows / max(metrics['rows'], 1)}"
    )
    sample = downsampled.orderBy("draw", "statistics").limit(max_rows).toArrow()
    return fit_trees(
        _to_feature_matrix(sample["statistics"].combine_chunks()),
        sample["quality"].to_numpy(),
        config,
    )


def score_quality(features: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or overwrite ``score``, the predicted probability that quality is 1.

    Every row is scored, including duplicates and rows with a null id or text. Identical texts get identical scores.
    """

    def score_batch(statistics: pa.Array) -> pa.Array:
        return pa.array(model.predict(_to_feature_matrix(statistics)))

    return features.withColumn("score", arrow_udf(score_batch, "DOUBLE")("statistics"))


def _extract_features(texts: pa.Array) -> pa.Array:
    features = np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )
    return pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1]).cast(
        pa.list_(pa.float32())
    )


def _to_feature_matrix(statistics: pa.ListArray) -> np.ndarray:
    values = statistics.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(statistics), len(values) // max(len(statistics), 1))
