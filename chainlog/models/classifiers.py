"""Random forest classifiers that train on a small labelled set and score all wallets and tokens.

Labelled addresses that end in 0 to 3, a quarter of them, are held out as the test set.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, map_from_arrays

from chainlog.models.features import token_features, wallet_features
from chainlog.operators.directory import get_latest_entries
from chainlog.operators.groups import derive_columns, aggregate_by_key
from chainlog.workspace import materialize_measured


def label_wallets(events: DataFrame, labels: DataFrame, model_path: str) -> DataFrame:
    """Train on wallets with consistent labels, save the model, and return a ``predicted_label`` for every wallet."""
    consistent_labels = aggregate_by_key(
        derive_columns(labels, address="lower(wallet_address)"),
        ["address"],
        label="if(min(wallet_label) = max(wallet_label), min(wallet_label), NULL)",
    )
    scored = _train_and_score(
        wallet_features(events), consistent_labels, "address", model_path
    )
    return scored.selectExpr(
        "address", "label AS known_label", "split_name", "predicted_label"
    )


def score_spam(events: DataFrame, contracts: DataFrame, model_path: str) -> DataFrame:
    """Train on the tokens in ``contracts``, save the model, and return a ``spam_score`` from 0 to 1 for every token."""
    token_labels = get_latest_entries(contracts).selectExpr(
        "contract_address AS token", "CAST(contract_kind = 'spam' AS STRING) AS label"
    )
    scored = _train_and_score(token_features(events), token_labels, "token", model_path)
    spam_score = "coalesce(try_element_at(probabilities, 'true'), 0D) AS spam_score"
    return scored.selectExpr(
        "token", "CAST(label AS BOOLEAN) AS is_spam", "split_name", spam_score
    )


def score(model_path: str, features: DataFrame) -> DataFrame:
    """Apply a saved model, adding ``predicted_label`` and a ``probabilities`` map keyed by label."""
    indexer, assembler, forest = PipelineModel.load(model_path).stages
    class_labels = lit(indexer.labels)
    return forest.transform(assembler.transform(features)).select(
        *features.columns,
        get(class_labels, col("prediction").cast("int")).alias("predicted_label"),
        map_from_arrays(class_labels, vector_to_array(col("probability"))).alias(
            "probabilities"
        ),
    )


def _train_and_score(
    features: DataFrame, labels: DataFrame, join_key: str, model_path: str
) -> DataFrame:
    split_expr = f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN {join_key} RLIKE r'[0-3]\\z' THEN 'test' ELSE 'train' END"
    df = derive_columns(features.join(labels, join_key, "left"), split_name=split_expr)
    df, metrics = materialize_measured(df, training="count_if(split_name = 'train')")
    if not metrics["training"]:
        return derive_columns(
            df,
            predicted_label="CAST(NULL AS STRING)",
            probabilities="CAST(NULL AS MAP<STRING, DOUBLE>)",
        )
    stages = [
        StringIndexer(inputCol="label", outputCol="class"),
        VectorAssembler(
            inputCols=[name for name in features.columns if name != join_key],
            outputCol="features",
        ),
        RandomForestClassifier(labelCol="class", numTrees=40, maxDepth=8, seed=1),
    ]
    Pipeline(stages=stages).fit(df.where("split_name = 'train'")).save(model_path)
    return score(model_path, df)
