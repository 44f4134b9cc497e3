"""Jobs that train, persist and apply models."""

from pyspark.sql import DataFrame, SparkSession

from chainlog.models import classifiers, forecast
from chainlog.models.features import wallet_activity
from chainlog.models.outliers import AmountModel
from chainlog.models.segments import WalletSegments
from chainlog.protocol import BLOCKS_PER_DAY
from chainlog.sources.tables import read_table
from chainlog.workspace import checkpoint, new_folder


def wallet_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on reported wallets and predict a label for every address."""
    events = read_table(spark, data_dir, "raw_events")
    labels = read_table(spark, data_dir, "wallet_labels")
    return classifiers.label_wallets(events, labels, new_folder(spark, "wallet_model"))


def spam_token_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam classifier on known contracts and score all tokens."""
    events = read_table(spark, data_dir, "raw_events")
    contracts = read_table(spark, data_dir, "known_contracts")
    return classifiers.score_spam(events, contracts, new_folder(spark, "spam_model"))


def wallet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all addresses into eight segments by activity."""
    activity = checkpoint(wallet_activity(read_table(spark, data_dir, "raw_events")))
    model = WalletSegments(spark, new_folder(spark, "segments"))
    model.fit(activity)
    return model.assign(activity)


def transfer_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest week's transfer amounts against per-token baselines fitted on earlier data."""
    events = read_table(spark, data_dir, "raw_events")
    cutoff_block = (
        events.selectExpr("coalesce(max(block_number), 0)").first()[0]
        - forecast.WEEK_DAYS * BLOCKS_PER_DAY
    )
    model = AmountModel(spark, new_folder(spark, "amount_model"))
    model.fit(events.where(f"block_number <= {cutoff_block}"))
    return model.score(events.where(f"block_number > {cutoff_block}"))


def contract_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contract's daily log counts for the latest week with a forecast based on earlier weeks."""
    return forecast.backtest(read_table(spark, data_dir, "raw_events"))
