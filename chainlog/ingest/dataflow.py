"""End-to-end ingestion pipeline from the subscription and webhook feeds to the events table."""

from pyspark.sql import DataFrame

from chainlog.ingest.loader import Loader
from chainlog.ingest.producers import SubscriptionProducer, WebhookProducer
from chainlog.operators.filters import LogFilter
from chainlog.sources.topic import Topic
from chainlog.streaming.consumer import Consumer


def run_dataflow(
    frames: DataFrame,
    bodies: DataFrame,
    log_filter: LogFilter,
    topic: Topic,
    loader: Loader,
    checkpoint_dir: str,
) -> None:
    """Publish new subscription frames and webhook bodies to the topic, then consume all available messages.

    All three checkpoints are stored under ``checkpoint_dir``, so the next call resumes where this one stopped.
    """
    spark = frames.sparkSession
    SubscriptionProducer(
        spark, f"{checkpoint_dir}/subscriptions", topic, log_filter
    ).catch_up(frames)
    WebhookProducer(spark, f"{checkpoint_dir}/webhooks", topic).catch_up(bodies)
    Consumer(loader, f"{checkpoint_dir}/consumer").catch_up(topic.read_stream())
