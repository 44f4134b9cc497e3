"""Health and data quality reports for the feeds, the topic and the stored events."""

from pyspark.sql import DataFrame, SparkSession

from chainlog.ingest import feed_checks, reorgs, store_checks
from chainlog.sources.tables import read_table


def subscription_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the node's response to each connection, with counts of delivered and unusable frames."""
    return feed_checks.connection_outcomes(
        read_table(spark, data_dir, "subscription_frames")
    )


def reconnect_refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block ranges to backfill after each reconnect."""
    return feed_checks.refetch_ranges(
        read_table(spark, data_dir, "subscription_frames")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic."""
    return feed_checks.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def strict_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the records in each ten-second batch and report where an all-or-nothing load would fail."""
    return feed_checks.summarize_batch_quality(
        read_table(spark, data_dir, "topic_messages")
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the payload fields and types seen each day, including those the fixed schema ignores."""
    return feed_checks.compute_schema_drift(
        read_table(spark, data_dir, "topic_messages")
    )


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency quantiles for log delivery to the topic."""
    return feed_checks.estimate_latency_quantiles(
        read_table(spark, data_dir, "topic_messages")
    )


def orphaned_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blocks orphaned by reorgs and how long their logs appeared final before removal."""
    return reorgs.summarize_orphaned_blocks(
        read_table(spark, data_dir, "topic_messages")
    )


def audit_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality issues in stored events that the table's constraints do not catch."""
    return store_checks.audit(read_table(spark, data_dir, "raw_events"))


def undecodable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored events whose data cannot be decoded as a 256-bit integer."""
    return store_checks.find_undecodable_amounts(
        read_table(spark, data_dir, "raw_events")
    )


def late_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving events that were stored after events from higher blocks."""
    return store_checks.find_late_events(read_table(spark, data_dir, "raw_events"))


def block_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long block ranges with no logs in either the event store or the topic."""
    events = read_table(spark, data_dir, "raw_events")
    messages = read_table(spark, data_dir, "topic_messages")
    return store_checks.find_coverage_gaps(events, messages)


def reconcile_topic_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each log key in the topic against its stored event."""
    events = read_table(spark, data_dir, "raw_events")
    messages = read_table(spark, data_dir, "topic_messages")
    return store_checks.reconcile(messages, events)
