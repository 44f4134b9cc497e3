"""Ingestion quality checks for connections, reconnects, topic offsets and message schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from chainlog.functions import clock, strict_json, words
from chainlog.operators import feeds
from chainlog.operators.gaps import gaps
from chainlog.operators.groups import (
    derive_columns,
    derive_column_once,
    lookup,
    aggregate_by_key,
)
from chainlog.operators.ordered import last_before, number_rows, with_running_aggregates
from chainlog.operators.wire import IS_VALID, MESSAGE_TEXT, parse_logs, parse_messages
from chainlog.schemas import LOG_KEY, WIRE_FIELDS
from chainlog.workspace import checkpoint

_QUANTILE_ACCURACY = 2000


def connection_outcomes(frames: DataFrame) -> DataFrame:
    """Return each connection's response, with counts of subsequent notifications and dropped frames."""
    claimed_ids = (
        feeds.parse_notifications(frames)
        .select(*feeds.FRAME_KEY, "claimed_id")
        .distinct()
    )
    return aggregate_by_key(
        feeds.with_responses(claimed_ids, feeds.extract_responses(frames), frames),
        [
            "connection_id",
            "subscriber_id",
            "status",
            "subscription_id",
            "error_message",
        ],
        notifications=f"count_if({feeds.IS_NOTIFICATION})",
        dropped_frames=f"count_if(frame_no > response_no) - count_if({feeds.IS_NOTIFICATION})",
    )


def refetch_ranges(frames: DataFrame) -> DataFrame:
    """Return the block and time ranges that may be missing logs, for each reconnect that resumed delivery."""
    parsed = parse_logs(feeds.parse_notifications(frames), "log")
    blocks = parsed.select(
        *feeds.FRAME_KEY, "received_at", "claimed_id", "block_number"
    )
    connections = aggregate_by_key(
        feeds.with_responses(blocks, feeds.extract_responses(frames), frames),
        ["connection_id", "subscriber_id", "started_at"],
        lowest_block=f"min(block_number) FILTER (WHERE {feeds.IS_NOTIFICATION})",
        highest_block=f"max(block_number) FILTER (WHERE {feeds.IS_NOTIFICATION})",
        ended_at="max(received_at)",
    )
    attempts = number_rows(
        connections, ["subscriber_id", "started_at", "connection_id"], "attempt"
    )
    successful_attempt = "if(highest_block IS NULL, NULL, struct(connection_id, attempt, highest_block, ended_at))"
    with_previous = with_running_aggregates(
        attempts,
        ["subscriber_id"],
        ["attempt"],
        previous=last_before(successful_attempt),
    )
    return with_previous.where(
        "lowest_block IS NOT NULL AND previous IS NOT NULL"
    ).selectExpr(
        "connection_id",
        "subscriber_id",
        "previous.connection_id AS previous_connection_id",
        "previous.highest_block AS from_block",
        "lowest_block AS to_block",
        "attempt - previous.attempt - 1 AS failed_attempts",
        "previous.ended_at AS down_from",
        "started_at AS down_until",
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each partition, which the consumer silently skips."""
    offset_gaps = gaps(
        messages.select("msg_partition", "msg_offset", "msg_time"),
        ["msg_partition"],
        "msg_offset",
    )
    return offset_gaps.selectExpr(
        "msg_partition",
        "first_missing",
        "last_missing",
        "missing_count",
        "before.msg_time AS time_before",
        "msg_time AS time_after",
    )


def summarize_batch_quality(messages: DataFrame, batch_seconds: int = 10) -> DataFrame:
    """Count total, invalid and duplicate records per batch.

    ``loaded`` flags the batches that a strict load into an empty table would complete before failing.
    The duplicate count is the batch's valid message count minus the number of keys first seen in it,
    which avoids a self-join.
    """
    batched = derive_columns(
        parse_messages(messages),
        batch_start=clock.period_start("msg_time", batch_seconds),
    )
    key_counts = checkpoint(
        aggregate_by_key(
            batched,
            ["batch_start", *LOG_KEY],
            total="count(*)",
            valid=f"count_if({IS_VALID})",
        )
    )
    first_seen = aggregate_by_key(
        key_counts.where("valid > 0"), LOG_KEY, batch_start="min(batch_start)"
    )
    batch_counts = aggregate_by_key(
        key_counts.unionByName(
            derive_columns(first_seen, debut="1"), allowMissingColumns=True
        ),
        ["batch_start"],
        record_count="sum(total)",
        invalid_count="sum(total - valid)",
        duplicate_count="sum(valid) - count(debut)",
    )
    batch_quality = checkpoint(
        derive_columns(batch_counts, clean="invalid_count = 0 AND duplicate_count = 0")
    )
    first_failed_batch = (
        batch_quality.where("NOT clean").agg(F.min("batch_start")).scalar()
    )
    return batch_quality.withColumn(
        "loaded", coalesce(col("batch_start") < first_failed_batch, lit(True))
    )


def compute_schema_drift(messages: DataFrame) -> DataFrame:
    """Compute the fraction of JSON objects containing each top-level field and type, per UTC date."""
    marked = messages.selectExpr(
        f"{clock.utc_date('msg_time')} AS msg_date",
        f"{strict_json.mark_values(MESSAGE_TEXT)} AS marked",
    )
    objects = derive_column_once(
        marked, "members", f"reverse({strict_json.parse_members('marked')})"
    )
    with_names = derive_columns(
        objects.where("members IS NOT NULL"),
        names="transform(members, member -> member.key)",
    )
    # Keep the last value of a duplicate key. The appended null member is a sentinel for counting objects.
    deduplicated_members = """if(array_distinct(names) = names, members,
        filter(members, (member, i) -> array_position(names, member.key) = i + 1))"""
    fields = with_names.selectExpr(
        "msg_date", f"inline(array_append({deduplicated_members}, NULL))"
    ).selectExpr(
        "msg_date",
        "substr(key, 2) AS field_name",
        f"{strict_json.get_marked_type('value')} AS json_type",
    )
    counts = checkpoint(aggregate_by_key(fields, fields.columns, messages="count(*)"))
    daily_totals = counts.where("field_name IS NULL").selectExpr(
        "msg_date", "messages AS objects"
    )
    return (
        lookup(counts.where("field_name IS NOT NULL"), daily_totals, ["msg_date"])
        .selectExpr(
            "msg_date",
            "field_name",
            "json_type",
            "messages",
            "messages / objects AS share",
        )
        .withColumn("in_schema", col("field_name").isin(*WIRE_FIELDS))
    )


def estimate_latency_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate hourly latency quantiles, in seconds, from block timestamp to log arrival on the topic."""
    texts = messages.selectExpr("msg_time", f"{MESSAGE_TEXT} AS text")
    parsed = derive_column_once(
        texts, "log", strict_json.parse_object("text", {"blockTimestamp": "STRING"})
    )
    with_block_time = derive_columns(
        parsed, block_time=words.parse_quantity("log.blockTimestamp")
    ).where(f"block_time < {2**32}")
    latencies = with_block_time.selectExpr(
        f"{clock.period_start('msg_time', 3600)} AS hour_start",
        f"(unix_micros(msg_time) - block_time * {clock.MICROS_PER_SECOND}) / {clock.MICROS_PER_SECOND} AS delay",
    )
    quantiles = (
        f"percentile_approx(delay, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY})"
    )
    hourly = aggregate_by_key(
        latencies, ["hour_start"], messages="count(*)", delay=quantiles
    )
    return hourly.selectExpr(
        "hour_start",
        "messages",
        "delay[0] AS p50",
        "delay[1] AS p95",
        "delay[2] AS p99",
    )
