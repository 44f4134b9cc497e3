"""Streaming reconciliation of the subscription and webhook feeds: which logs each misses, and which is faster."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chainlog.operators import feeds
from chainlog.operators.groups import (
    derive_columns,
    prefilter_by_batch_keys,
    salted_lookup,
    aggregate_by_key,
)
from chainlog.operators.wire import IS_VALID, parse_logs
from chainlog.schemas import LOG_KEY
from chainlog.sources.folders import AppendTable, KeyedTable
from chainlog.streaming.connections import FrameBatch, with_lowest_frames
from chainlog.streaming.jobs import Batch, StreamJob
from chainlog.workspace import checkpoint

_FIRST_DELIVERY_AGGREGATES = {
    "subscription_at": "min(subscription_at)",
    "webhook_at": "min(webhook_at)",
    "status": """CASE WHEN min(webhook_at) IS NULL THEN 'subscription_only'
        WHEN min(subscription_at) IS NULL THEN 'webhook_only'
        WHEN min(webhook_at) < min(subscription_at) THEN 'webhook_first'
        ELSE 'subscription_first' END""",
}


def union_feeds(frames: DataFrame, bodies: DataFrame) -> DataFrame:
    """Union subscription frames and webhook bodies into one stream. Webhook rows have a null ``connection_id``."""
    return frames.unionByName(bodies, allowMissingColumns=True)


class FeedMatcher(StreamJob):
    """Tracks each feed's first delivery time for every log in the ``union_feeds`` stream.

    A stream-stream join would need a time bound; this job matches deliveries however far apart they arrive.
    Each batch upserts its earliest times into the table, which keeps the minimum, and gets connection responses
    from Spark's state store, so it reads no history. The exception is a response that arrives after other frames
    of its connection: that connection's logs are then recomputed from all recorded sightings.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(f"{folder}/checkpoint")
        self._connections = KeyedTable(
            spark, f"{folder}/connections", feeds.RESPONSE_SCHEMA, ["connection_id"]
        )
        key_schema = "transaction_hash STRING, log_index INT"
        sightings_schema = f"{key_schema}, received_at TIMESTAMP, connection_id BIGINT, frame_no BIGINT, claimed_id STRING"
        self._sightings = AppendTable(spark, f"{folder}/sightings", sightings_schema)
        matches_schema = f"{key_schema}, subscription_at TIMESTAMP, webhook_at TIMESTAMP, status STRING"
        is_undelivered = "subscription_at IS NULL AND webhook_at IS NULL"
        self.table = KeyedTable(
            spark,
            f"{folder}/matches",
            matches_schema,
            LOG_KEY,
            combine=_FIRST_DELIVERY_AGGREGATES,
            empty_where=is_undelivered,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        frames = stream.where("connection_id IS NOT NULL").drop("request_id", "body")
        bodies = stream.where("connection_id IS NULL").select("received_at", "body")
        return with_lowest_frames(_sightings(frames, bodies), frames)

    def apply(self, batch: Batch) -> None:
        frame_batch = FrameBatch(batch)
        if frame_batch.changed_responses is not None:
            self._connections.upsert(frame_batch.changed_responses, batch.label)
        self._sightings.append(frame_batch.rows, batch.label)
        deliveries = derive_columns(
            _get_delivery_times(frame_batch.rows, frame_batch.with_responses),
            is_complete="false",
        )
        if frame_batch.has_corrections:
            deliveries = deliveries.unionByName(
                derive_columns(
                    self._judged_anew(frame_batch, batch.label), is_complete="true"
                )
            )
        matches = aggregate_by_key(
            deliveries,
            LOG_KEY,
            **_FIRST_DELIVERY_AGGREGATES,
            is_complete="bool_or(is_complete)",
        )
        self.table.upsert(matches, batch.label, add_where="NOT is_complete")

    def _judged_anew(self, frame_batch: FrameBatch, label: str) -> DataFrame:
        """Recompute earlier deliveries from both feeds for the logs seen on corrected connections."""
        history = self._sightings.read(without=label)
        affected_keys = checkpoint(
            frame_batch.on_corrected(history).select(*LOG_KEY).distinct()
        )
        candidates = checkpoint(
            prefilter_by_batch_keys(
                history, affected_keys, LOG_KEY, affected_keys.count()
            )
        )
        sightings = salted_lookup(
            candidates, affected_keys, LOG_KEY, "received_at, frame_no", "left_semi"
        )
        return _get_delivery_times(
            checkpoint(sightings),
            lambda df: feeds.with_responses(df, self._connections.read()),
        )


def _sightings(frames: DataFrame, bodies: DataFrame) -> DataFrame:
    columns = (
        "lower(transaction_hash) AS transaction_hash",
        "log_index",
        "received_at",
    )
    subscription_logs = parse_logs(feeds.parse_notifications(frames), "log").where(
        f"{IS_VALID} AND NOT removed"
    )
    webhook_logs = (
        feeds.parse_webhook_bodies(bodies).where("NOT removed").selectExpr(*columns)
    )
    return subscription_logs.selectExpr(
        *columns, *feeds.FRAME_KEY, "claimed_id"
    ).unionByName(webhook_logs, allowMissingColumns=True)


def _get_delivery_times(
    sightings: DataFrame, with_responses: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each sighting's time to its feed's column. Both are null for frames outside the connection's subscription."""
    webhook_deliveries = sightings.where("connection_id IS NULL").selectExpr(
        *LOG_KEY, "received_at AS webhook_at"
    )
    frames_with_responses = with_responses(sightings.where("connection_id IS NOT NULL"))
    subscription_deliveries = frames_with_responses.selectExpr(
        *LOG_KEY, f"if({feeds.IS_NOTIFICATION}, received_at, NULL) AS subscription_at"
    )
    return subscription_deliveries.unionByName(
        webhook_deliveries, allowMissingColumns=True
    )
