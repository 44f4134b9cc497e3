"""Topic producers for the subscription and webhook feeds, event replay and quarantine redrive."""

import logging

from pyspark.sql import DataFrame, SparkSession

from chainlog.functions import strict_json
from chainlog.operators import feeds, wire
from chainlog.operators.filters import LogFilter
from chainlog.operators.groups import derive_columns, derive_column_once
from chainlog.schemas import ARRIVAL_ORDER
from chainlog.sources.folders import AppendTable, KeyedTable
from chainlog.sources.topic import Topic
from chainlog.streaming.connections import FrameBatch, with_lowest_frames
from chainlog.streaming.jobs import Batch, StreamJob

logger = logging.getLogger(__name__)

_ERRORS_TO_LOG = 20
_NOTIFICATION_COLUMNS = (*feeds.FRAME_KEY, "received_at", "claimed_id", "log")


class SubscriptionProducer(StreamJob):
    """Reads a stream of frames and publishes the full log of each notification that matches a filter.

    Spark's state store tracks each connection's response and matching frame numbers to deduplicate frames
    across batches. A notification that does not match its connection's subscription id is buffered in
    ``held``, in case the correct response arrives late. Only a batch with such a response reads that table,
    and it deletes the rows it publishes. ``connections`` stores every connection's response, including the
    error for rejected subscriptions.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, topic: Topic, log_filter: LogFilter
    ):
        super().__init__(f"{folder}/checkpoint")
        self.topic = topic
        self.log_filter = log_filter
        self.connections = KeyedTable(
            spark, f"{folder}/connections", feeds.RESPONSE_SCHEMA, ["connection_id"]
        )
        schema = "connection_id BIGINT, frame_no BIGINT, received_at TIMESTAMP, claimed_id STRING, log STRING"
        self.held = KeyedTable(spark, f"{folder}/held", schema, feeds.FRAME_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        prefiltered = stream.where(self.log_filter.screen("frame"))
        matched = wire.parse_logs(feeds.parse_notifications(prefiltered), "log").where(
            self.log_filter.condition()
        )
        notifications = matched.where("claimed_id IS NOT NULL").select(
            *_NOTIFICATION_COLUMNS
        )
        return with_lowest_frames(
            notifications.dropDuplicates(list(feeds.FRAME_KEY)), stream
        )

    def apply(self, batch: Batch) -> None:
        frames = FrameBatch(batch)
        if frames.changed_responses is not None:
            self.connections.upsert(frames.changed_responses, batch.label)
            _log_subscription_errors(frames.changed_responses)

        candidates = derive_columns(frames.rows, was_held="false")
        if frames.has_corrections:
            buffered = self.held.read(batch.label, frames.on_corrected)
            candidates = candidates.unionByName(
                derive_columns(buffered, was_held="true")
            )
        joined = frames.with_responses(candidates)
        flagged = derive_columns(
            joined, subscribed=f"({feeds.IS_NOTIFICATION}) IS TRUE"
        )

        buffer_changes = flagged.where("subscribed = was_held").select(
            *_NOTIFICATION_COLUMNS, "was_held"
        )
        self.held.upsert(buffer_changes, batch.label, delete_where="was_held")
        to_publish = flagged.where("subscribed").orderBy(
            "received_at", *feeds.FRAME_KEY
        )
        messages = to_publish.selectExpr(
            *feeds.FRAME_KEY, "received_at AS msg_time", "log AS msg_value"
        )
        self.topic.publish(messages, batch.label)


def _log_subscription_errors(responses: DataFrame) -> None:
    error_counts = responses.where("status = 'error'").groupBy("error_message").count()
    top_errors = error_counts.orderBy("count", ascending=False).take(_ERRORS_TO_LOG + 1)
    for message, connection_count in top_errors[:_ERRORS_TO_LOG]:
        logger.warning("%d subscriptions refused: %s", connection_count, message)
    if len(top_errors) > _ERRORS_TO_LOG:
        logger.warning(
            "more subscriptions were refused with other errors; the connections table lists them all"
        )


class WebhookProducer(StreamJob):
    """Publishes each valid JSON request body unchanged as one message. Invalid bodies go to ``refusals``."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        super().__init__(f"{folder}/checkpoint")
        self.topic = topic
        self.refusals = AppendTable(
            spark, f"{folder}/refusals", "request_id BIGINT, body STRING"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return derive_column_once(stream, "accepted", strict_json.is_json("body"))

    def apply(self, batch: Batch) -> None:
        self.refusals.append(
            batch.rows.where("NOT accepted").select("request_id", "body"), batch.label
        )
        messages = batch.rows.where("accepted").selectExpr(
            "request_id", "received_at AS msg_time", "body AS msg_value"
        )
        self.topic.publish(messages.orderBy("msg_time", "request_id"), batch.label)


def republish(events: DataFrame, topic: Topic, label: str) -> int:
    """Publish stored events as JSON logs so a new consumer can replay history. Return the message count."""
    return topic.publish(wire.serialize(events).select("id", "msg_value"), label)


def redrive(quarantined: DataFrame, topic: Topic, label: str) -> int:
    """Unwrap quarantined arrays and envelopes and publish each log separately. Return the message count."""
    rejected = derive_columns(
        quarantined.where("reason IN ('not_object', 'missing_field')"),
        body=wire.MESSAGE_TEXT,
    )
    logs = feeds.parse_webhook_bodies(rejected.select(*ARRIVAL_ORDER, "body"))
    return topic.publish(
        logs.orderBy(*ARRIVAL_ORDER, "log_no").selectExpr("log AS msg_value"), label
    )
