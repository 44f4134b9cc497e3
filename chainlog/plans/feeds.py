"""Jobs that filter logs and publish them to the topic."""

from pyspark.sql import DataFrame, SparkSession

from chainlog.functions import strict_json, topics
from chainlog.ingest.dataflow import run_dataflow
from chainlog.ingest.loader import Loader, Quarantine
from chainlog.ingest.producers import SubscriptionProducer, WebhookProducer, republish
from chainlog.operators import feeds, filters, wire
from chainlog.operators.decoding import decode_as_transfers
from chainlog.operators.groups import derive_columns, derive_column_once
from chainlog.protocol import APPROVAL, TRANSFER
from chainlog.schemas import LOG_COLUMNS, LOG_KEY, WIRE_FIELDS
from chainlog.sources.event_store import ParquetEvents
from chainlog.sources.folders import unique_label
from chainlog.sources.tables import read_table, stream_table
from chainlog.sources.topic import FolderTopic
from chainlog.streaming.replay import replay_slices, run_over_slices
from chainlog.workspace import new_folder

# Transfer logs from the three watchlisted token contracts.
WATCHLIST_FILTER = filters.LogFilter(
    addresses=(
        "0xD9b4916ef41c0E05fB084889e422e8E1aB935Ab2",
        "0x0F849f9Cd8C31f6b3929b83AC46927F5d0f1b865",
        "0xAA3bDbe46966fcA4F2fDaB210a64Eeb25c4cD49c",
    ),
    topics=(TRANSFER,),
)

# Transfers and approvals from any address where the recipient or spender is one of two watchlisted wallets.
WATCHED_RECIPIENTS_FILTER = filters.LogFilter(
    topics=(
        (TRANSFER, APPROVAL),
        None,
        (
            "0x0000000000000000000000003871a5ed468a8d68ce8377ffb9f803958c4b478c",
            "0x0000000000000000000000001238eb8b8bdeaed95b3d18bb9fc632494653021a",
        ),
    )
)

_DECODED_COLUMNS = ("from_address", "to_address", "amount")


def watchlist_transfers(
    spark: SparkSession, data_dir: str, log_filter: filters.LogFilter = WATCHLIST_FILTER
) -> DataFrame:
    """Return the sender, recipient and amount of each transfer on the watchlisted token contracts."""
    param_topics_expr = f"filter(coalesce({topics.split('topics')}, array()), (topic, place) -> place > 0)"
    topic_array_expr = f"array_prepend({param_topics_expr}, event_signature)"
    matched_events = read_table(spark, data_dir, "raw_events").where(
        log_filter.condition(topic_array=topic_array_expr)
    )
    return decode_as_transfers(matched_events).select(
        "id", "contract_address", "block_number", *_DECODED_COLUMNS
    )


def filter_logs_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored logs from contracts currently or previously listed as a token or vault."""
    contracts = read_table(spark, data_dir, "known_contracts").where(
        "contract_kind IN ('token', 'vault')"
    )
    return filters.filter_by_contracts(
        read_table(spark, data_dir, "raw_events"), contracts
    ).select("id", *LOG_COLUMNS)


def filter_logs_by_topics(
    spark: SparkSession,
    data_dir: str,
    log_filter: filters.LogFilter = WATCHED_RECIPIENTS_FILTER,
) -> DataFrame:
    """Return messages whose log topics match a positional filter."""
    matched_messages = wire.parse_messages(
        read_table(spark, data_dir, "topic_messages")
    ).where(log_filter.condition())
    return matched_messages.select(
        "msg_partition", "msg_offset", "contract_address", "transaction_hash", "topics"
    )


def route_logs_to_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stored events against all subscription filters at once."""
    return filters.route_events(
        read_table(spark, data_dir, "raw_events"),
        read_table(spark, data_dir, "log_filters"),
    )


def unwrap_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract logs from subscription notifications into the events table columns, without watchlist filtering."""
    logs = feeds.extract_notification_logs(
        read_table(spark, data_dir, "subscription_frames")
    )
    return logs.select(*feeds.FRAME_KEY, "received_at", *LOG_COLUMNS, "removed")


def unpack_webhook_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract logs from webhook bodies, including batched payloads that the loader would reject."""
    logs = feeds.parse_webhook_bodies(read_table(spark, data_dir, "webhook_bodies"))
    return logs.select("request_id", "log_no", "shape", *LOG_COLUMNS, "removed")


def subscription_feed_to_topic(
    spark: SparkSession, data_dir: str, log_filter: filters.LogFilter = WATCHLIST_FILTER
) -> DataFrame:
    """Publish captured subscription logs that match the filter and return the published messages.

    Frames are replayed in several micro-batches, preserving the order within each connection.
    """
    work_dir = new_folder(spark, "subscriptions")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    producer = SubscriptionProducer(spark, work_dir, topic, log_filter)
    run_over_slices(
        producer,
        replay_slices(
            read_table(spark, data_dir, "subscription_frames"),
            "frame_no",
            f"{work_dir}/frames",
        ),
    )
    published = _cast_value_to_string(
        wire.parse_messages(topic.read("connection_id BIGINT", "frame_no BIGINT"))
    )
    return published.select(
        *feeds.FRAME_KEY, "msg_topic", "msg_value", "transaction_hash", "raw_data"
    )


def webhook_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream webhook bodies to the topic and return each request's published message or rejection."""
    work_dir = new_folder(spark, "webhooks")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    producer = WebhookProducer(spark, work_dir, topic)
    producer.catch_up(stream_table(spark, data_dir, "webhook_bodies"))
    published = _cast_value_to_string(
        wire.parse_messages(topic.read("request_id BIGINT"))
    )
    accepted = published.selectExpr(
        "request_id", "true AS accepted", "msg_topic", "msg_value", "transaction_hash"
    )
    rejected = producer.refusals.read().selectExpr("request_id", "false AS accepted")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def republish_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored events to the topic as JSON logs and return the published messages."""
    topic = FolderTopic(spark, new_folder(spark, "history"))
    republish(read_table(spark, data_dir, "raw_events"), topic, unique_label())
    logs = derive_column_once(
        _cast_value_to_string(topic.read("id BIGINT")),
        "log",
        strict_json.parse_object("msg_value", WIRE_FIELDS),
    )
    return logs.selectExpr(
        "id",
        "msg_value",
        "log.blockNumber AS block_hex",
        "log.logIndex AS log_index_hex",
        "array_size(log.topics) AS topic_count",
    )


def feeds_to_decoded_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds through the topic into a new events table and decode the events as transfers."""
    work_dir = new_folder(spark, "dataflow")
    event_store = ParquetEvents(spark, f"{work_dir}/events")
    run_dataflow(
        stream_table(spark, data_dir, "subscription_frames"),
        stream_table(spark, data_dir, "webhook_bodies"),
        WATCHLIST_FILTER,
        FolderTopic(spark, f"{work_dir}/topic"),
        Loader(event_store, Quarantine(spark, f"{work_dir}/quarantine")),
        work_dir,
    )
    return decode_as_transfers(event_store.read()).select(
        *LOG_KEY, "contract_address", "block_number", *_DECODED_COLUMNS
    )


def _cast_value_to_string(messages: DataFrame) -> DataFrame:
    return derive_columns(messages, msg_value="CAST(msg_value AS STRING)")
