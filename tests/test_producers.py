"""Tests that producers publish incoming JSON values to the topic unchanged."""

import json
import logging
from decimal import Decimal

from chainlog.ingest.producers import SubscriptionProducer, WebhookProducer
from chainlog.operators import wire
from chainlog.operators.filters import LogFilter
from chainlog.plans import feeds
from chainlog.schemas import BODY_SCHEMA, FRAME_SCHEMA, MESSAGE_SCHEMA
from chainlog.sources.folders import AppendTable
from chainlog.sources.topic import FolderTopic, KafkaTopic, from_kafka_records
from chainlog.streaming.replay import simulate_crash
from tests.brute_force import basics
from tests.brute_force.ingestion import is_watched
from tests.support.builders import body, frame, log, message, make_notification
from tests.support.compare import assert_df_rows_equal, collect_records
from tests.support.datasets import Dataset, create_table_df


def test_publishes_full_log_of_watched_notifications(spark, data):
    rows = collect_records(feeds.subscription_feed_to_topic(spark, data.folder))
    expected = {
        log.place: log
        for c in basics.connections(data)
        for log in c.logs
        if is_watched(log)
    }
    assert rows and sorted((row.connection_id, row.frame_no) for row in rows) == sorted(
        expected
    )
    for row in rows:
        original = expected[row.connection_id, row.frame_no]
        assert (row.msg_topic, json.loads(row.msg_value)) == (
            "transaction",
            original.value,
        )
        assert (row.transaction_hash, row.raw_data) == (
            original.transaction_hash,
            original.raw_data,
        )


def test_publishes_one_message_per_valid_json_body(spark, data):
    expected = []
    for row in data.webhook_bodies:
        value = basics.load_json(row.body)
        accepted = (
            True,
            "transaction",
            row.body,
            basics.parse_log(value).transaction_hash,
        )
        expected.append(
            (
                row.request_id,
                *(
                    (False, None, None, None)
                    if value is basics.INVALID_JSON
                    else accepted
                ),
            )
        )
    assert_df_rows_equal(feeds.webhook_feed_to_topic(spark, data.folder), expected)


def test_republished_events_round_trip(spark, data):
    events_by_id = {
        row.id: row
        for row in data.raw_events
        if row.block_number >= 0 and row.log_index >= 0
    }
    rows = collect_records(feeds.republish_stored_events(spark, data.folder))
    assert sorted(row.id for row in rows) == sorted(events_by_id)
    for row in rows:
        event = events_by_id[row.id]
        topics = None if event.topics is None else basics.topic_list(event)
        assert (row.block_hex, row.log_index_hex) == (
            hex(event.block_number),
            hex(event.log_index),
        )
        assert row.topic_count == (None if topics is None else len(topics))
        assert json.loads(row.msg_value) == {
            "address": event.contract_address,
            "blockNumber": row.block_hex,
            "transactionHash": event.transaction_hash,
            "logIndex": row.log_index_hex,
            "topics": topics,
            "data": event.raw_data,
        }


def test_subscription_producer_keeps_connection_state_and_waits_for_late_responses(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "chainlog")
    landing_table = AppendTable(spark, str(tmp_path / "frames"), FRAME_SCHEMA)
    topic = FolderTopic(spark, str(tmp_path / "topic"), "logs")

    def publish_with_crash(*rows):
        landing_table.append(
            create_table_df(spark, "subscription_frames", rows),
            str(landing_table.next_number()),
        )
        simulate_crash(producer, landing_table.read_stream())
        producer.catch_up(landing_table.read_stream())
        return topic.read("connection_id BIGINT", "frame_no BIGINT").select(
            "connection_id", "frame_no"
        )

    producer = SubscriptionProducer(spark, str(tmp_path), topic, LogFilter())
    acknowledged = [
        frame(1, 0, {"result": "s"}),
        frame(1, 1, make_notification("s", log(1))),
    ]
    refused = [
        frame(2, 0, {"error": {"message": "over quota"}}),
        frame(2, 1, make_notification("s", log(2))),
    ]
    out_of_order = [
        frame(3, 1, make_notification("t", log(3))),
        frame(3, 2, make_notification("stale", log(4))),
    ]
    assert_df_rows_equal(
        publish_with_crash(*acknowledged, *refused, *out_of_order), [(1, 1)]
    )
    assert "1 subscriptions refused: over quota" in caplog.text
    assert "delivered 1 messages to logs" in caplog.text

    later_frames = [
        frame(1, 2, make_notification("s", log(5))),
        frame(3, 0, {"result": "t"}),
    ]
    assert_df_rows_equal(
        publish_with_crash(*later_frames, *acknowledged, *out_of_order),
        [(1, 1), (1, 2), (3, 1)],
    )
    assert_df_rows_equal(
        producer.held.read().select("connection_id", "frame_no"), [(2, 1), (3, 2)]
    )


def test_preserves_json_number_precision(spark, tmp_path):
    numbers = [
        "1234567890.123456789012345678",
        "1e400",
        "1e3",
        "-0",
        "1.50",
        "12345678901234567890.5",
        "9" * 1100,
    ]
    logs = [
        f'{{"address":{n},"topics":["#1",{n}],"data":{{"s":[{n},"#2.5",":1.0"]}},"removed":true}}'
        for n in numbers
    ]
    payloads = [
        {"result": "s"},
        *(f'{{"params":{{"subscription":"s","result":{text}}}}}' for text in logs),
    ]
    data = Dataset.write(
        tmp_path, subscription_frames=[frame(1, *pair) for pair in enumerate(payloads)]
    )
    published = collect_records(
        feeds.subscription_feed_to_topic(spark, data.folder, LogFilter()).orderBy(
            "frame_no"
        )
    )
    for row, text in zip(published, logs, strict=True):
        assert json.loads(row.msg_value, parse_float=Decimal) == json.loads(
            text, parse_float=Decimal
        )

    parsed_df = wire.parse_messages(
        create_table_df(
            spark, "topic_messages", [message(*pair) for pair in enumerate(logs)]
        )
    )
    expected = [(n, f"#1,{n}", f'{{"s":[{n},"#2.5",":1.0"]}}', True) for n in numbers]
    assert_df_rows_equal(
        parsed_df.select("contract_address", "topics", "raw_data", "removed"), expected
    )


def test_text_prefilter_has_no_false_negatives(spark):
    addresses = ['"0xab"', '"0XAB"', r'"0x\u0061b"', '"0xabc"', '" 0xab"', "5", "null"]
    json_df = spark.createDataFrame(
        [(f'{{"address": {address}}}',) for address in addresses], "text STRING"
    )
    logs_df = wire.parse_logs(json_df, "text")
    for log_filter, candidate_count, match_count in [
        (LogFilter("0xAb"), 3, 3),
        (LogFilter(["0xab", "5"]), 7, 4),
    ]:
        candidates_df = logs_df.where(log_filter.screen("text"))
        assert candidates_df.count() == candidate_count
        assert (
            candidates_df.where(log_filter.condition()).count()
            == logs_df.where(log_filter.condition()).count()
            == match_count
        )


def test_webhook_producer_resumes_from_checkpoint(spark, tmp_path):
    landing_table = AppendTable(spark, str(tmp_path / "bodies"), BODY_SCHEMA)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for batch_id, payloads in enumerate([["1", "x"], ["y"], ["2", "3"]]):
        rows = [body(10 * batch_id + i, payload) for i, payload in enumerate(payloads)]
        landing_table.append(
            create_table_df(spark, "webhook_bodies", rows), f"part-{batch_id}"
        )
        WebhookProducer(spark, str(tmp_path), topic).catch_up(
            landing_table.read_stream()
        )
    published = topic.read().orderBy("msg_partition", "msg_offset").collect()
    assert [row.msg_value for row in published] == [b"1", b"2", b"3"]


def test_kafka_source_uses_earliest_offsets_and_message_schema(spark):
    options = KafkaTopic(spark, "broker:9092", batch_limit=500).source_options()
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "transaction",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    kafka_schema = "key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP, timestampType INT"
    messages_df = from_kafka_records(spark.createDataFrame([], kafka_schema))
    assert messages_df.schema == spark.createDataFrame([], MESSAGE_SCHEMA).schema
