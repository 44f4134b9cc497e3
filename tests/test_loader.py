"""Tests for loading messages into Parquet and database stores: IDs, quarantine, strict mode and crash recovery."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from chainlog.operators import wire
from chainlog.schemas import MESSAGE_SCHEMA
from chainlog.sources import key_index
from chainlog.sources.event_store import ParquetEvents
from chainlog.sources.folders import AppendTable
from tests.support.builders import log, message, word
from tests.support.compare import assert_df_rows_equal, collect_records, collect_tuples
from tests.support.datasets import create_table_df


@pytest.fixture
def messages(spark):
    def create_messages_df(*payloads, first_offset=0):
        return create_table_df(
            spark,
            "topic_messages",
            [message(*pair) for pair in enumerate(payloads, first_offset)],
        )

    return create_messages_df


@pytest.fixture
def parquet(spark, tmp_path):
    return ParquetEvents(spark, str(tmp_path / "events"))


@pytest.fixture(params=["parquet", "database"])
def events(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def topic(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "topic"), MESSAGE_SCHEMA)


def create_keys_df(spark, *transactions):
    return spark.createDataFrame(_make_key_table(transactions))


def _make_key_table(transactions):
    log_indexes = pa.array([0] * len(transactions), pa.int32())
    return pa.table(
        {"transaction_hash": list(map(word, transactions)), "log_index": log_indexes}
    )


def test_key_lookup_file_count_stays_bounded_as_loads_accumulate(
    spark, parquet, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_index, "BUCKET_KEYS", 25)
    (generation_dir,) = (tmp_path / "events").iterdir()
    for load_number in range(240):
        load_dir = generation_dir / f"{load_number:010d}-1_{load_number + 1}"
        load_dir.mkdir()
        pq.write_table(_make_key_table([load_number]), load_dir / "part.parquet")
        if load_number % 20 == 19:
            stored_keys_df = parquet.stored_keys(
                create_keys_df(spark, load_number // 2, load_number + 1), 2
            )
            assert_df_rows_equal(stored_keys_df, [(word(load_number // 2), 0)])
            assert len(stored_keys_df.inputFiles()) <= 6
    assert parquet.stored_keys(create_keys_df(spark, *range(3000)), 3000).count() == 240


def test_streaming_normalization_matches_batch(spark, topic, messages, tmp_path):
    topic.append(messages(log(1), None, "[1]"), "all")
    writer = wire.normalize(topic.read_stream()).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    streamed_df = spark.read.parquet(str(tmp_path / "out"))
    assert_df_rows_equal(
        streamed_df.drop("ingested_at"),
        collect_tuples(wire.normalize(topic.read()).drop("ingested_at")),
    )
    assert len({row.ingested_at for row in collect_records(streamed_df)} - {None}) == 1
