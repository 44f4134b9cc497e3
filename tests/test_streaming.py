"""Tests for crash recovery and out-of-order records in the streaming jobs."""

from datetime import timedelta
from itertools import pairwise

import pytest

from chainlog.operators.directory import get_labeled_addresses
from chainlog.plans import live
from chainlog.schemas import BODY_SCHEMA, FRAME_SCHEMA, MESSAGE_SCHEMA
from chainlog.sources.folders import AppendTable
from chainlog.sources.tables import read_table
from chainlog.streaming.confirmation import ConfirmedLogs
from chainlog.streaming.feed_match import FeedMatcher, union_feeds
from chainlog.streaming.replay import replay_slices, simulate_crash
from chainlog.streaming.tokens import LiveBalances, SlidingVolume, WalletAlerts
from chainlog.streaming.traffic import (
    ContractSessions,
    RecentDuplicateFilter,
    WindowCounts,
)
from tests.brute_force import basics, streams
from tests.support.builders import (
    make_timestamp,
    body,
    frame,
    log,
    message,
    make_notification,
    word,
)
from tests.support.compare import assert_df_rows_equal, collect_records
from tests.support.datasets import create_table_df


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a job on one batch of messages and reads its output table."""
    topic = AppendTable(spark, str(tmp_path / "topic"), MESSAGE_SCHEMA)

    def run_batch(job, *messages):
        topic.append(
            create_table_df(spark, "topic_messages", messages), str(topic.next_number())
        )
        job.catch_up(topic.read_stream())
        return job.table.read()

    return run_batch


@pytest.mark.parametrize(
    ("job_type", "brute_force"),
    [
        (WindowCounts, streams.stream_contract_window_counts),
        (ContractSessions, streams.stream_contract_sessions),
        (SlidingVolume, streams.stream_sliding_transfer_volume),
        (LiveBalances, streams.stream_live_balances),
        (ConfirmedLogs, streams.stream_confirmed_logs),
        (WalletAlerts, streams.stream_flagged_wallet_alerts),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, awkward, tmp_path, job_type, brute_force
):
    flagged_df = get_labeled_addresses(
        read_table(spark, awkward.folder, "wallet_labels"), "phishing"
    )
    job = job_type(
        spark, str(tmp_path), *([flagged_df] if job_type is WalletAlerts else [])
    )
    slices = replay_slices(
        read_table(spark, awkward.folder, "topic_messages"),
        "msg_time",
        str(tmp_path / "topic"),
        2,
    )
    job.catch_up(next(slices))
    stream_df = next(slices)
    simulate_crash(job, stream_df)
    job.catch_up(stream_df)
    assert_df_rows_equal(job.table.read(), brute_force(awkward))


@pytest.mark.parametrize(
    ("job_type", "brute_force"),
    [
        (WindowCounts, streams.stream_contract_window_counts),
        (ContractSessions, streams.stream_contract_sessions),
        (LiveBalances, streams.stream_live_balances),
    ],
)
def test_results_are_independent_of_arrival_order(
    spark, awkward, tmp_path, deliver, job_type, brute_force
):
    job = job_type(spark, str(tmp_path))
    for partition in (2, 0, 1):
        result_df = deliver(
            job,
            *(
                vars(row)
                for row in awkward.topic_messages
                if row.msg_partition == partition
            ),
        )
    assert_df_rows_equal(result_df, brute_force(awkward))


def test_late_message_merges_two_sessions(spark, tmp_path, deliver):
    job = ContractSessions(spark, str(tmp_path))
    assert (
        deliver(
            job, *(message(seconds, log(1, seconds)) for seconds in (0, 600, 901))
        ).count()
        == 3
    )
    sessions_df = deliver(job, message(300, log(2, 5))).drop("contract_address")
    assert_df_rows_equal(
        sessions_df,
        [
            (make_timestamp(0), make_timestamp(600), 3, 0, 600),
            (make_timestamp(901), make_timestamp(901), 1, 901, 901),
        ],
    )


def test_retraction_reverts_balances_from_earlier_batch(spark, tmp_path, deliver):
    job = LiveBalances(spark, str(tmp_path))
    assert deliver(job, message(0, log(1))).count() == 2
    assert (
        deliver(job, message(1, log(1, removed=True)), message(2, log(1))).count() == 0
    )


def test_each_late_duplicate_with_earlier_timestamp_replaces_current_version(
    spark, tmp_path, deliver
):
    job = LiveBalances(spark, str(tmp_path))
    versions = [
        (9, log(1), ["5", "-5"]),
        (8, log(1, data="0x"), []),
        (7, log(1, amount=3), ["3", "-3"]),
    ]
    for seconds, payload, expected_balances in versions:
        assert_df_rows_equal(
            deliver(job, message(seconds, payload)).select("balance"),
            zip(expected_balances),
        )


def test_in_order_batch_does_not_read_history(spark, tmp_path, monkeypatch):
    topic, frames_table, bodies_table = (
        AppendTable(spark, str(tmp_path / name), schema)
        for name, schema in (
            ("topic", MESSAGE_SCHEMA),
            ("frames", FRAME_SCHEMA),
            ("bodies", BODY_SCHEMA),
        )
    )
    balances_job = LiveBalances(spark, str(tmp_path / "balances"))
    matcher_job = FeedMatcher(spark, str(tmp_path / "matches"))
    with monkeypatch.context() as patch:
        patch.delattr(AppendTable, "read_paths")
        for i, payload in enumerate([{"result": "s"}, make_notification("s", log(0))]):
            topic.append(
                create_table_df(spark, "topic_messages", [message(i, log(i))]), str(i)
            )
            frames_table.append(
                create_table_df(spark, "subscription_frames", [frame(1, i, payload)]),
                str(i),
            )
            bodies_table.append(
                create_table_df(spark, "webhook_bodies", [body(i, log(i))]), str(i)
            )
            balances_job.catch_up(topic.read_stream())
            matcher_job.catch_up(
                union_feeds(frames_table.read_stream(), bodies_table.read_stream())
            )
    assert_df_rows_equal(
        balances_job.table.read().select("balance"), [("10",), ("-10",)]
    )
    assert_df_rows_equal(
        matcher_job.table.read().select("status"),
        [("webhook_first",), ("webhook_only",)],
    )


def test_retraction_applies_only_until_log_is_confirmed(spark, tmp_path, deliver):
    job = ConfirmedLogs(spark, str(tmp_path))
    assert (
        deliver(
            job, *(message(i, log(i)) for i in (1, 2, 3)), message(4, log(8, 163))
        ).count()
        == 0
    )
    retraction_at_new_head = message(6, log(2, 164, removed=True))
    result_df = deliver(
        job,
        message(5, log(1, removed=True)),
        retraction_at_new_head,
        message(7, log(3, removed=True)),
    )
    assert_df_rows_equal(result_df.select("transaction_hash"), [(word(3),)])


def test_drops_duplicates_within_dedup_window(spark, data):
    logs = {log.place: log for log in basics.parse_valid_messages(data)}
    rows = collect_records(live.stream_drop_recent_duplicates(spark, data.folder))
    emitted_logs = [logs[row.msg_partition, row.msg_offset] for row in rows]
    assert [(row.msg_time, basics.key(row)) for row in rows] == [
        (log.time, basics.key(log)) for log in emitted_logs
    ]
    emitted_by_key = basics.group_by(emitted_logs, basics.key)
    assert emitted_by_key.keys() == {basics.key(log) for log in logs.values()}
    for group in emitted_by_key.values():
        assert all(
            b - a >= timedelta(minutes=10)
            for a, b in pairwise(sorted(log.time for log in group))
        )


def test_dedup_expires_old_keys(spark, tmp_path, deliver):
    job = RecentDuplicateFilter(spark, str(tmp_path))
    deliver(job, message(0, log(1)))
    deliver(job, message(599, log(1)), message(3600, log(2)))
    assert_df_rows_equal(
        deliver(job, message(3601, log(1))).select("msg_offset"),
        [(0,), (3600,), (3601,)],
    )


def test_dedup_keeps_new_keys_and_drops_duplicates_despite_clock_skew(
    spark, tmp_path, deliver
):
    job = RecentDuplicateFilter(spark, str(tmp_path))
    seconds_per_day = 86_400
    deliver(job, message(0, log(1), 0))
    deliver(job, message(1, log(2), seconds_per_day))
    deliver(job, message(2, log(3), 5), message(3, log(1), -599))
    result_df = deliver(
        job,
        message(4, log(4), -3600, partition=1),
        message(5, log(2), seconds_per_day + 1),
    )
    assert_df_rows_equal(result_df.select("msg_offset"), [(0,), (1,), (2,), (4,)])
    future_micros = int(make_timestamp(2 * seconds_per_day).timestamp() * 1e6)
    assert not job.remembered([(future_micros, future_micros)]).inputFiles()


def test_pre_epoch_messages_are_not_treated_as_late(spark, tmp_path, deliver):
    job = RecentDuplicateFilter(spark, str(tmp_path))
    epoch_offset = -make_timestamp(0).timestamp()
    deliver(job, message(0, log(1), epoch_offset - 1))
    result_df = deliver(
        job, message(1, log(1), epoch_offset), message(2, log(2), epoch_offset)
    )
    assert_df_rows_equal(result_df.select("msg_offset"), [(0,), (2,)])


def test_feed_matches_are_recomputed_after_late_response(spark, tmp_path):
    frames_table = AppendTable(spark, str(tmp_path / "frames"), FRAME_SCHEMA)
    bodies_table = AppendTable(spark, str(tmp_path / "bodies"), BODY_SCHEMA)
    job = FeedMatcher(spark, str(tmp_path))
    stream_df = union_feeds(frames_table.read_stream(), bodies_table.read_stream())

    def run_batch_with_crash(*rows):
        frames_table.append(
            create_table_df(spark, "subscription_frames", rows),
            str(frames_table.next_number()),
        )
        simulate_crash(job, stream_df)
        job.catch_up(stream_df)
        return job.table.read().select("transaction_hash", "status")

    payloads = [
        {"result": "a"},
        make_notification("a", log(1)),
        make_notification("b", log(2)),
    ]
    initial_frames = [
        frame(1, frame_no, payload) for frame_no, payload in enumerate(payloads, 5)
    ]
    bodies_table.append(
        create_table_df(spark, "webhook_bodies", [body(7, log(2))]), "posted"
    )
    assert_df_rows_equal(
        run_batch_with_crash(*initial_frames),
        [(word(1), "subscription_only"), (word(2), "webhook_only")],
    )
    assert_df_rows_equal(
        run_batch_with_crash(frame(1, 0, {"result": "b"})),
        [(word(2), "subscription_first")],
    )
