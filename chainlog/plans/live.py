"""Streaming jobs that replay archived records in several micro-batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from chainlog.operators.directory import get_labeled_addresses
from chainlog.sources.tables import read_table
from chainlog.streaming.confirmation import ConfirmedLogs
from chainlog.streaming.feed_match import FeedMatcher, union_feeds
from chainlog.streaming.replay import replay_slices, replay_messages, slice_count
from chainlog.streaming.tokens import LiveBalances, SlidingVolume, WalletAlerts
from chainlog.streaming.traffic import (
    ContractSessions,
    RecentDuplicateFilter,
    WindowCounts,
)
from chainlog.workspace import new_folder


def stream_contract_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each contract's traffic in ten-minute windows."""
    return _run_replay(spark, data_dir, WindowCounts)


def stream_contract_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each contract's activity using a five-minute inactivity gap."""
    return _run_replay(spark, data_dir, ContractSessions)


def stream_drop_recent_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages redelivered within ten minutes."""
    deduplicated = _run_replay(spark, data_dir, RecentDuplicateFilter)
    return deduplicated.select(
        "msg_partition", "msg_offset", "msg_time", "transaction_hash", "log_index"
    )


def stream_sliding_transfer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's exact transfer volume in one-hour windows that slide every 15 minutes."""
    return _run_replay(spark, data_dir, SlidingVolume)


def stream_live_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net balance changes from the topic, accounting for reorgs."""
    return _run_replay(spark, data_dir, LiveBalances)


def stream_confirmed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logs that reached 64 block confirmations without being removed by a reorg."""
    return _run_replay(spark, data_dir, ConfirmedLogs)


def stream_flagged_wallet_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per transfer involving a wallet reported for phishing."""
    phishing_addresses = get_labeled_addresses(
        read_table(spark, data_dir, "wallet_labels"), "phishing"
    )
    return _run_replay(spark, data_dir, WalletAlerts, flagged=phishing_addresses)


def stream_match_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log from either feed with its first arrival time on each."""
    work_dir = new_folder(spark, "stream")
    frames = read_table(spark, data_dir, "subscription_frames")
    bodies = read_table(spark, data_dir, "webhook_bodies")
    num_slices = slice_count(frames, bodies)
    frame_streams = replay_slices(
        frames, "received_at", f"{work_dir}/frames", num_slices
    )
    body_streams = replay_slices(
        bodies, "received_at", f"{work_dir}/bodies", num_slices
    )
    job = FeedMatcher(spark, work_dir)
    for frame_stream, body_stream in zip(frame_streams, body_streams, strict=True):
        job.catch_up(union_feeds(frame_stream, body_stream))
    return job.table.read()


def _run_replay(
    spark: SparkSession, data_dir: str, job_class: type, **options
) -> DataFrame:
    work_dir = new_folder(spark, "stream")
    job = job_class(spark, work_dir, **options)
    replay_messages(
        job, read_table(spark, data_dir, "topic_messages"), f"{work_dir}/topic"
    )
    return job.table.read()
