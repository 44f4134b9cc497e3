"""Chain reorganization handling. The loader ignores reorgs, so orphaned logs stay stored until this merge runs."""

from pyspark.sql import DataFrame

from chainlog.functions.clock import MICROS_PER_SECOND
from chainlog.functions.expressions import struct
from chainlog.operators.constraints import as_new_events
from chainlog.operators.groups import derive_columns, lookup, aggregate_by_key
from chainlog.operators.screening import split_by_bloom_filter, bloom_join
from chainlog.operators.wire import parse_valid_messages
from chainlog.schemas import ARRIVAL_ORDER, EVENT_COLUMNS, LOG_COLUMNS, LOG_KEY
from chainlog.sources.event_store import ParquetEvents
from chainlog.workspace import checkpoint, materialize_measured, drop_scratch_tables

_CONTENT_COLUMNS = tuple(name for name in LOG_COLUMNS if name not in LOG_KEY)


def get_latest_live_versions(messages: DataFrame) -> DataFrame:
    """Return each key's latest message from a non-retracted block. ``is_live`` is false if there is none."""
    per_block = aggregate_by_key(
        parse_valid_messages(messages),
        [*LOG_KEY, "block_hash"],
        retracted="bool_or(removed)",
        latest=f"max({struct([*ARRIVAL_ORDER, *_CONTENT_COLUMNS])})",
    )
    per_key = aggregate_by_key(
        per_block, LOG_KEY, live="max(latest) FILTER (WHERE NOT retracted)"
    )
    return per_key.selectExpr(
        *LOG_KEY,
        *(f"live.{name}" for name in _CONTENT_COLUMNS),
        "live IS NOT NULL AS is_live",
    )


def summarize_orphaned_blocks(messages: DataFrame) -> DataFrame:
    """Summarize retracted logs, re-included transactions and retraction delay for each orphaned block.

    A transaction counts as re-included if it has a non-retracted log. ``exposed_seconds`` is the time from
    the block's first message to its last retraction, which indicates how long logs should be buffered.
    """
    block_key = ["block_number", "block_hash"]
    logs = aggregate_by_key(
        parse_valid_messages(messages),
        [*block_key, *LOG_KEY],
        first_seen="min(msg_time)",
        retracted_at="max(msg_time) FILTER (WHERE removed)",
    )
    logs = checkpoint(logs)
    live_transactions = (
        logs.where("retracted_at IS NULL")
        .selectExpr("transaction_hash", "true AS came_back")
        .distinct()
    )
    blocks = aggregate_by_key(
        lookup(logs, live_transactions, ["transaction_hash"], "left"),
        block_key,
        retracted_logs="count(retracted_at)",
        retracted_transactions="count(DISTINCT transaction_hash) FILTER (WHERE retracted_at IS NOT NULL)",
        returned_transactions="count(DISTINCT transaction_hash) FILTER (WHERE retracted_at IS NOT NULL AND came_back)",
        exposed_seconds=f"(unix_micros(max(retracted_at)) - unix_micros(min(first_seen))) / {MICROS_PER_SECOND}",
    )
    return blocks.where("retracted_logs > 0")


def merge_reorganizations(table: ParquetEvents, messages: DataFrame) -> DataFrame:
    """Delete retracted logs, upsert live logs and return the table with each row's ``outcome``.

    Existing rows keep their id and ingestion time. A single scan finds the files containing changed rows, and
    only those are rewritten, so rerunning a merge writes nothing. Before each join, a Bloom filter prunes logs
    that exist only in the table or only on the topic.
    """
    content_struct = struct(_CONTENT_COLUMNS)
    max_id = table.highest_id()
    versions, metrics = materialize_measured(
        get_latest_live_versions(messages), rows="count(*)"
    )
    stored, _ = split_by_bloom_filter(
        table.read_for_correction(), versions, metrics["rows"]
    )
    stored, metrics = materialize_measured(
        stored.selectExpr(
            *LOG_KEY, "id", "ingested_at", "file", f"{content_struct} AS stored"
        ),
        rows="count(*)",
    )
    matched = bloom_join(versions, stored, metrics["rows"])
    matched = derive_columns(
        matched, differs=f"NOT if(is_live, {content_struct}, NULL) <=> stored"
    ).drop("stored")
    matched, metrics = materialize_measured(
        matched, rows="count(*)", outdated="count_if(differs)"
    )
    updates = matched.selectExpr(*LOG_KEY, "'updated' AS outcome")
    new_logs = bloom_join(
        versions.where("is_live"), updates, metrics["rows"], "left_anti"
    )
    if metrics["outdated"] or not new_logs.isEmpty():
        outdated = matched.where("differs")
        inserts = as_new_events(new_logs, max_id)
        table.correct(
            outdated,
            outdated.where("is_live").select(*EVENT_COLUMNS).unionByName(inserts),
        )
    drop_scratch_tables(versions, stored)

    merged = bloom_join(table.read(), updates, metrics["rows"], "left")
    return derive_columns(
        merged, outcome=f"coalesce(outcome, if(id > {max_id}, 'inserted', 'kept'))"
    )
