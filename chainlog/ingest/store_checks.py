"""Quality checks for stored events: errors not caught by constraints, coverage gaps and drift from the topic."""

from pyspark.sql import DataFrame

from chainlog.functions import topics, words
from chainlog.operators.decoding import lowercase_columns
from chainlog.operators.gaps import gaps
from chainlog.operators.groups import derive_columns, lookup, aggregate_by_key
from chainlog.operators.ordered import max_before, with_running_aggregates
from chainlog.operators.wire import parse_valid_messages
from chainlog.protocol import MAX_TOPICS
from chainlog.schemas import LOG_KEY
from chainlog.workspace import materialize

# Predicates that every lowercased row must satisfy, keyed by the check name reported on failure.
_ROW_RULES = {
    "bad_address": words.matches("contract_address", words.ADDRESS_PATTERN),
    "bad_hash": words.matches("transaction_hash", words.WORD_PATTERN),
    "bad_topics": words.matches(
        "topics",
        f"|{words.WORD_PATTERN}(?:,{words.WORD_PATTERN}){{0,{MAX_TOPICS - 1}}}",
    ),
    "bad_data": words.is_slot_aligned("raw_data"),
    "signature_mismatch": f"coalesce(event_signature, '') = coalesce({topics.topic_at('topics', 1)}, '')",
}

# Case-insensitive hash of a log's content, so duplicates can be compared without shuffling their payloads.
_CONTENT_DIGEST = """unhex(sha2(to_json(array(
    lower(contract_address), CAST(block_number AS STRING), lower(topics), lower(raw_data))), 256))"""


def audit(events: DataFrame) -> DataFrame:
    """Validate events and return one row per event ``id`` and failed ``check_name``."""
    normalized = lowercase_columns(events)
    check_exprs = ", ".join(
        f"if({rule}, NULL, '{check_name}')" for check_name, rule in _ROW_RULES.items()
    )
    malformed = normalized.selectExpr(
        "id", f"explode(array({check_exprs})) AS check_name"
    ).where("check_name IS NOT NULL")

    # Few keys fail these checks. Materializing them gives Spark their size, so the join avoids a second shuffle.
    duplicate_keys = aggregate_by_key(
        normalized, LOG_KEY, first_id="min(id)", copies="count(*)"
    ).where("copies > 1")
    duplicates = lookup(
        normalized.select("id", *LOG_KEY), materialize(duplicate_keys), LOG_KEY
    ).where("id > first_id")

    position_key = ["block_number", "log_index"]
    conflicting_keys = aggregate_by_key(
        normalized, position_key, transactions="count(DISTINCT transaction_hash)"
    ).where("transactions > 1")
    conflicts = lookup(
        normalized.select("id", *position_key),
        materialize(conflicting_keys),
        position_key,
        "left_semi",
    )

    return malformed.union(duplicates.selectExpr("id", "'case_duplicate'")).union(
        conflicts.selectExpr("id", "'position_clash'")
    )


def find_undecodable_amounts(events: DataFrame) -> DataFrame:
    """Return the events that would fail strict amount decoding, with the ``reason``."""
    reason_expr = f"{words.amount_decode_error('raw_data')} AS reason"
    with_reason = events.selectExpr(
        "id", "contract_address", reason_expr, "length(raw_data) AS data_length"
    )
    return with_reason.where("reason IS NOT NULL")


def find_late_events(events: DataFrame) -> DataFrame:
    """Return events stored after a higher block, which a model using a block number watermark would miss."""
    event_blocks = events.select("id", "contract_address", "block_number")
    with_head = with_running_aggregates(
        event_blocks, [], ["id"], head_block=max_before("block_number")
    )
    return derive_columns(
        with_head.where("block_number < head_block"),
        blocks_late="head_block - block_number",
    )


def find_coverage_gaps(
    events: DataFrame, messages: DataFrame, min_blocks: int = 25
) -> DataFrame:
    """Return ranges of at least ``min_blocks`` consecutive blocks with no logs in either the store or the topic."""
    seen_blocks = (
        events.select("block_number")
        .union(parse_valid_messages(messages).select("block_number"))
        .distinct()
    )
    return gaps(seen_blocks, [], "block_number", min_size=min_blocks).selectExpr(
        "first_missing AS first_block",
        "last_missing AS last_block",
        "missing_count AS missing_blocks",
    )


def reconcile(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Report, for each key on the topic, whether the stored event is missing, matches all its messages or differs."""
    message_digests = parse_valid_messages(messages).selectExpr(
        *LOG_KEY, f"{_CONTENT_DIGEST} AS content"
    )
    stored_digests = events.selectExpr(*LOG_KEY, f"{_CONTENT_DIGEST} AS content", "id")
    per_version = aggregate_by_key(
        message_digests.unionByName(stored_digests, allowMissingColumns=True),
        [*LOG_KEY, "content"],
        copies="count_if(id IS NULL)",
        id="min(id)",
    )
    per_key = aggregate_by_key(
        per_version,
        LOG_KEY,
        messages="sum(copies)",
        versions="count_if(copies > 0)",
        stored_id="min(id)",
        seen="count(*)",
    )
    status_expr = "CASE WHEN stored_id IS NULL THEN 'missing' WHEN seen = 1 THEN 'equal' ELSE 'different' END"
    return derive_columns(per_key.where("messages > 0"), status=status_expr).drop(
        "seen"
    )
