"""Reference implementations of the ingestion, filtering and data quality jobs."""

import re
from collections import Counter
from itertools import pairwise

from chainlog.plans.feeds import WATCHED_RECIPIENTS_FILTER, WATCHLIST_FILTER
from chainlog.protocol import TRANSFER
from tests.brute_force import basics
from tests.brute_force.basics import (
    columns,
    deduplicate_logs,
    group_by,
    key,
    messages,
    parse_valid_messages,
)


def is_watched(log):
    watched = [address.lower() for address in WATCHLIST_FILTER.addresses]
    return (log.contract_address or "").lower() in watched and (
        log.event_signature or ""
    ).lower() == TRANSFER


def _topics_match(topics, topic_filters):
    return len(topics) >= len(topic_filters) and all(
        not allowed
        or None in allowed
        or (topic is not None and topic.lower() in [a.lower() for a in allowed])
        for topic, allowed in zip(topics, topic_filters, strict=False)
    )


def normalize_messages(data):
    return [(*log.place, *columns(log)) for log in messages(data)]


def consume_topic_to_events(data):
    return [columns(log) for log in deduplicate_logs(messages(data))]


append_events_to_database = consume_topic_to_events


def _new_logs(data):
    stored_keys = {key(row) for row in data.raw_events}
    return [
        log for log in deduplicate_logs(messages(data)) if key(log) not in stored_keys
    ]


def consume_resume_after_stop(data):
    return [(*columns(row), False) for row in data.raw_events] + [
        (*columns(log), True) for log in _new_logs(data)
    ]


def backfill_new_logs(data):
    logs = sorted(
        _new_logs(data),
        key=lambda log: (log.block_number, log.log_index, log.transaction_hash),
    )
    max_id = max((row.id for row in data.raw_events), default=0)
    return [(event_id, *columns(log)) for event_id, log in enumerate(logs, max_id + 1)]


def quarantine_rejected_messages(data):
    stored_keys = {key(row) for row in data.raw_events}
    seen_keys = set()
    for log in messages(data):
        required = ("contract_address", "block_number", "transaction_hash")
        if not isinstance(log.value, dict):
            yield *log.place, "not_object", None, *key(log)
        elif not log.valid:
            yield *log.place, "missing_field", ",".join(
                n for n in required if getattr(log, n) is None
            ), *key(log)
        elif key(log) in stored_keys or key(log) in seen_keys:
            yield *log.place, (
                "already_stored" if key(log) in stored_keys else "repeated"
            ), None, *key(log)
        else:
            seen_keys.add(key(log))


def recover_batched_logs(data):
    known_keys = {key(row) for row in data.raw_events + parse_valid_messages(data)}
    unpacked = [
        basics.parse_log(c)
        for log in messages(data)
        if not log.valid
        for c in basics.candidates(log.value)[1]
    ]
    return [
        columns(log) for log in deduplicate_logs(unpacked) if key(log) not in known_keys
    ]


def orphaned_blocks(data):
    logs_by_key = group_by(
        parse_valid_messages(data),
        lambda log: (log.block_number, log.block_hash, *key(log)),
    )
    retracted_keys = {
        log_key
        for log_key, logs in logs_by_key.items()
        if any(log.removed for log in logs)
    }
    live_transactions = {
        transaction for _, _, transaction, _ in logs_by_key.keys() - retracted_keys
    }
    for block, log_keys in group_by(
        retracted_keys, lambda log_key: log_key[:2]
    ).items():
        block_logs = [
            log
            for log_key, logs in logs_by_key.items()
            if log_key[:2] == block
            for log in logs
        ]
        exposure = max(log.time for log in block_logs if log.removed) - min(
            log.time for log in block_logs
        )
        transactions = {log_key[2] for log_key in log_keys}
        yield *block, len(log_keys), len(transactions), len(
            transactions & live_transactions
        ), exposure.total_seconds()


def merge_reorg_retractions(data):
    table = {key(row): (*columns(row), "kept") for row in data.raw_events}
    for log_key, logs in group_by(parse_valid_messages(data), key).items():
        live_logs = [
            log
            for log in logs
            if not any(o.removed and o.block_hash == log.block_hash for o in logs)
        ]
        stored_row = table.pop(log_key, None)
        if live_logs:
            table[log_key] = (
                *columns(live_logs[-1]),
                "updated" if stored_row else "inserted",
            )
    return table.values()


def compact_event_archive(data):
    rows_by_key = group_by(
        data.raw_events, lambda row: (row.transaction_hash.lower(), row.log_index)
    )
    deduplicated = [min(rows, key=lambda row: row.id) for rows in rows_by_key.values()]
    for day, rows in group_by(
        deduplicated, lambda row: row.block_number // 7200
    ).items():
        contracts = {r.contract_address.lower() for r in rows}
        hashes = {r.transaction_hash.lower() for r in rows}
        blocks = [r.block_number for r in rows]
        data_length = sum(len(r.raw_data or "") for r in rows)
        yield day, len(rows), len(contracts), len(hashes), min(blocks), max(
            blocks
        ), data_length


def watchlist_transfers(data):
    return [
        (r.id, r.contract_address, r.block_number, *basics.decoded(r))
        for r in data.raw_events
        if is_watched(r)
    ]


def filter_logs_by_address(data):
    allowlist = {
        row.contract_address.lower()
        for row in data.known_contracts
        if row.contract_kind in ("token", "vault")
    }
    return [
        (r.id, *columns(r))
        for r in data.raw_events
        if not allowlist or r.contract_address.lower() in allowlist
    ]


def filter_logs_by_topics(data):
    matching_logs = [
        log
        for log in messages(data)
        if _topics_match(log.topic_list, WATCHED_RECIPIENTS_FILTER.topics)
    ]
    return [
        (*log.place, log.contract_address, log.transaction_hash, log.topics)
        for log in matching_logs
    ]


def route_logs_to_filters(data):
    for log_filter in data.log_filters:
        addresses = {
            address.lower()
            for address in log_filter.addresses or ()
            if address is not None
        }
        for row in data.raw_events:
            address_matches = (
                not log_filter.addresses or row.contract_address.lower() in addresses
            )
            if address_matches and _topics_match(
                basics.topic_list(row), log_filter.topics or ()
            ):
                yield log_filter.filter_id, row.id, row.block_number


def unwrap_notifications(data):
    return [
        (*log.place, log.time, *columns(log), log.removed)
        for c in basics.connections(data)
        for log in c.logs
    ]


def unpack_webhook_batches(data):
    return [
        (*log.place, *columns(log), log.removed)
        for log in basics.parse_webhook_logs(data)
    ]


def feeds_to_decoded_transfers(data):
    subscription_logs = [
        ((log.time, 0, log.place), log)
        for c in basics.connections(data)
        for log in c.logs
        if is_watched(log)
    ]
    bodies = data.webhook_bodies
    webhook_logs = [
        ((r.received_at, 1, r.request_id), basics.parse_log(basics.load_json(r.body)))
        for r in bodies
    ]
    for log in deduplicate_logs(
        log for _, log in sorted(subscription_logs + webhook_logs)
    ):
        yield *key(log), log.contract_address, log.block_number, *basics.decoded(log)


def subscription_responses(data):
    for connection in basics.connections(data):
        outcome = (
            ("ack", connection.response["result"], None)
            if connection.acknowledged
            else ("none", None, None)
        )
        if "error" in connection.response:
            error = connection.response["error"]
            error_message = basics.as_text(basics.as_object(error).get("message"))
            outcome = (
                "error",
                None,
                basics.compact(error) if error_message is None else error_message,
            )
        dropped_count = len(connection.frames) - 1 - len(connection.logs)
        yield connection.id, connection.frames[0].subscriber_id, *outcome, len(
            connection.logs
        ), dropped_count


def reconnect_refetch_ranges(data):
    for subscriber, attempts in group_by(
        basics.connections(data), lambda c: c.frames[0].subscriber_id
    ).items():
        attempts_with_blocks = []
        for index, attempt in enumerate(
            sorted(attempts, key=lambda c: (c.frames[0].received_at, c.id))
        ):
            if blocks := [
                log.block_number for log in attempt.logs if log.block_number is not None
            ]:
                attempts_with_blocks.append((index, attempt, blocks))
        for (prev_index, prev, prev_blocks), (index, current, blocks) in pairwise(
            attempts_with_blocks
        ):
            downtime = (
                max(frame.received_at for frame in prev.frames),
                current.frames[0].received_at,
            )
            yield current.id, subscriber, prev.id, max(prev_blocks), min(
                blocks
            ), index - prev_index - 1, *downtime


def topic_offset_gaps(data):
    for partition, rows in group_by(
        data.topic_messages, lambda row: row.msg_partition
    ).items():
        for before, after in pairwise(sorted(rows, key=lambda row: row.msg_offset)):
            if gap_size := after.msg_offset - before.msg_offset - 1:
                yield partition, before.msg_offset + 1, after.msg_offset - 1, gap_size, before.msg_time, after.msg_time


def strict_batch_verdicts(data):
    seen_keys, is_loaded = set(), True
    for batch_start, logs in group_by(
        messages(data), lambda log: basics.floor_time(log.time, 10)
    ).items():
        keys = [key(log) for log in logs if log.valid]
        invalid_count = len(logs) - len(keys)
        duplicate_count = len(keys) - len(set(keys) - seen_keys)
        seen_keys.update(keys)
        is_loaded = is_loaded and invalid_count + duplicate_count == 0
        yield batch_start, len(
            logs
        ), invalid_count, duplicate_count, invalid_count + duplicate_count == 0, is_loaded


def payload_field_drift(data):
    types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected_fields = (
        "address",
        "blockNumber",
        "transactionHash",
        "logIndex",
        "topics",
        "data",
    )
    object_logs = [log for log in messages(data) if isinstance(log.value, dict)]
    for date, logs in group_by(object_logs, lambda log: log.time.date()).items():
        counts = Counter(
            (name, types.get(type(value), "null"))
            for log in logs
            for name, value in log.value.items()
        )
        for (name, json_type), count in counts.items():
            yield date, name, json_type, count, count / len(
                logs
            ), name in expected_fields


def audit_stored_events(data):
    by_key = group_by(
        data.raw_events, lambda row: (row.transaction_hash.lower(), row.log_index)
    )
    by_position = group_by(
        data.raw_events, lambda row: (row.block_number, row.log_index)
    )
    for row in data.raw_events:
        tx_hash = row.transaction_hash.lower()
        violations = {
            "bad_address": not re.fullmatch(
                "0x[0-9a-f]{40}", row.contract_address.lower()
            ),
            "bad_hash": not re.fullmatch("0x[0-9a-f]{64}", tx_hash),
            "bad_topics": row.topics != ""
            and not 1 <= len(basics.topic_words(row)) <= 4,
            "bad_data": basics.data_slots(row) is None,
            "signature_mismatch": (row.event_signature or "").lower()
            != (row.topics or "").lower().split(",")[0],
            "case_duplicate": any(
                other.id < row.id for other in by_key[tx_hash, row.log_index]
            ),
            "position_clash": len(
                {
                    o.transaction_hash.lower()
                    for o in by_position[row.block_number, row.log_index]
                }
            )
            > 1,
        }
        yield from ((row.id, name) for name, failed in violations.items() if failed)


def undecodable_amounts(data):
    for row in data.raw_events:
        if (
            row.raw_data not in (None, "", "0x")
            and basics.decode_amount(row.raw_data) is None
        ):
            digits = row.raw_data[2:]
            length_error = "odd_length" if len(digits) % 2 else "too_short"
            reason = "not_hex" if re.search("[^0-9a-fA-F]", digits) else length_error
            yield row.id, row.contract_address, reason, len(row.raw_data)


def late_stored_events(data):
    head_block = None
    for row in sorted(data.raw_events, key=lambda row: row.id):
        if head_block is not None and row.block_number < head_block:
            yield row.id, row.contract_address, row.block_number, head_block, head_block - row.block_number
        else:
            head_block = row.block_number


def block_coverage_gaps(data):
    seen_blocks = sorted(
        {row.block_number for row in data.raw_events + parse_valid_messages(data)}
    )
    return [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(seen_blocks)
        if high - low > 25
    ]


def reconcile_topic_with_store(data):
    def normalize_content(log):
        return log.block_number, *(
            text and text.lower()
            for text in (log.contract_address, log.topics, log.raw_data)
        )

    stored_by_key = {key(row): row for row in data.raw_events}
    for log_key, logs in group_by(parse_valid_messages(data), key).items():
        versions, row = {normalize_content(log) for log in logs}, stored_by_key.get(
            log_key
        )
        status = (
            "missing"
            if row is None
            else "equal" if versions == {normalize_content(row)} else "different"
        )
        yield *log_key, len(logs), len(versions), row and row.id, status
