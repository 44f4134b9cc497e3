"""Shared helpers for the reference implementations: log parsing, notifications and transfers."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

from chainlog.protocol import TRANSFER, ZERO_ADDRESS

INVALID_JSON = object()
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def floor_time(time, seconds):
    return time - (time - EPOCH) % timedelta(seconds=seconds)


def _reject_constant(constant):
    raise ValueError(constant)


def load_json(text):
    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text,
            parse_constant=_reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def as_object(value):
    return value if isinstance(value, dict) else {}


def compact(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def parse_quantity(value, bits):
    is_hex = isinstance(value, str) and re.fullmatch("0[xX][0-9a-fA-F]+", value)
    return int(value, 16) if is_hex and int(value, 16) < 2**bits else None


def parse_log(value, **extra):
    fields = as_object(value)
    topics = (
        [as_text(topic) for topic in fields["topics"]]
        if isinstance(fields.get("topics"), list)
        else []
    )
    log = SimpleNamespace(
        value=value,
        contract_address=as_text(fields.get("address")),
        block_number=parse_quantity(fields.get("blockNumber"), 63),
        transaction_hash=as_text(fields.get("transactionHash")),
        log_index=parse_quantity(fields.get("logIndex"), 31) or 0,
        event_signature=topics[0] if topics else None,
        topic_list=topics,
        topics=",".join(topic for topic in topics if topic is not None),
        raw_data=as_text(fields.get("data")),
        block_hash=as_text(fields.get("blockHash")),
        removed=fields.get("removed") is True,
        **extra,
    )
    log.valid = None not in (
        log.contract_address,
        log.block_number,
        log.transaction_hash,
    )
    return log


def key(log):
    return log.transaction_hash, log.log_index


def columns(log):
    return (
        log.contract_address,
        log.block_number,
        *key(log),
        log.event_signature,
        log.topics,
        log.raw_data,
    )


def messages(data):
    """Parse all topic messages and return them in arrival order."""
    rows = sorted(
        data.topic_messages,
        key=lambda row: (row.msg_time, row.msg_partition, row.msg_offset),
    )
    return [
        parse_log(
            load_json(r.msg_value),
            time=r.msg_time,
            place=(r.msg_partition, r.msg_offset),
        )
        for r in rows
    ]


def parse_valid_messages(data):
    return [log for log in messages(data) if log.valid]


def deduplicate_logs(logs):
    return [
        duplicates[0]
        for duplicates in group_by((log for log in logs if log.valid), key).values()
    ]


def connections(data):
    """Yield each connection's ordered frames, subscription response, acknowledgement flag and notification logs."""
    for connection_id, rows in group_by(
        data.subscription_frames, lambda row: row.connection_id
    ).items():
        frames = [
            duplicates[0]
            for _, duplicates in sorted(
                group_by(rows, lambda row: row.frame_no).items()
            )
        ]
        response = as_object(load_json(frames[0].frame))
        acknowledged = "error" not in response and isinstance(
            response.get("result"), str
        )
        notifications = [
            (frame, as_object(as_object(load_json(frame.frame)).get("params")))
            for frame in frames[1:]
        ]
        logs = [
            parse_log(
                params.get("result"),
                time=frame.received_at,
                place=(connection_id, frame.frame_no),
            )
            for frame, params in notifications
            if acknowledged and params.get("subscription") == response["result"]
        ]
        yield SimpleNamespace(
            id=connection_id,
            frames=frames,
            response=response,
            acknowledged=acknowledged,
            logs=logs,
        )


def candidates(payload):
    """Return the payload's shape and the candidate logs it contains."""
    if isinstance(payload, list):
        return "array", payload
    nested_logs = as_object(as_object(payload).get("event")).get("logs")
    return (
        ("envelope", nested_logs)
        if isinstance(nested_logs, list)
        else ("flat", [payload])
    )


def parse_webhook_logs(data):
    for row in data.webhook_bodies:
        shape, values = candidates(load_json(row.body))
        for number, candidate in enumerate(values, 1):
            log = parse_log(
                candidate, time=row.received_at, place=(row.request_id, number, shape)
            )
            if log.valid:
                yield log


def topic_list(row):
    return row.topics.split(",") if row.topics else []


def decode_address(topic):
    return "0x" + topic[-40:] if len(topic or "") >= 42 else None


def decode_amount(data):
    digits = (data or "")[2:]
    return (
        str(int(digits[:64], 16))
        if re.fullmatch("[0-9a-fA-F]{64,}", digits) and len(digits) % 2 == 0
        else None
    )


def decoded(row):
    topics = [*topic_list(row), "", "", ""]
    return (
        decode_address(topics[1]),
        decode_address(topics[2]),
        decode_amount(row.raw_data),
    )


def topic_words(row):
    """Return the lowercased topics, or an empty list if any is not a 32-byte hex word."""
    topics = [topic.lower() for topic in topic_list(row)]
    return (
        topics if all(re.fullmatch("0x[0-9a-f]{64}", topic) for topic in topics) else []
    )


def data_slots(row):
    """Decode the data as unsigned integers, or return None unless it consists of complete 32-byte hex slots."""
    text = (row.raw_data or "").lower()
    if not re.fullmatch("0x([0-9a-f]{64})*", text):
        return None
    return [int(text[start : start + 64], 16) for start in range(2, len(text), 64)]


def signed(number):
    return number - 2**256 if number >= 2**255 else number


def typed_events(rows, signatures, topic_count, slot_count=None):
    for row in rows:
        topics, slots = topic_words(row), data_slots(row)
        if (
            len(topics) == topic_count
            and topics[0] in signatures
            and slot_count in (None, len(slots or ()))
        ):
            yield SimpleNamespace(
                row=row,
                id=getattr(row, "id", None),
                block=row.block_number,
                day=row.block_number // 7200,
                token=row.contract_address.lower(),
                transaction=row.transaction_hash.lower(),
                topics=topics,
                parties=["0x" + topic[-40:] for topic in topics[1:]],
                slots=slots,
            )


def as_transfers(rows):
    events = list(typed_events(rows, [TRANSFER], 3, 1))
    for event in events:
        (event.sender, event.recipient), (event.amount,) = event.parties, event.slots
    return events


def sort_by_chain_order(data):
    return sorted(
        data.raw_events, key=lambda row: (row.block_number, row.log_index, row.id)
    )


def transfers(data):
    return as_transfers(sort_by_chain_order(data))


def payments(data):
    return [
        t
        for t in transfers(data)
        if t.amount and t.sender != t.recipient and ZERO_ADDRESS not in t.parties
    ]


def changes(events):
    """Map each (token, address) to its (signed amount, transfer) entries in order, excluding the zero address."""
    ledger = defaultdict(list)
    for event in events:
        ledger[event.token, event.sender].append((-event.amount, event))
        ledger[event.token, event.recipient].append((event.amount, event))
    return {
        balance_key: entries
        for balance_key, entries in ledger.items()
        if balance_key[1] != ZERO_ADDRESS
    }


def net_amount(entries):
    return sum(amount for amount, _ in entries)


def get_labeled_addresses(data, *labels):
    return {
        row.wallet_address.lower()
        for row in data.wallet_labels
        if row.wallet_label in labels
    }


def get_latest_entries(data):
    return {
        row.contract_address.lower(): row
        for row in sorted(data.known_contracts, key=lambda row: row.entry_id)
    }
