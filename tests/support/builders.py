"""Row builders for tests. All addresses, hashes and payloads are synthetic."""

import json
from datetime import UTC, datetime, timedelta

from chainlog.protocol import TRANSFER

START_TIME = datetime(2025, 3, 30, 23, 30, tzinfo=UTC)


def slot(number):
    return f"{number % 2**256:064x}"


def word(*numbers):
    return "0x" + "".join(map(slot, numbers))


def address(number):
    return f"0x{number:040x}"


def make_timestamp(seconds):
    return START_TIME + timedelta(seconds=seconds)


def event(row_id, topics, data="0x", contract=0xAA, **overrides):
    """Build a ``raw_events`` row. By default, the block number and transaction hash are derived from ``row_id``."""
    return {
        "id": row_id,
        "contract_address": address(contract),
        "block_number": row_id,
        "transaction_hash": word(row_id),
        "log_index": 0,
        "event_signature": topics[0] if topics else None,
        "topics": ",".join(topics),
        "raw_data": data,
        "ingested_at": START_TIME,
        **overrides,
    }


def transfer(row_id, sender, recipient, amount=1, token=0xAA, **overrides):
    return event(
        row_id,
        [TRANSFER, word(sender), word(recipient)],
        word(amount),
        token,
        **overrides,
    )


def payments(transfer_specs, token=0xAA, first_id=1):
    """Build one transfer per (sender, recipient) or (sender, recipient, amount) tuple, preserving order."""
    return [
        transfer(row_id, *spec, token=token)
        for row_id, spec in enumerate(transfer_specs, first_id)
    ]


def log(transaction, block=100, sender=1, recipient=2, amount=5, **overrides):
    """Build a Transfer log in JSON-RPC wire format."""
    return {
        "address": address(0xAA),
        "blockNumber": hex(block),
        "transactionHash": word(transaction),
        "logIndex": "0x0",
        "topics": [TRANSFER, word(sender), word(recipient)],
        "data": word(amount),
        **overrides,
    }


def _text(payload):
    return (
        payload
        if payload is None or isinstance(payload, str | bytes)
        else json.dumps(payload)
    )


def message(offset, payload, seconds=None, partition=0):
    value = _text(payload)
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "msg_topic": "transaction",
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_time": make_timestamp(offset if seconds is None else seconds),
    }


def frame(connection_id, number, payload, seconds=None, subscriber_id=1):
    return {
        "connection_id": connection_id,
        "frame_no": number,
        "subscriber_id": subscriber_id,
        "received_at": make_timestamp(number if seconds is None else seconds),
        "frame": _text(payload),
    }


def make_notification(subscription_id, result):
    return {
        "method": "eth_subscription",
        "params": {"subscription": subscription_id, "result": result},
    }


def body(request_id, payload, seconds=None):
    return {
        "request_id": request_id,
        "received_at": make_timestamp(request_id if seconds is None else seconds),
        "body": _text(payload),
    }


def make_abi_row(abi_id, signature, event_name, *inputs):
    """Build an ABI row from Solidity-style input declarations, such as ``"address indexed owner"``."""
    input_tokens = [declaration.split() for declaration in inputs]
    return {
        "abi_id": abi_id,
        "event_signature": signature,
        "event_name": event_name,
        "inputs": [
            {"param_type": t[0], "is_indexed": "indexed" in t, "param_name": t[-1]}
            for t in input_tokens
        ],
    }
