"""A synthetic dataset dense in edge cases, including deliberately malformed strings.

Wallets, blocks and hashes are sampled from small pools, so ties, duplicates, cycles and round trips occur naturally.
"""

import json
from random import Random

from chainlog import protocol
from chainlog.plans.feeds import WATCHED_RECIPIENTS_FILTER, WATCHLIST_FILTER
from tests.support import builders
from tests.support.builders import address, make_abi_row, slot, word

_CONTRACTS = [int(hex_address, 16) for hex_address in WATCHLIST_FILTER.addresses] + [
    0xAB,
    0xCD,
]
_LOOKALIKE_ADDRESSES = [
    (0xBEEF << 144) + (middle << 16) + 0xCAFE for middle in range(3)
]
_WALLETS = [
    0,
    *range(0xA1, 0xA9),
    *_LOOKALIKE_ADDRESSES,
    int(WATCHED_RECIPIENTS_FILTER.topics[2][0], 16),
]
_AMOUNTS = [
    0,
    1,
    1,
    5,
    5,
    10**18 - 1,
    10**18,
    2**64,
    2**124,
    10**36,
    10**38,
    2**255,
    2**256 - 1,
]
_NOTE_SIGNATURE = word(0x5E)
_INVALID_LOG_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    "[]",
    "{}",
    "NaN",
    "1,2",
    "1] ",
    "a=1&b=2",
    "{'address': 'single quotes'}",
    '{"address": "0x1", "topics": ["0x',
    '{"a": 1, "a": "x\\"y", "b": {"c": 1, "c": 2}, "": [1], "n": -1.5e3, "t": true, "s": "null", "é": null}',
]


def generate_edge_case_tables(seed):
    rng = Random(seed)
    events = [
        _generate_event(rng, row_id)
        for row_id in sorted(rng.sample(range(1, 10**12), 700))
    ]
    return {
        "raw_events": rng.sample(events, len(events)),
        "topic_messages": _generate_topic_messages(rng, events),
        "subscription_frames": _generate_subscription_frames(rng, events),
        "webhook_bodies": _generate_webhook_bodies(rng, events),
        "wallet_labels": [
            {"wallet_address": _uppercase_hex(address(wallet)), "wallet_label": label}
            for wallet, label in [
                (0xA1, "phishing"),
                (0xA1, "phishing"),
                (0xA2, "Phishing"),
                (0, "phishing"),
            ]
            + [
                (0xA4, "exchange"),
                (0xA5, "deposit"),
                (0xA5, "bot"),
                (0xA6, None),
                (0xA7, "bot"),
                (0xFF, "bot"),
            ]
        ],
        "known_contracts": _make_known_contracts(),
        "event_abis": _make_abi_rows(),
        "log_filters": _make_filters(),
    }


def _uppercase_hex(text):
    return "0x" + text[2:].upper()


def _generate_log_content(rng):
    """Return the topics and data for a log of a randomly chosen event type."""
    sender = word(rng.choice(_WALLETS))
    recipient = word(rng.choice(_WALLETS))
    amount = rng.choice(_AMOUNTS)
    amount_pair = word(amount, rng.choice(_AMOUNTS))
    sign = rng.choice([1, -1])
    offset = rng.choice([64, 64, 64, 65, 96, 160, 256, 2**64 + 64, 2**255])
    text = rng.choice(["añb".encode(), b"\xff\xfe", b""])
    note = word(
        -amount, 224, rng.choice([224, 225, 288]), 288, offset, amount, 0, len(text)
    )
    candidates = [
        ([protocol.TRANSFER, sender, recipient], word(amount)),
        (
            [
                protocol.TRANSFER,
                word(rng.randrange(0x100, 0x130)),
                word(rng.randrange(0x100, 0x130)),
            ],
            word(7),
        ),
        ([protocol.TRANSFER, sender, recipient, word(amount)], "0x"),
        ([protocol.APPROVAL, word(rng.choice(_WALLETS[:3])), word(0xA1)], word(amount)),
        (
            [protocol.SWAPPED, word(rng.choice(_WALLETS[1:3]))],
            word(sign * amount, -sign * rng.randrange(9)),
        ),
        ([protocol.RESERVES], amount_pair),
        ([rng.choice([protocol.STAKED, protocol.UNSTAKED]), sender], amount_pair),
        ([protocol.MOVED_ONE, sender, recipient], amount_pair),
        (
            [protocol.MOVED_MANY, sender, recipient],
            word(offset, 160, 2, 9, 9, rng.choice([2, 2, 0, 3]), amount, 1),
        ),
        (
            [_NOTE_SIGNATURE, sender],
            note
            + text.hex().ljust(64, "0")
            + slot(rng.choice([0, 1, 2]))
            + slot(amount),
        ),
    ]
    return rng.choices(candidates, weights=[10, 2, 1, 1, 6, 1, 1, 1, 1, 2])[0]


def _generate_event(rng, row_id):
    topics, data = _generate_log_content(rng)
    is_swap = topics[0] == protocol.SWAPPED
    day = 0 if is_swap else rng.choice([-1, 0, 0, 1, 1, 2, 9, 12])
    row = builders.event(
        row_id,
        topics,
        data,
        rng.choice(_CONTRACTS[3:] if is_swap else _CONTRACTS),
        block_number=day * protocol.BLOCKS_PER_DAY
        + rng.choice([0, 0, 1, 26, 51, 7199]),
        transaction_hash=word(0xABC000 + row_id % 300),
        log_index=row_id // 300 % 1000 if rng.random() < 0.8 else 1000 + row_id % 10**6,
    )
    if rng.random() < 0.1:
        row.update(transaction_hash=word(row_id), log_index=0)
    if rng.random() < 0.02:
        row.update(
            transaction_hash="0x" + "".join(rng.choice("aA") for _ in range(64)),
            log_index=7,
        )
    for column in ("contract_address", "event_signature", "topics", "raw_data"):
        if rng.random() < 0.08:
            text = row[column]
            mutations = [
                text.upper(),
                _uppercase_hex(text),
                text + "\n",
                text + " ",
                text[:-1],
                text[:-2],
                text[:-1] + "é",
            ]
            mutations += [text + ",", text + slot(3), "", "0x", "z", text[2:], None]
            row[column] = rng.choice(
                mutations[:-1] if column == "contract_address" else mutations
            )
    return row


def _log(rng, events):
    topics, data = _generate_log_content(rng)
    stored_event = rng.choice(events[:20])
    is_stored = rng.random() < 0.15
    log = {
        "address": rng.choice([str, _uppercase_hex])(address(rng.choice(_CONTRACTS))),
        "blockNumber": hex(90_000 + rng.randrange(150)),
        "transactionHash": (
            stored_event["transaction_hash"]
            if is_stored
            else word(0xDEF00 + rng.randrange(60))
        ),
        "logIndex": hex(stored_event["log_index"] if is_stored else rng.randrange(2)),
        "topics": topics,
        "data": data,
        "blockHash": rng.choice(["0xb1", "0xb1", "0xB1", "", None]),
        "removed": rng.choice([False] * 6 + [True, "true", None]),
        "blockTimestamp": rng.choice(
            [hex(int(builders.START_TIME.timestamp())), "0x100000000", "12"]
        ),
    }
    if rng.random() < 0.3:
        quantities = [
            "0X1F",
            word(90_001),
            "0x",
            "0x1g",
            "90001",
            90_001,
            None,
            hex(2**31),
            hex(2**63),
            "0x5\n",
        ]
        field, values = rng.choice(
            [
                ("address", [None, "", " 0x1 ", 7, {"a": [1]}]),
                ("blockNumber", quantities[:7] + quantities[8:]),
                ("logIndex", quantities),
                (
                    "transactionHash",
                    [None, "", " ", _uppercase_hex(log["transactionHash"]), True],
                ),
                (
                    "topics",
                    [
                        None,
                        [],
                        [None],
                        [None, *topics],
                        [topics[0], None, *topics[2:]],
                        json.dumps(topics),
                        3,
                    ],
                ),
                ("data", [None, "", "0x", data + "0", data.upper()]),
            ]
        )
        log[field] = rng.choice(values)
        if rng.random() < 0.2:
            log[field.capitalize()] = log.pop(field)
    return log


def _generate_payload(rng, events):
    log = _log(rng, events)
    batch = [log, None, 5, json.dumps(log), [log], _log(rng, events)]
    batched = [
        batch,
        "\n " + json.dumps(batch, indent=2),
        {"event": {"logs": batch}},
        {**log, "event": {"logs": []}},
    ]
    malformed = [
        json.dumps(log) + " x",
        json.dumps(log) * 2,
        {**log, "event": {"logs": "[]"}},
        {**log, "event": 1},
    ]
    return rng.choices(
        [log, rng.choice(_INVALID_LOG_PAYLOADS), rng.choice(batched + malformed)],
        [12, 2, 3],
    )[0]


def _generate_topic_messages(rng, events):
    offsets, rows = [0, 2**16 - 40, 2**40], []
    for i in range(500):
        partition = rng.randrange(3)
        offsets[partition] += rng.choices([1, 2, 70_000], [30, 2, 1])[0]
        payload = _generate_payload(rng, events)
        if (
            isinstance(payload, dict)
            and payload.get("blockNumber")
            and rng.random() < 0.9
        ):
            payload["blockNumber"] = hex(90_000 + i + rng.randrange(-70, 5))
        seconds = i // 4 * 60 + rng.choice([0, 300])
        rows.append(builders.message(offsets[partition], payload, seconds, partition))
    return [*rows, builders.message(offsets[0] + 1, b'{"address": "\xff"}', 5)]


def _generate_subscription_frames(rng, events):
    failed_responses = [
        {"error": {"code": -1, "message": 'no "logs" here'}, "result": "0xa"},
        {"error": {"code": -1, "data": ["a b", None], "message": None}},
        {"error": "busy\n"},
        {"error": None, "result": "0xa"},
        {"result": None},
        {"result": 10},
        '{"result": "0xa"} trailing',
        None,
    ]
    rows = []
    for connection_id in range(30):
        ack_with_notification = {
            "result": "0xa",
            **builders.make_notification("0xa", _log(rng, events)),
        }
        response = (
            failed_responses[connection_id // 3]
            if connection_id % 3 == 1 and connection_id < 24
            else {"result": "0xa"}
        )
        first_frame_no = rng.randrange(3)
        subscriber_id = rng.randrange(2)
        payloads = [ack_with_notification if connection_id == 0 else response]
        for _ in range(rng.choice([0, 4, 20])):
            notification = builders.make_notification(
                rng.choice(["0xa"] * 6 + ["0xA", None]), _log(rng, events)
            )
            invalid_payload = rng.choice(
                [
                    *_INVALID_LOG_PAYLOADS,
                    {"result": "0xb"},
                    {"params": 1},
                    builders.make_notification("0xa", None),
                ]
            )
            payloads.append(rng.choices([notification, invalid_payload], [6, 1])[0])
        for frame_no, payload in enumerate(payloads, first_frame_no):
            row = builders.frame(
                connection_id, frame_no, payload, rng.randrange(12) * 600, subscriber_id
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    watchlist_log = builders.log(0xFEED, address=WATCHLIST_FILTER.addresses[0])
    wrong_type_payloads = [
        {"result": "7"},
        builders.make_notification(7, watchlist_log),
        builders.make_notification("7", json.dumps(watchlist_log)),
    ]
    return rows + [
        builders.frame(99, frame_no, payload)
        for frame_no, payload in enumerate(wrong_type_payloads)
    ]


def _generate_webhook_bodies(rng, events):
    payloads = [
        *_INVALID_LOG_PAYLOADS,
        *(_generate_payload(rng, events) for _ in range(200)),
    ]
    return [
        builders.body(request_id, payload, rng.randrange(12) * 600)
        for request_id, payload in enumerate(payloads)
    ]


def _make_known_contracts():
    token, vault, spam_token, pool, other_pool = map(address, _CONTRACTS)
    entries = [
        (token, "spam", "OLD", 2, None, None),
        (_uppercase_hex(token), "token", "ÆØÅ", 18, None, None),
        (vault, "vault", None, 0, token, None),
        (spam_token, "spam", "BIG", 255, None, None),
        (pool, "pool", "LP", 256, _uppercase_hex(token), _uppercase_hex(vault)),
        (other_pool, "pool", "LP", -1, token, None),
    ]
    columns = (
        "contract_address",
        "contract_kind",
        "symbol",
        "decimals",
        "base_token",
        "quote_token",
    )
    return [
        {"entry_id": entry_id, **dict(zip(columns, entry, strict=True))}
        for entry_id, entry in enumerate(entries)
    ]


def _make_abi_rows():
    party_inputs = ("address indexed from", "address indexed to")
    note_inputs = (
        "string indexed title",
        "int24 tick",
        "string text",
        "bytes blob",
        "address[] signers",
        "uint256[] ids",
    )
    rows = [
        make_abi_row(5, protocol.TRANSFER, "Shadowed", *party_inputs, "bool flag"),
        make_abi_row(
            1,
            _uppercase_hex(protocol.TRANSFER),
            "Transfer",
            *party_inputs,
            "uint256 value",
        ),
        make_abi_row(
            2, protocol.TRANSFER, "Transfer", *party_inputs, "uint256 indexed id"
        ),
        make_abi_row(
            3,
            protocol.SWAPPED,
            "Swapped",
            "bytes20 indexed who",
            "int256 x",
            "int8 x",
            "uint8 missing",
        ),
        make_abi_row(
            4,
            protocol.MOVED_MANY,
            "MovedMany",
            *party_inputs,
            "uint256[] ids",
            "uint256[] values",
        ),
        make_abi_row(
            6, _NOTE_SIGNATURE, "Note", *note_inputs, "bytes4 tag", "bool flag"
        ),
        make_abi_row(7, word(0x77), "Unused"),
        make_abi_row(8, protocol.RESERVES, "Reserves", "uint base", "uint112 quote"),
    ]
    rows[-1]["inputs"][1].update(param_name=None, is_indexed=None)
    return rows


def _make_filters():
    contract = address(_CONTRACTS[0])
    conditions = [
        (None, None),
        ([], []),
        ([None], None),
        (
            [contract, _uppercase_hex(contract), None],
            [[protocol.TRANSFER, protocol.TRANSFER]],
        ),
        ([""], None),
        (None, [None, [], [word(0xA1), None]]),
        (
            None,
            [
                [_uppercase_hex(protocol.TRANSFER)],
                None,
                [word(0xA1), word(0xA1), word(0)],
            ],
        ),
        (None, [None, None, None, [""]]),
        (None, [None, None, None, None, [""]]),
    ]
    return [
        {"filter_id": filter_id, "addresses": a, "topics": t}
        for filter_id, (a, t) in enumerate(conditions)
    ]
