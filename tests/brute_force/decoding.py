"""Reference implementations of SQL-based and ABI-based event decoding."""

import re

from chainlog import protocol
from tests.brute_force import basics
from tests.brute_force.basics import decode_address, decode_amount, group_by


def staging_transfers_view(data):
    return [basics.decoded(row) for row in data.raw_events]


def sql_decode_functions(data):
    for row in data.raw_events:
        topics = [*basics.topic_list(row), "", "", "", ""]
        second_amount = decode_amount("0x" + (row.raw_data or "")[66:])
        yield row.id, decode_address(topics[1]), decode_amount(
            topics[3]
        ), decode_amount(row.raw_data), second_amount


def _find_abi(data, signature, topic_count):
    candidates = [
        abi for abi in data.event_abis if abi.event_signature.lower() == signature
    ]
    matches = [
        abi
        for abi in candidates
        if sum(bool(param["is_indexed"]) for param in abi.inputs) == topic_count - 1
    ]
    return min(matches, key=lambda abi: abi.abi_id, default=None)


def iter_decodable_events(data):
    for row in data.raw_events:
        topics = basics.topic_words(row)
        if (
            topics
            and basics.data_slots(row) is not None
            and (abi := _find_abi(data, topics[0], len(topics)))
        ):
            yield row, abi


def _iter_input_words(row, abi):
    topics = (int(topic, 16) for topic in basics.topic_words(row)[1:])
    slots = iter(basics.data_slots(row))
    for position, param in enumerate(abi.inputs, 1):
        yield position, param, next(topics if param["is_indexed"] else slots, None)


def _read_length_prefixed(row, offset, item_bytes):
    """Return the bytes of the length-prefixed value at the offset, or None if it is missing or out of bounds."""
    encoded = bytes.fromhex(row.raw_data[2:])
    if offset is None or offset + 32 > len(encoded):
        return None
    end = offset + 32 + item_bytes * int.from_bytes(encoded[offset : offset + 32])
    return encoded[offset + 32 : end] if end <= len(encoded) else None


def _numbers(encoded):
    return [
        int.from_bytes(encoded[start : start + 32])
        for start in range(0, len(encoded), 32)
    ]


def contract_event_census(data):
    def get_group_key(row):
        return (
            row.contract_address.lower(),
            (row.event_signature or "").lower(),
            len(basics.topic_list(row)),
        )

    for group_key, rows in group_by(data.raw_events, get_group_key).items():
        abi = _find_abi(data, *group_key[1:])
        blocks = [row.block_number for row in rows]
        transactions = {row.transaction_hash.lower() for row in rows}
        yield *group_key, abi and abi.event_name, len(rows), len(transactions), min(
            blocks
        ), max(blocks)


def _decode_static_value(param_type, word):
    if param_type == "address":
        return f"0x{word % 2**160:040x}"
    if param_type == "bool":
        return "true" if word else "false"
    if param_type.startswith("bytes"):
        return "0x" + f"{word:064x}"[: 2 * int(param_type[5:])]
    return str(word if param_type.startswith("uint") else basics.signed(word))


def abi_decode_static_params(data):
    for row, abi in iter_decodable_events(data):
        for position, param, word in _iter_input_words(row, abi):
            if re.fullmatch("address|bool|(u?int|bytes)[0-9]+", param["param_type"]):
                value = (
                    None
                    if word is None
                    else _decode_static_value(param["param_type"], word)
                )
                yield row.id, position, abi.event_name, param["param_name"], param[
                    "param_type"
                ], value


def _decode_dynamic_value(param_type, content):
    if param_type == "bytes":
        return "0x" + content.hex()
    if param_type != "string":
        return ",".join(
            _decode_static_value(param_type[:-2], word) for word in _numbers(content)
        )
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None


def abi_decode_dynamic_params(data):
    for row, abi in iter_decodable_events(data):
        for position, param, word in _iter_input_words(row, abi):
            param_type = param["param_type"]
            if not param["is_indexed"] and param_type in (
                "string",
                "bytes",
                "uint256[]",
                "address[]",
            ):
                content = _read_length_prefixed(
                    row, word, 32 if param_type.endswith("[]") else 1
                )
                value = (
                    None
                    if content is None
                    else _decode_dynamic_value(param_type, content)
                )
                yield row.id, position, param["param_name"], param_type, value


def abi_typed_event_tables(data):
    events_by_abi = group_by(iter_decodable_events(data), lambda match: match[1].abi_id)
    for abi in data.event_abis:
        rows = [row for row, _ in events_by_abi[abi.abi_id]]
        blocks = [row.block_number for row in rows]
        contracts = {row.contract_address.lower() for row in rows}
        yield abi.abi_id, abi.event_name, len(rows), len(contracts), min(
            blocks or [None]
        ), max(blocks or [None])


def multi_token_movements(data):
    for log in basics.typed_events(
        data.raw_events, [protocol.MOVED_ONE, protocol.MOVED_MANY], 3
    ):
        if len(log.slots or ()) >= 2:
            is_single = log.topics[0] == protocol.MOVED_ONE
            ids, amounts = (
                (
                    [s]
                    if is_single
                    else _numbers(_read_length_prefixed(log.row, s, 32) or b"")
                )
                for s in log.slots[:2]
            )
            if len(ids) == len(amounts):
                for position, (token_id, amount) in enumerate(
                    zip(ids, amounts, strict=True), 1
                ):
                    yield log.id, position, log.token, *log.parties, str(token_id), str(
                        amount
                    )
