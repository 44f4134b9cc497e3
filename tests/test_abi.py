"""Round-trip tests for typed ABI decoding against an independent encoder."""

from decimal import Decimal

import pytest

from chainlog.abi.parameters import decode_nested_parameters, decode_static_parameters
from chainlog.abi.typed_tables import TypedEventTables, build_input_columns
from chainlog.abi.types import Array, Scalar, Tuple, parse_type
from chainlog.functions import slots
from chainlog.operators.decoding import lowercase_columns
from chainlog.plans import decoding
from chainlog.sources.tables import read_table
from tests.brute_force import basics
from tests.brute_force.decoding import iter_decodable_events
from tests.support.builders import address, make_abi_row, event, slot, word
from tests.support.compare import assert_df_rows_equal, collect_records
from tests.support.datasets import create_table_df

EVENT_SIGNATURE = word(0xE1)


def encode(value):
    """ABI-encode a value as ``(hex_data, is_dynamic)``. Lists are dynamic arrays; tuples are tuples or fixed arrays."""
    if isinstance(value, int):
        return slot(value), False
    if isinstance(value, bytes):
        return slot(len(value)) + value.hex() + "0" * (-2 * len(value) % 64), True
    parts = [encode(element) for element in value]
    head_bytes = sum(
        32 if is_dynamic else len(hex_data) // 2 for hex_data, is_dynamic in parts
    )
    heads = ""
    tails = ""
    for hex_data, is_dynamic in parts:
        heads += slot(head_bytes + len(tails) // 2) if is_dynamic else hex_data
        tails += hex_data if is_dynamic else ""
    if isinstance(value, list):
        return slot(len(value)) + heads + tails, True
    return heads + tails, any(is_dynamic for _, is_dynamic in parts)


def create_event_and_abi_dfs(spark, inputs, *payloads, topics=()):
    events = [
        event(row_id, [EVENT_SIGNATURE, *topics], "0x" + hex_data.upper())
        for row_id, hex_data in enumerate(payloads)
    ]
    abis_df = create_table_df(
        spark, "event_abis", [make_abi_row(1, EVENT_SIGNATURE, "Made", *inputs)]
    )
    return create_table_df(spark, "raw_events", events), abis_df


def decode(spark, inputs, *payloads, topics=()):
    events_df, abis_df = create_event_and_abi_dfs(
        spark, inputs, *payloads, topics=topics
    )
    select_exprs = (
        f"{expression} AS {name}"
        for name, expression in build_input_columns(abis_df.first()).items()
    )
    return list(
        map(
            vars,
            collect_records(
                lowercase_columns(events_df).orderBy("id").selectExpr(*select_exprs)
            ),
        )
    )


def reassemble_nested_value(parts, path=()):
    """Rebuild the nested value at ``path`` from its flattened parts."""
    (part,) = (part for part in parts if tuple(part["path"]) == path)
    if part["size"] is None:
        return next(
            (
                part[field]
                for field in ("flag", "number", "text")
                if part[field] is not None
            ),
            None,
        )
    elements = [
        reassemble_nested_value(parts, (*path, index + 1))
        for index in range(part["size"])
    ]
    return elements if part["kind"] == "array" else tuple(elements)


def make_numbered_fields(*values):
    return {f"field_{position}": value for position, value in enumerate(values, 1)}


def test_parses_type_names():
    tuple_type = Tuple(
        (Scalar("address"), Array(Tuple((Scalar("uint", 8), Scalar("bytes"))), 2))
    )
    assert parse_type("(address,(uint8,bytes)[2])[]") == Array(tuple_type)
    assert [
        parse_type(name).static_slots
        for name in ("(bool,int)[3][2]", "string[2]", "fixed8x1")
    ] == [12, None, 1]


@pytest.mark.parametrize(
    ("kind", "value", "expected"),
    [
        (
            "(address,uint256)[]",
            [(7, 2**255), (8, 0)],
            [
                make_numbered_fields(address(7), str(2**255)),
                make_numbered_fields(address(8), "0"),
            ],
        ),
        ("int24[2][3]", ((1, -2), (3, -4), (5, -6)), [[1, -2], [3, -4], [5, -6]]),
        ("uint64[][]", [[2**64 - 1], [], [1, 2]], [[Decimal(2**64 - 1)], [], [1, 2]]),
        ("string[2]", ("añb".encode(), b"\xff"), ["añb", None]),
        ("string[]", [], []),
        (
            "(bool,(bytes2,int))",
            (1, (0xABCD << 240, -5)),
            make_numbered_fields(True, make_numbered_fields("0xabcd", "-5")),
        ),
        (
            "(bytes,(uint8,string[])[])[]",
            [(b"\x01" * 33, [(1, [b"a", b""]), (2, [])])],
            [
                make_numbered_fields(
                    "0x" + "01" * 33,
                    [make_numbered_fields(1, ["a", ""]), make_numbered_fields(2, [])],
                )
            ],
        ),
    ],
)
def test_nested_values_round_trip(spark, kind, value, expected):
    inputs = [
        "uint8 before",
        "bool[] indexed hashed",
        f"{kind} theValue",
        "address indexed who",
        "string after",
    ]
    (actual,) = decode(
        spark, inputs, encode((1, value, b"end"))[0], topics=[word(5), word(6)]
    )
    assert actual.pop("arg_the_value") == expected
    assert actual == {
        "arg_before": 1,
        "arg_hashed": None,
        "arg_who": address(6),
        "arg_after": "end",
    }


def test_malformed_offsets_and_lengths_decode_to_null(spark):
    # Synthetic payloads: truncated data, out-of-bounds offsets, oversized lengths and two overlapping elements.
    malformed = [
        (),
        (2**255,),
        (64, 0),
        (32, 2**32 - 1),
        (32, 1, 2**200, 0),
        (32, 2, 64, 64, 1, 7),
    ]
    actual = decode(
        spark,
        ["uint8[][] rows"],
        *(word(*numbers)[2:] for numbers in malformed),
        word(32, 1, 32, 9, 7)[2:],
    )
    assert [row["arg_rows"] for row in actual] == [None] * len(malformed) + [[None]]


def test_decodes_sample_orders(spark, sample):
    order_slots = {
        row.id: basics.data_slots(row)
        for row, abi in iter_decodable_events(sample)
        if abi.event_name == "OrderFilled"
    }
    decoded_df = decoding.abi_decode_nested_params(spark, sample.folder).where(
        "event_name = 'OrderFilled'"
    )
    legs = {
        row.id: reassemble_nested_value(row.parts)
        for row in collect_records(decoded_df.where("param_name = 'legs'"))
    }
    assert order_slots and legs.keys() == order_slots.keys()
    valid_legs = {
        event_id: pairs for event_id, pairs in legs.items() if pairs is not None
    }
    assert len(valid_legs) > len(legs) / 2
    for event_id, pairs in valid_legs.items():
        value = (
            [(int(party, 16), int(amount)) for party, amount in pairs],
            order_slots[event_id][1],
        )
        assert word(*order_slots[event_id]).startswith("0x" + encode(value)[0])


def test_parameter_offsets_account_for_preceding_slot_widths(spark):
    inputs = [
        "(bool,int8[2]) a",
        "uint8[] indexed b",
        "(bytes,uint[][])[] c",
        "uint8 d",
        "uint8[1234567] e",
        "bool f",
    ]
    value = ((1, (-1, 2)), [(b"\x01", [[2**200], []])], 7)
    events_df, abis_df = create_event_and_abi_dfs(
        spark, inputs, encode(value)[0], topics=[word(0)]
    )
    nested_values = {
        row.param_name: reassemble_nested_value(row.parts)
        for row in collect_records(decode_nested_parameters(events_df, abis_df, 2))
    }
    assert nested_values == {
        "a": (True, [-1, 2]),
        "c": [("0x01", [[str(2**200)], []])],
        "e": None,
    }
    assert_df_rows_equal(
        decode_static_parameters(events_df, abis_df).select(
            "param_name", "param_value"
        ),
        [("d", "7"), ("f", None)],
    )


def test_sql_slot_widths_match_parsed_types(spark):
    type_names = [
        "uint8",
        "bytes32[3]",
        "bytes[3]",
        "(bool,(int,bytes4[2])[3],address)[2]",
    ]
    type_names += ["(string,bool)", "uint[][4]", "x"]
    actual_df = spark.createDataFrame(
        [(name,) for name in type_names], ["name"]
    ).selectExpr("name", slots.slot_width("name"))
    assert_df_rows_equal(
        actual_df, [(name, parse_type(name).static_slots or 1) for name in type_names]
    )


def test_nested_decoding_scales_to_many_abis(spark):
    abis = [
        make_abi_row(i, word(i), "Made", f"uint16[{1 + i % 3}] x") for i in range(600)
    ]
    events = [event(i, [word(i)], word(i, 1, 2)) for i in range(600)]
    decoded_df = decode_nested_parameters(
        create_table_df(spark, "raw_events", events),
        create_table_df(spark, "event_abis", abis),
    )
    expected = {i: [i, 1, 2][: 1 + i % 3] for i in range(600)}
    assert {
        row.id: reassemble_nested_value(row.parts)
        for row in collect_records(decoded_df)
    } == expected


def test_typed_tables_contain_each_event_once_after_rebuild(spark, awkward, tmp_path):
    events_df = read_table(spark, awkward.folder, "raw_events")
    abis_df = read_table(spark, awkward.folder, "event_abis")
    tables = TypedEventTables(spark, str(tmp_path))
    tables.rebuild(events_df, abis_df.where("abi_id = 1"))
    tables.rebuild(events_df, abis_df)
    decoded_count = sum(row.events for row in collect_records(tables.manifest(abis_df)))
    assert decoded_count + tables.read_undecoded().count() == len(awkward.raw_events)

    expected = {
        transfer.id: (*transfer.parties, str(transfer.amount))
        for transfer in basics.transfers(awkward)
    }
    actual = {
        row.id: (row.arg_from, row.arg_to, row.arg_value)
        for row in collect_records(tables.read(1))
    }
    assert actual.items() >= expected.items()
    swap_columns = [
        ("arg_who", "string"),
        ("arg_x", "string"),
        ("arg_x_3", "bigint"),
        ("arg_missing", "bigint"),
    ]
    assert tables.read(3).dtypes[5:] == swap_columns
    assert tables.read(8).dtypes[5:] == [
        ("arg_base", "string"),
        ("arg_2", "decimal(38,0)"),
    ]
