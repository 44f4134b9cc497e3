"""Tests for scalar and aggregate functions with ANSI mode enabled and disabled."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from chainlog.functions import clock, exact, strict_json, topics, words
from tests.brute_force.basics import INVALID_JSON, load_json, signed
from tests.support.builders import slot, word

# Each example is a batch of values evaluated in a single Spark job.
large_example_settings = settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)

near_limb_boundaries = st.builds(
    lambda digits, delta: 10**digits + delta, st.integers(0, 77), st.integers(-1, 1)
)
near_bit_boundaries = st.builds(
    lambda bits, delta: 2**bits + delta, st.integers(0, 255), st.integers(-1, 1)
)
uint256_values = st.one_of(
    near_limb_boundaries,
    near_bit_boundaries,
    st.integers(0, 2**256 - 1),
    st.integers(0, 2**100),
)
integers = st.builds(
    lambda magnitude, sign: magnitude * sign, uint256_values, st.sampled_from([1, -1])
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark, configure):
    """Return a function that evaluates a SQL expression over the given values as column ``x``."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression, values, data_type="STRING"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


def check(evaluate, expression, cases, data_type="STRING"):
    assert (
        dict(zip(cases, evaluate(expression, list(cases), data_type), strict=True))
        == cases
    )


def test_parses_and_formats_hex_quantities(evaluate):
    valid_cases = {
        "0x0": 0,
        "0X1B4": 436,
        word(255): 255,
        "0x80000000": 2**31,
        hex(2**63 - 1): 2**63 - 1,
    }
    invalid_inputs = [
        None,
        "",
        "0x",
        hex(2**63),
        hex(2**64),
        "0xzz",
        "0x1g2",
        "4660",
        "0x1\n",
        " 0x1",
        "0x-1",
    ]
    check(
        evaluate, words.parse_quantity("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )
    check(
        evaluate,
        words.parse_quantity("x", "INT"),
        {"0x7fffffff": 2**31 - 1, "0x80000000": None},
    )
    check(
        evaluate,
        words.to_quantity("x"),
        {0: "0x0", 2**63 - 1: "0x7fffffffffffffff"},
        "BIGINT",
    )


def test_decodes_amounts_and_reports_errors(evaluate):
    valid_cases = {
        word(n): str(n) for n in (0, 2**64 - 1, 2**64, 2**124 - 1, 2**124, 10**38)
    }
    valid_cases |= {
        "0x" + "F" * 64: str(2**256 - 1),
        word(5, 7): "5",
        "éé" + slot(9): "9",
        word(3) + "ab" * 60_000: "3",
    }
    error_cases = {
        "0x01": "too_short",
        "z": "too_short",
        word(1) + "0": "odd_length",
        word(1) + "0\n": "not_hex",
    }
    empty_cases = dict.fromkeys([None, "", "0x"])
    check(
        evaluate,
        words.decode_uint256("x"),
        valid_cases | empty_cases | dict.fromkeys(error_cases),
    )
    check(
        evaluate,
        words.amount_decode_error("x"),
        dict.fromkeys(valid_cases) | empty_cases | error_cases,
    )
    check(evaluate, words.decode_uint256("x", strict=True), valid_cases | empty_cases)
    for data, error_code in error_cases.items():
        with pytest.raises(SparkRuntimeException, match=error_code):
            evaluate(words.decode_uint256("x", strict=True), [data])


def test_decodes_address_topics(evaluate):
    cases = {
        "0x" + "aB" * 20: "0x" + "aB" * 20,
        word(255): "0x" + "0" * 38 + "ff",
        "z" * 42: "0x" + "z" * 40,
    }
    check(
        evaluate,
        words.decode_address_topic("x"),
        cases | dict.fromkeys([None, "", "0x" + "a" * 39, "é" * 41]),
    )


def test_topic_functions(evaluate):
    arrays = [["a", "b"], [], None, ["a", None, "c"], [None, "b"]]
    assert evaluate(topics.signature("x"), arrays, "ARRAY<STRING>") == [
        "a",
        None,
        None,
        "a",
        None,
    ]
    assert evaluate(topics.join("x"), arrays, "ARRAY<STRING>") == [
        "a,b",
        "",
        "",
        "a,c",
        "b",
    ]
    check(evaluate, topics.topic_at("x", 2), {"a,b": "b", "a": "", "": "", None: None})
    check(evaluate, topics.split("x"), {"a,": ["a", ""], "": [], None: None})
    check(evaluate, topics.count("x"), {"a,": 2, "": 0, None: 0})


def test_block_day_uses_exact_floor_division(evaluate):
    blocks = [0, 7199, 7200, -1, -7200, -7201, 2**63 - 1, -(2**63)]
    check(
        evaluate,
        clock.block_day("x"),
        {block: block // 7200 for block in blocks},
        "BIGINT",
    )


@large_example_settings
@given(st.lists(uint256_values, min_size=100, max_size=100))
def test_word_decoding_matches_python(evaluate, numbers):
    numbers = numbers + [2**256 - 1 - number for number in numbers]
    actual = evaluate(
        f"array({words.unsigned('x')}, {words.decode_int256('x')})", map(slot, numbers)
    )
    assert actual == [[str(number), str(signed(number))] for number in numbers]


@large_example_settings
@given(st.lists(st.tuples(integers, integers), min_size=60, max_size=60))
def test_arithmetic_is_exact(evaluate, pairs):
    expression = f"array({exact.add('x[0]', 'x[1]')}, {exact.subtract('x[0]', 'x[1]')}, {exact.negate('x[0]')})"
    actual = evaluate(expression, [[str(a), str(b)] for a, b in pairs], "ARRAY<STRING>")
    assert actual == [[str(a + b), str(a - b), str(-a)] for a, b in pairs]


@large_example_settings
@given(st.lists(integers, min_size=80, max_size=80))
def test_totals_are_exact(evaluate, numbers):
    sum_exprs = (
        exact.total("x"),
        exact.total("x", where=exact.is_positive("x")),
        exact.total("x", weight=str(-(10**17))),
    )
    expected = (
        sum(numbers),
        sum(number for number in numbers if number > 0),
        -(10**17) * sum(numbers),
    )
    assert evaluate(f"array({', '.join(sum_exprs)})", [*map(str, numbers), None]) == [
        list(map(str, expected))
    ]


def test_total_is_zero_for_cancelling_or_empty_input(evaluate):
    assert evaluate(exact.total("x"), [str(10**72), str(1 - 10**72), "-1"]) == ["0"]
    assert evaluate(exact.total("x"), []) == ["0"]


def test_sort_key_preserves_numeric_order(evaluate):
    keys = evaluate(
        exact.sort_key("x"),
        ["0", "9", "10", "999999999", "1000000000", str(2**256), str(10**105)],
    )
    assert keys == sorted(set(keys))


def test_shifts_decimal_point(evaluate):
    check(
        evaluate,
        exact.shift_decimal_point("x", "2"),
        {"1200": "12", "5": "0.05", "0": "0", "1050": "10.5", "10000": "100"},
    )
    check(evaluate, exact.shift_decimal_point("x", "0"), {"100": "100", "0": "0"})
    check(evaluate, exact.shift_decimal_point("x", "NULL"), {"100": None})


def test_is_json_accepts_only_a_single_standard_json_value(evaluate):
    # Synthetic documents, most of them deliberately malformed.
    documents = [
        "null",
        " 1e5\n",
        '""',
        "[]",
        '{"a":1,"a":{"b":1,"b":2}}',
        '"\\ud83d\\ude00"',
        "-0.0",
        "true",
    ]
    documents += [
        None,
        "",
        " ",
        "1 2",
        "1,2",
        "1]",
        "{}{}",
        "{} x",
        "[1,]",
        "{'a':1}",
        "NaN",
        "01",
        "+1",
        '"\t"',
        '"\\q"',
    ]
    documents += ["// c\n1", "{a:1}", '"open', "tru", '1,"0"]', "1."]
    documents += [
        '{"a":1.5,2.5:1}',
        "[01.5]",
        "[1.5.2]",
        "[1.5 2]",
        "[1e]",
        "[-.5,1.5]",
        '[1.5,"open',
        "9" * 1100,
    ]
    check(
        evaluate,
        strict_json.is_json("x"),
        {text: load_json(text) is not INVALID_JSON for text in documents},
    )


def test_json_parser_enforces_depth_and_name_length_limits(evaluate):
    max_depth_json = "[" * strict_json.MAX_DEPTH + "]" * strict_json.MAX_DEPTH
    max_length_name = "n" * strict_json.MAX_NAME_LENGTH
    documents = [
        max_depth_json,
        f"[{max_depth_json}]",
        f'{{"{max_length_name}":1}}',
        f'{{"{max_length_name}nn":1}}',
    ]
    assert evaluate(strict_json.is_json("x"), documents) == [True, False, True, False]


def test_marked_values_preserve_json_type(evaluate):
    values = [
        '"[1]"',
        "[1]",
        '"null"',
        "null",
        '"a\\"b\\\\"',
        '{"s":"s"}',
        "true",
        "-1.0E+3",
        '""',
    ]
    values += [f'"{"ab" * 80_000}"']
    elements_expr = strict_json.parse_array(strict_json.mark_values("x"))
    type_and_json_expr = f"transform({elements_expr}, v -> array({strict_json.get_marked_type('v')}, {strict_json.marked_to_json('v')}))"
    expected_types = [
        "string",
        "array",
        "string",
        "null",
        "string",
        "object",
        "boolean",
        "number",
        "string",
        "string",
    ]
    assert evaluate(type_and_json_expr, [f"[{', '.join(values)}]"]) == [
        list(map(list, zip(expected_types, values, strict=True)))
    ]
