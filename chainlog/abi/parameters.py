"""Decode event parameters into long format, with one row per parameter.

These jobs join events to their declarations, so they scale to an ABI table of any size and have
a fixed output schema.
"""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from chainlog.abi.matching import deduplicate_declarations, join_declarations
from chainlog.abi.types import parse_type
from chainlog.functions import slots, topics, words
from chainlog.functions.expressions import let, text_literal
from chainlog.operators.decoding import lowercase_columns
from chainlog.operators.groups import derive_columns, derive_column_once
from chainlog.workspace import materialize

TYPES_PER_PASS = 50

_STATIC_TYPES = "address|bool|(?:u?int|bytes)[0-9]+"
_DYNAMIC_TYPES = r"string|bytes|(?:uint256|address)\[\]"
_INPUT_SLOT_WIDTH = slots.slot_width("input.param_type")


def _extract_parameter_words(
    events: DataFrame, abis: DataFrame, predicate: str, width: str = _INPUT_SLOT_WIDTH
) -> DataFrame:
    """Return one row per event and ``input`` matching ``predicate``, with its first word or offset in ``word``.

    ``place`` is the number of topics or data slots used by the preceding inputs. Each non-indexed input
    occupies ``width`` slots.
    """
    is_indexed = "input.is_indexed IS TRUE"
    with_widths = f"""transform(inputs, input -> struct(
        input.param_name, input.param_type, {is_indexed} AS is_indexed, if({is_indexed}, 1, {width}) AS width))"""
    preceding = (
        "filter(slice(inputs, 1, i), other -> other.is_indexed = input.is_indexed)"
    )
    with_positions = f"""transform(inputs, (input, i) -> struct(
        i + 1 AS param_no, input.param_name, input.param_type, input.is_indexed,
        aggregate({preceding}, 0, (taken, other) -> least(taken + other.width, {slots.SLOT_COUNT_LIMIT})) AS place))"""
    declarations = derive_columns(deduplicate_declarations(abis), inputs=with_widths)
    declarations = derive_columns(
        declarations, inputs=f"filter({with_positions}, input -> {predicate})"
    )
    matched = lowercase_columns(
        join_declarations(events.select("id", "topics", "raw_data"), declarations)
    )
    parameters = matched.selectExpr(
        "id", "event_name", "topics", "raw_data", "inline(inputs)"
    )
    word = f"if(is_indexed, substr({topics.topic_at('topics', 'place + 2')}, 3), {words.slot('raw_data', 'place')})"
    return derive_column_once(parameters, "word", f"nullif({word}, '')")


def decode_static_parameters(events: DataFrame, abis: DataFrame) -> DataFrame:
    """Decode address, boolean, integer and fixed-size bytes parameters. Missing slots decode to null."""
    byte_count = f"least(try_cast(substr(param_type, 6) AS INT), {slots.SLOT_BYTES})"
    value = f"""CASE WHEN param_type = 'address' THEN {words.address("word")}
        WHEN startswith(param_type, 'uint') THEN {words.unsigned("word")}
        WHEN startswith(param_type, 'int') THEN {words.decode_int256("word")}
        WHEN param_type = 'bool' THEN CAST(word RLIKE '[^0]' AS STRING)
        ELSE '0x' || substr(word, 1, 2 * {byte_count}) END"""
    parameters = _extract_parameter_words(
        events, abis, words.matches("input.param_type", _STATIC_TYPES)
    )
    return parameters.selectExpr(
        "id",
        "param_no",
        "event_name",
        "param_name",
        "param_type",
        f"{value} AS param_value",
    )


def decode_dynamic_parameters(events: DataFrame, abis: DataFrame) -> DataFrame:
    """Decode non-indexed string, bytes and flat array parameters. Malformed values decode to null.

    Assumes that every input occupies one slot. For parameters that follow a static tuple or array, use
    ``decode_nested_parameters`` or typed tables.
    """
    predicate = (
        f"NOT input.is_indexed AND {words.matches('input.param_type', _DYNAMIC_TYPES)}"
    )
    item_bytes = f"if(endswith(param_type, '[]'), {slots.SLOT_BYTES}, 1)"
    content = slots.read_length_prefixed(
        slots.slice_from_offset("substr(raw_data, 3)", "word"), item_bytes
    )
    element = f"if(param_type = 'address[]', {words.address('element')}, {words.unsigned('element')})"
    value = f"""CASE param_type WHEN 'string' THEN {slots.text("content")}
        WHEN 'bytes' THEN '0x' || content
        ELSE array_join(transform({slots.chunks("content")}, element -> {element}), ',') END"""
    parameters = derive_column_once(
        _extract_parameter_words(events, abis, predicate, width="1"), "content", content
    )
    return parameters.selectExpr(
        "id", "param_no", "param_name", "param_type", f"{value} AS param_value"
    )


def decode_nested_parameters(
    events: DataFrame, abis: DataFrame, types_per_pass: int = TYPES_PER_PASS
) -> DataFrame:
    """Decode non-indexed tuple and array parameters, flattening each into an array of typed ``parts``.

    Each part has a ``path`` of 1-based indices, a ``kind``, and ``size``, ``text``, ``number`` or ``flag``
    values, which are null if it cannot be decoded. One expression is generated per distinct type name in use,
    however many declarations share it, and each query plan covers at most ``types_per_pass`` types.
    """
    parameters = _extract_parameter_words(
        events, abis, r"NOT input.is_indexed AND input.param_type RLIKE r'[(\[]'"
    )
    static_data = f"substr(raw_data, 3 + {words.WORD_DIGITS} * place)"
    encoding = f"if({slots.is_dynamic('param_type')}, {slots.slice_from_offset('substr(raw_data, 3)', 'word')}, {static_data})"
    parameters = parameters.selectExpr(
        "id",
        "param_no",
        "event_name",
        "param_name",
        "param_type",
        f"{encoding} AS encoding",
    )
    parameters = materialize(parameters.sortWithinPartitions("param_type"))

    def build_parts_expr(type_name: str) -> str:
        return let(
            "decoded",
            parse_type(type_name).decode("encoding"),
            parse_type(type_name).parts("decoded"),
        )

    decoded_batches = [
        derive_columns(parameters.limit(0), parts=build_parts_expr("")).drop("encoding")
    ]
    distinct_types = (
        parameters.select("param_type")
        .distinct()
        .orderBy("param_type")
        .toLocalIterator()
    )
    for type_names in batched(
        (row.param_type for row in distinct_types), types_per_pass
    ):
        cases = " ".join(
            f"WHEN {text_literal(name)} THEN {build_parts_expr(name)}"
            for name in type_names
        )
        batch = parameters.where(
            parameters["param_type"].between(type_names[0], type_names[-1])
        )
        decoded_batches.append(
            materialize(
                derive_columns(batch, parts=f"CASE param_type {cases} END").drop(
                    "encoding"
                )
            )
        )
    return reduce(DataFrame.unionByName, decoded_batches)
