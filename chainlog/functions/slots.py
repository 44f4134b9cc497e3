"""Decoding of the dynamic section of ABI-encoded data, given as hex digits without the ``0x`` prefix.

Offsets and lengths are untrusted input from the log's emitter, so each is validated before use.
"""

from chainlog.functions.expressions import let
from chainlog.functions.words import WORD_DIGITS

SLOT_BYTES = 32

# Cap declared widths at half a gigabyte of slots. Larger widths cannot fit in a log and would overflow a position.
SLOT_COUNT_LIMIT = 2**24 - 1


def is_dynamic(type_name: str) -> str:
    """Check whether the ABI type is dynamic, meaning that its values are referenced by offset."""
    return rf"({type_name} RLIKE r'\b(string|bytes)\b|\[\]')"


def slot_width(type_name: str) -> str:
    """Return the number of head slots occupied by an input of the given ABI type.

    The type name is parsed left to right, tracking the ``latest`` width and a stack of totals for ``open`` tuples.
    """
    tokens = rf"regexp_extract_all({type_name}, r'\[[0-9]+\]|[(),]|[^(),\[\s]+', 0)"
    tuple_width = "(get(state.open, 0) + state.latest)"
    outer_widths = "slice(state.open, 2, array_size(state.open))"
    step = f"""CASE left(token, 1)
        WHEN '(' THEN struct(array_prepend(state.open, 0D) AS open, 0D AS latest)
        WHEN ',' THEN struct(array_prepend({outer_widths}, {tuple_width}) AS open, 0D AS latest)
        WHEN ')' THEN struct({outer_widths} AS open, {tuple_width} AS latest)
        WHEN '[' THEN struct(state.open AS open, state.latest * double(btrim(token, '[]')) AS latest)
        ELSE struct(state.open AS open, 1D AS latest) END"""
    total_width = f"aggregate({tokens}, struct(array(0D) AS open, 1D AS latest), (state, token) -> {step}).latest"
    return f"if({is_dynamic(type_name)}, 1, CAST(least(coalesce({total_width}, 1), {SLOT_COUNT_LIMIT}) AS INT))"


def decode_size(digits: str) -> str:
    """Decode a slot as an offset or length. Return null if it is truncated or too large for any log."""
    is_valid = f"octet_length(slot) = {WORD_DIGITS} AND startswith(slot, '{'0' * 56}')"
    return let(
        "slot",
        digits,
        f"if({is_valid}, CAST(conv(substr(slot, 57), 16, 10) AS BIGINT), NULL)",
    )


def slice_from_offset(data: str, pointer: str) -> str:
    """Return the data starting at the byte offset in the ``pointer`` slot, or null if it is out of bounds."""
    in_bounds = f"offset * 2 <= octet_length({data})"
    return let(
        "offset",
        decode_size(pointer),
        f"if({in_bounds}, substr({data}, CAST(offset * 2 + 1 AS INT)), NULL)",
    )


def read_length_prefixed(data: str, item_bytes: int | str) -> str:
    """Read the item count from the first slot and return the items' hex digits, or null if they are truncated."""
    declared_digits = (
        f"{decode_size(f'substr(tail, 1, {WORD_DIGITS})')} * 2 * {item_bytes}"
    )
    items = f"substr(tail, {WORD_DIGITS + 1}, CAST(digits AS INT))"
    in_bounds = f"digits + {WORD_DIGITS} <= octet_length(tail)"
    return let(
        "tail", data, let("digits", declared_digits, f"if({in_bounds}, {items}, NULL)")
    )


def chunks(digits: str, slots: int = 1) -> str:
    """Split hex digits into an array of chunks, each spanning the given number of slots."""
    return f"regexp_extract_all({digits}, '.{{{slots * WORD_DIGITS}}}', 0)"


def text(digits: str) -> str:
    """Decode hex digits as UTF-8 text. Return null if they are not valid UTF-8."""
    return f"try_validate_utf8(CAST(unhex({digits}) AS STRING))"
