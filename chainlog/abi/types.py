"""ABI types and the Spark SQL expressions that decode them into typed, possibly nested values.

Tuples map to structs and arrays to Spark arrays. Integers map to ``BIGINT`` or ``DECIMAL(38, 0)`` if
their declared width fits, and to decimal strings otherwise. Malformed values decode to null.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from chainlog.functions import slots, words
from chainlog.functions.expressions import let
from chainlog.functions.words import WORD_DIGITS

_SCALAR_PATTERN = re.compile(r"(address|bool|string)|(u?int|bytes)([0-9]{0,3})")
_ARRAY_PATTERN = re.compile(r"(.+)\[([1-9][0-9]*)?\]")

# Value fields of a flattened part. Tuples and arrays set size; integers set text, and number if they fit.
_PART_FIELDS = {
    "size": "INT",
    "text": "STRING",
    "number": "DECIMAL(38, 0)",
    "flag": "BOOLEAN",
}


class AbiType(ABC):
    """Base class for event input types."""

    @property
    @abstractmethod
    def static_slots(self) -> int | None:
        """The number of slots a value occupies inline, or ``None`` for a dynamic type referenced by an offset."""

    @abstractmethod
    def _decode(self, encoded: str) -> str:
        """Build SQL that decodes the value at the start of the hex string variable named by ``encoded``."""

    @abstractmethod
    def parts(self, value: str, path: tuple[str, ...] = ()) -> str:
        """Build SQL that flattens a decoded value depth first into an array with the same schema for all types."""

    def decode(self, hex_expr: str) -> str:
        """Build SQL that decodes the value at the start of any lowercase hex string expression."""
        length_check = (
            f"octet_length(encoded) >= {_slots_to_digits(self.static_slots or 1)}"
        )
        return let(
            "encoded", hex_expr, f"if({length_check}, {self._decode('encoded')}, NULL)"
        )


@dataclass(frozen=True)
class Scalar(AbiType):
    """``address``, ``bool``, ``string``, or ``uint``, ``int`` or ``bytes`` with an optional size."""

    kind: str
    size: int | None = None

    @property
    def static_slots(self) -> int | None:
        return None if self.kind in ("string", "bytes") and self.size is None else 1

    def _decode(self, encoded: str) -> str:
        word = f"substr({encoded}, 1, {WORD_DIGITS})"
        match self.kind:
            case "address":
                return words.address(word)
            case "bool":
                return f"{word} RLIKE '[^0]'"
            case "string":
                return slots.text(slots.read_length_prefixed(encoded, 1))
            case "bytes" if self.size is None:
                return f"'0x' || {slots.read_length_prefixed(encoded, 1)}"
            case "bytes":
                return f"'0x' || substr({word}, 1, {2 * self.size})"
            case "uint":
                return self._narrowed(words.unsigned(word))
            case "int":
                return self._narrowed(words.decode_int256(word))
        return "CAST(NULL AS STRING)"

    def parts(self, value: str, path: tuple[str, ...] = ()) -> str:
        fields = {"flag" if self.kind == "bool" else "text": value}
        if self.kind in ("uint", "int"):
            fields["number"] = value
        return _build_part_expr(path, f"{self.kind}{self.size or ''}", **fields)

    def _narrowed(self, number: str) -> str:
        bits = self.size or 256
        if bits > 120:
            return number
        return f"try_cast({number} AS {'BIGINT' if bits < 64 else 'DECIMAL(38, 0)'})"


@dataclass(frozen=True)
class Tuple(AbiType):
    """An ABI tuple. Type names omit member names, so the struct fields are ``field_1``, ``field_2`` and so on."""

    members: tuple[AbiType, ...]

    @property
    def static_slots(self) -> int | None:
        slot_counts = [member.static_slots for member in self.members]
        return None if None in slot_counts else sum(slot_counts)

    def _decode(self, encoded: str) -> str:
        fields = (
            f"'field_{index}', {expr}"
            for index, expr in enumerate(decode_values(self.members, encoded), 1)
        )
        return f"named_struct({', '.join(fields)})"

    def parts(self, value: str, path: tuple[str, ...] = ()) -> str:
        tuple_part = _build_part_expr(
            path, "tuple", size=f"if({value} IS NULL, NULL, {len(self.members)})"
        )
        members = enumerate(self.members, 1)
        child_parts = (
            abi_type.parts(f"{value}.field_{index}", (*path, str(index)))
            for index, abi_type in members
        )
        return f"if({value} IS NULL, {tuple_part}, concat({tuple_part}, {', '.join(child_parts)}))"


@dataclass(frozen=True)
class Array(AbiType):
    """An ABI array: fixed-size if ``length`` is set, and length-prefixed otherwise."""

    element: AbiType
    length: int | None = None

    @property
    def static_slots(self) -> int | None:
        if self.length is None or self.element.static_slots is None:
            return None
        return self.length * self.element.static_slots

    def _decode(self, encoded: str) -> str:
        width = min(self.element.static_slots or 1, slots.SLOT_COUNT_LIMIT)
        if self.length is None:
            body = f"substr({encoded}, {WORD_DIGITS + 1})"
            heads = slots.read_length_prefixed(encoded, width * slots.SLOT_BYTES)
        else:
            hex_length = _slots_to_digits(self.length * width)
            body = encoded
            heads = f"if(octet_length({encoded}) >= {hex_length}, substr({encoded}, 1, {hex_length}), NULL)"
        encoded_elements = slots.chunks(heads, width)
        if self.element.static_slots is None:
            encoded_elements = _split_at_offsets(encoded_elements, body)
        return f"transform({encoded_elements}, piece -> {self.element.decode('piece')})"

    def parts(self, value: str, path: tuple[str, ...] = ()) -> str:
        item = f"item_{len(path)}"
        index = f"place_{len(path)}"
        child_parts = f"transform({value}, ({item}, {index}) -> {self.element.parts(item, (*path, f'{index} + 1'))})"
        return f"concat({_build_part_expr(path, 'array', size=f'array_size({value})')}, coalesce(flatten({child_parts}), array()))"


def _slots_to_digits(slot_count: int) -> int:
    return min(slot_count, slots.SLOT_COUNT_LIMIT) * WORD_DIGITS


def _build_part_expr(path: tuple[str, ...], kind: str, **values: str) -> str:
    fields = (
        f"try_cast({values.get(name, 'NULL')} AS {type_}) AS {name}"
        for name, type_ in _PART_FIELDS.items()
    )
    return f"array(struct(CAST(array({', '.join(path)}) AS ARRAY<INT>) AS path, '{kind}' AS kind, {', '.join(fields)}))"


def _split_at_offsets(offset_slots: str, body: str) -> str:
    """Build SQL that splits ``body`` at the given offsets; null unless they are strictly increasing and in bounds.

    Each element ends at the next offset. Allowing elements to overlap would let a small log expand
    into an arbitrarily large array.
    """
    byte_count = f"octet_length({body}) DIV 2"
    bounds = f"array_append(transform({offset_slots}, pointer -> {slots.decode_size('pointer')}), {byte_count})"
    spans = "zip_with(slice(bounds, 1, array_size(bounds) - 1), slice(bounds, 2, array_size(bounds)), "
    spans += "(start, stop) -> struct(start, stop - start AS bytes))"
    element = (
        "lower(hex(substr(body, CAST(span.start + 1 AS INT), CAST(span.bytes AS INT))))"
    )
    elements = f"if(forall(spans, span -> span.bytes > 0), transform(spans, span -> {element}), NULL)"
    return let(
        "body", f"unhex({body})", let("spans", let("bounds", bounds, spans), elements)
    )


def decode_values(types: Sequence[AbiType], hex_expr: str) -> list[str]:
    """Build one decoding expression per consecutively encoded value, as in a tuple or an event's data."""
    exprs, slot_offset = [], 0
    for kind in types:
        width = kind.static_slots or 1
        head = f"substr({hex_expr}, {_slots_to_digits(slot_offset) + 1}, {_slots_to_digits(width)})"
        exprs.append(
            kind.decode(
                head if kind.static_slots else slots.slice_from_offset(hex_expr, head)
            )
        )
        slot_offset += width
    return exprs


def parse_type(name: str | None) -> AbiType:
    """The type with a canonical name such as ``(address,uint256)[]``. An unknown one takes a slot and is null."""
    name = (name or "").strip()
    if array_match := _ARRAY_PATTERN.fullmatch(name):
        return Array(
            parse_type(array_match[1]), int(array_match[2]) if array_match[2] else None
        )
    if name.startswith("(") and name.endswith(")"):
        return Tuple(tuple(map(parse_type, _split_members(name[1:-1]))))
    if scalar_match := _SCALAR_PATTERN.fullmatch(name):
        return Scalar(
            scalar_match[1] or scalar_match[2],
            int(scalar_match[3]) if scalar_match[3] else None,
        )
    return Scalar("unknown")


def _split_members(type_names: str) -> list[str]:
    """Split a tuple's member types on top-level commas."""
    members, depth = [""], 0
    for character in type_names:
        depth += (character == "(") - (character == ")")
        if character == "," and depth == 0:
            members.append("")
        else:
            members[-1] += character
    return members
