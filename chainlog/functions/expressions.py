"""Small building blocks for SQL expressions."""

from collections.abc import Iterable


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def struct(columns: Iterable[str]) -> str:
    """Build a struct from the columns. Structs compare field by field, from left to right."""
    return f"struct({', '.join(columns)})"


def text_literal(text: str) -> str:
    """Build a string literal, hex-encoded to prevent SQL injection."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def byte_range(text: str, start: int, length: int) -> str:
    """Slice ASCII text by byte position. Unlike ``substr`` on a string, this does not scan the preceding characters."""
    return f"CAST(substr(CAST({text} AS BINARY), {start}, {length}) AS STRING)"


def floor_div(number: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity. ``floor(a / b)`` would lose precision beyond 2^53."""
    return f"(({number}) DIV {divisor} - if(({number}) % {divisor} < 0, 1, 0))"
