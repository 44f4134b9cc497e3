"""Hexadecimal quantities and 32-byte words, the two encodings that logs use for numbers."""

from chainlog.functions import exact
from chainlog.functions.expressions import let

WORD_DIGITS = 64

# These patterns expect lowercase input.
WORD_PATTERN = "0x[0-9a-f]{64}"
ADDRESS_PATTERN = "0x[0-9a-f]{40}"

_CHUNK_DIGITS = 16


def matches(text: str, pattern: str) -> str:
    """Check whether the pattern matches the entire string. Anchoring with ``$`` would allow a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def parse_quantity(text: str, dtype: str = "BIGINT") -> str:
    """Parse a ``0x``-prefixed hex string as the given integer type. Return null if it is malformed or overflows."""
    well_formed = matches(text, "0[xX]0*[0-9a-fA-F]{1,16}")
    return f"CASE WHEN {well_formed} THEN try_cast(conv(substr({text}, 3), 16, 10) AS {dtype}) END"


def to_quantity(number: str) -> str:
    """Format a non-negative integer as a ``0x``-prefixed lowercase hex string."""
    return f"'0x' || lower(hex({number}))"


def is_slot_aligned(data: str) -> str:
    """Check whether lowercase event data is ``0x`` followed by zero or more complete 32-byte slots."""
    return f"(octet_length({data}) % {WORD_DIGITS} = 2 AND {matches(data, '0x[0-9a-f]*+')})"


def slot(data: str, index: int | str) -> str:
    """Return the hex digits of the slot at a 0-based index, or an empty string if out of range."""
    return f"substr({data}, 3 + {WORD_DIGITS} * ({index}), {WORD_DIGITS})"


def address(word: str) -> str:
    """Extract the address from the low 20 bytes of a word."""
    return f"'0x' || substr({word}, -40)"


def unsigned(digits: str) -> str:
    """Convert 64 hex digits to an unsigned decimal string, with fast paths for values below 2^64 and 2^124."""
    low = f"conv(substr({digits}, 49, 16), 16, 10)"
    high = f"CAST(conv(substr({digits}, 34, 15), 16, 10) AS BIGINT)"
    return f"""CASE WHEN startswith({digits}, '{"0" * 48}') THEN {low}
        WHEN startswith({digits}, '{"0" * 33}') THEN CAST({high} * {2**64} + CAST({low} AS {exact.WIDE_DECIMAL_TYPE}) AS STRING)
        WHEN {digits} IS NOT NULL THEN {_hex_to_decimal(digits)} END"""


def _hex_to_decimal(digits: str) -> str:
    """Convert a word to decimal by multiplying each 64-bit chunk by the limbs of its place value and summing."""
    offsets = range(0, WORD_DIGITS, _CHUNK_DIGITS)
    place_values = [16 ** (WORD_DIGITS - _CHUNK_DIGITS - offset) for offset in offsets]
    limbs = []
    for limb_index in range(exact.LIMB_COUNT):
        factors = [
            value // exact.LIMB_BASE**limb_index % exact.LIMB_BASE
            for value in place_values
        ]
        limbs.append(
            " + ".join(
                f"piece[{index}] * {factor}"
                for index, factor in enumerate(factors)
                if factor
            )
            or "0"
        )
    chunk = f"CAST(conv(substr(word, start + 1, {_CHUNK_DIGITS}), 16, 10) AS {exact.WIDE_DECIMAL_TYPE})"
    chunks = let("word", digits, f"transform(array{tuple(offsets)}, start -> {chunk})")
    return let("piece", chunks, exact.from_limbs(limbs))


def decode_int256(digits: str) -> str:
    """Decode 64 lowercase hex digits in two's complement to a signed decimal string."""
    is_negative = "signed_word >= '8'"
    non_negative_word = f"if({is_negative}, translate(signed_word, '0123456789abcdef', 'fedcba9876543210'), signed_word)"
    unsigned_value = let("folded", non_negative_word, unsigned("folded"))
    negative_value = exact.subtract("'-1'", "size")
    return let(
        "signed_word",
        digits,
        let("size", unsigned_value, f"if({is_negative}, {negative_value}, size)"),
    )


def amount_decode_error(data: str) -> str:
    """Return the reason the data cannot be decoded as a 256-bit integer, or null if it is valid, empty or null."""
    return f"""CASE WHEN {data} IN ('', '0x') THEN NULL
        WHEN NOT {matches(f"substr({data}, 3)", "[0-9a-fA-F]*+")} THEN 'not_hex'
        WHEN length(substr({data}, 3)) % 2 = 1 THEN 'odd_length'
        WHEN length({data}) < {2 + WORD_DIGITS} THEN 'too_short' END"""


def decode_uint256(data: str, *, strict: bool = False) -> str:
    """Decode the first word of hex data to a decimal string. Return null if there is no data.

    Malformed data also yields null so that one bad row cannot fail the query. With ``strict``, it raises an error.
    """
    digits = f"substr({data}, 3)"
    is_valid = f"octet_length({digits}) % 2 = 0 AND {matches(digits, '[0-9a-fA-F]{64}[0-9a-fA-F]*+')}"
    error_case = f"WHEN {data} NOT IN ('', '0x') THEN raise_error('undecodable amount: ' || {amount_decode_error(data)})"
    return f"CASE WHEN {is_valid} THEN {unsigned(slot(data, 0))} {error_case if strict else ''} END"


def decode_address_topic(topic: str) -> str:
    """Extract the address from the end of a topic, preserving case. Return null if the topic is too short."""
    return f"CASE WHEN length({topic}) >= 42 THEN {address(topic)} END"
