"""Strict JSON parsing that accepts exactly one standard value and distinguishes strings from other types.

``from_json`` alone has three limitations. It ignores trailing content after the first value. In a
string field it returns the same text for ``"[1]"`` as for ``[1]``. It also re-serializes that text,
converting every fractional number to a double.

Spark's parser limits still apply, as the JSON standard allows. A document nested more than ``MAX_DEPTH``
levels deep is treated as invalid. One with a member name longer than ``MAX_NAME_LENGTH`` or a string of
twenty million characters may be too. Numbers can be of any length.
"""

from collections.abc import Mapping

from chainlog.functions.expressions import let

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'

# Matches every nested number that the parser would round, reformat or reject as too long. May match inside strings.
_LOSSY_NUMBER_PATTERN = r"r'[:,\[]\s*+(?:-0|-?\d++[.eE]|-?\d{100})'"
_BEFORE_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"?|[^"\d-]++)*+)'
_NUMBER_PATTERN = r"(-?(?>0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"

# The prefix that ``mark_values`` adds to every JSON string, including member names.
STRING_MARKER = "s"
_NUMBER_MARKER = "#"

MAX_DEPTH = 999
MAX_NAME_LENGTH = 49_999


def _parse_with_sentinel(
    text: str,
    dtype: str,
    sentinel_prefix: str,
    sentinel_suffix: str,
    sentinel_path: str,
) -> str:
    """Parse ``[text, sentinel]`` as an array of ``dtype``. Return null unless the sentinel is second and last.

    This holds only if the text is a single complete value. The sentinel is a hash of the text, so the
    input cannot spoof it.
    """
    sentinel = f"CAST(xxhash64({text}) AS STRING)"
    document = f"""'[' || {text} || ',{sentinel_prefix}"' || {sentinel} || '"{sentinel_suffix}]'"""
    parsed = f"from_json({document}, 'ARRAY<{dtype}>', {_STRICT_JSON_OPTIONS})"
    return let(
        "sealed",
        parsed,
        f"if(array_size(sealed) = 2 AND get(sealed, 1){sentinel_path} = {sentinel}, sealed, NULL)",
    )


def is_json(text: str) -> str:
    """Check whether the text is a single JSON value of any type. The result is never null."""
    parses_directly = f"{_parse_with_sentinel(text, 'STRING', '', '', '')} IS NOT NULL"
    with_quoted_numbers = let(
        "document",
        _quote_numbers(text),
        _parse_with_sentinel("document", "STRING", "", "", ""),
    )
    return f"({parses_directly} OR {with_quoted_numbers} IS NOT NULL)"


def parse_object(text: str, schema: Mapping[str, str]) -> str:
    """Parse the members in ``schema`` into a struct. Return null unless the text is a single JSON object.

    A member of the wrong type becomes null, except in string fields, which accept any value as its JSON text.
    """
    fields = ", ".join(
        f"{name}: {dtype}" for name, dtype in {**schema, "_seal": "STRING"}.items()
    )
    return (
        _parse_with_sentinel(text, f"STRUCT<{fields}>", '{"_seal":', "}", "._seal")
        + "[0]"
    )


def parse_exact_object(text: str, schema: Mapping[str, str]) -> str:
    """Parse scalars and string arrays like ``parse_object``, but preserve numbers verbatim in string fields.

    A value starting with ``0x`` cannot have been a number, so nearly all logs need only one pass. The rest
    are reparsed through ``mark_values`` if they contain a number that the parser could alter or reject.
    """
    plain_fields = ", ".join(f"parsed.{name} AS {name}" for name in schema)
    unmarked_fields = ", ".join(
        f"{_unmark_as(f'parsed.{STRING_MARKER}{name}', dtype)} AS {name}"
        for name, dtype in schema.items()
    )
    parsed = parse_object(
        "document",
        {**schema, **{STRING_MARKER + name: dtype for name, dtype in schema.items()}},
    )
    result = f"CASE WHEN parsed IS NULL THEN NULL WHEN again THEN struct({unmarked_fields}) ELSE struct({plain_fields}) END"
    parse_expr = let(
        "document",
        f"if(again, {mark_values(text)}, {text})",
        let("parsed", parsed, result),
    )

    hex_checks = {
        "STRING": "startswith(found.{}, '0x')",
        "ARRAY<STRING>": "forall(found.{}, one -> startswith(one, '0x'))",
    }
    all_hex = " AND ".join(
        hex_checks[dtype].format(name)
        for name, dtype in schema.items()
        if dtype in hex_checks
    )
    skip_reparse = f"found IS NOT NULL AND ({all_hex}) IS NOT FALSE OR {text} NOT RLIKE {_LOSSY_NUMBER_PATTERN}"
    null_struct = f"CAST(NULL AS STRUCT<{', '.join(f'{name}: {dtype}' for name, dtype in schema.items())}>)"
    return f"aggregate(array(false, true), {null_struct}, (found, again) -> if(again AND ({skip_reparse}), found, {parse_expr}))"


def parse_array(text: str) -> str:
    """Return the elements as strings, or null unless the text is a single JSON array."""
    return _parse_with_sentinel(text, "ARRAY<STRING>", "[", "]", "[0]") + "[0]"


def parse_members(text: str) -> str:
    """Return ``(key, value)`` string pairs in order, with duplicates, or null unless the text is one JSON object."""
    return (
        "map_entries("
        + _parse_with_sentinel(
            text, "MAP<STRING, STRING>", '{"_seal":', "}", "['_seal']"
        )
        + "[0])"
    )


def mark_values(text: str) -> str:
    """Prefix every JSON string with ``STRING_MARKER`` so that values parsed as text keep their type and formatting."""
    marked = (
        f"""regexp_replace({text}, r'"{_STRING_TAIL_PATTERN}', '"{STRING_MARKER}$1')"""
    )
    return let(
        "marked",
        marked,
        f"if(marked RLIKE {_LOSSY_NUMBER_PATTERN}, {_quote_numbers('marked')}, marked)",
    )


def _quote_numbers(text: str) -> str:
    """Convert all numbers to strings prefixed with ``_NUMBER_MARKER``. Malformed JSON remains malformed."""
    return f"""regexp_replace({text}, r'{_BEFORE_NUMBER_PATTERN}{_NUMBER_PATTERN}', '$1"{_NUMBER_MARKER}$2"')"""


def get_marked_type(value: str) -> str:
    """Return the JSON type of a value parsed as text from a marked document."""
    return f"""CASE substr(coalesce({value}, 'null'), 1, 1)
        WHEN '{STRING_MARKER}' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def unmark(value: str) -> str:
    """Strip the markers from a value, returning the content for strings and JSON text for other types."""
    nested = f"""regexp_replace({value}, r'"{_NUMBER_MARKER}([^"]*+)"|("){STRING_MARKER}{_STRING_TAIL_PATTERN}', '$1$2$3')"""
    return f"if(left({value}, 1) IN ('{STRING_MARKER}', '{_NUMBER_MARKER}'), substr({value}, 2), {nested})"


def _unmark_as(value: str, dtype: str) -> str:
    if dtype == "ARRAY<STRING>":
        return f"transform({value}, element -> {unmark('element')})"
    return unmark(value) if dtype == "STRING" else value


def unmark_if(value: str, json_type: str) -> str:
    """Apply ``unmark`` if the value has the given JSON type, otherwise return null."""
    return f"if({get_marked_type(value)} = '{json_type}', {unmark(value)}, NULL)"


def marked_to_json(value: str) -> str:
    """Serialize a value from a marked document as compact JSON, with strings quoted."""
    quoted = f"to_json(CAST({unmark(value)} AS VARIANT))"
    return f"CASE {get_marked_type(value)} WHEN 'null' THEN 'null' WHEN 'string' THEN {quoted} ELSE {unmark(value)} END"
