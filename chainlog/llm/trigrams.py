"""Compile regular expressions to trigram queries and evaluate them against an inverted index.

Trigrams are three bytes of UTF-8 with A-Z lowercased. A query is a trigram, or an ``AllOf`` or ``AnyOf`` of
queries. It may return false positives, but never false negatives.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

from chainlog.llm.batches import lengths_to_offsets

# A subpattern that matches more distinct strings than this is treated as a wildcard.
MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class AllOf:
    """Logical AND of subqueries. Matches all texts if empty."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of subqueries."""

    parts: frozenset


Query = bytes | AllOf | AnyOf
FULL_SCAN = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a Python ``re`` pattern in ASCII mode, or return ``FULL_SCAN`` if no trigram is required."""
    return _add_required_trigrams(*_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def iter_trigrams(query: Query) -> Iterator[bytes]:
    """Yield the trigrams referenced by a query."""
    if isinstance(query, bytes):
        yield query
    else:
        for part in query.parts:
            yield from iter_trigrams(part)


class TrigramIndex:
    """Inverted index of selected trigrams over a shard of texts. Each posting list is a bitmap with one bit per text."""

    def __init__(self, texts: Sequence[bytes], trigrams: Iterable[bytes]):
        self._size = len(texts)
        self._numbers = {
            trigram: trigram_id for trigram_id, trigram in enumerate(set(trigrams), 1)
        }
        id_lookup = np.zeros(2**24, np.min_scalar_type(len(self._numbers)))
        id_lookup[[int.from_bytes(trigram, "little") for trigram in self._numbers]] = (
            list(self._numbers.values())
        )
        # The separator is invalid UTF-8, so no indexed trigram can span two texts.
        joined = b"\xff".join([*texts, b"\xff\xff\xff"]).lower()
        trigram_ids = id_lookup[
            np.ndarray(len(joined) - 3, "<u4", joined, strides=1) & 0xFFFFFF
        ]
        match_offsets = np.flatnonzero(trigram_ids)
        text_ids = (
            np.searchsorted(
                lengths_to_offsets([len(text) + 1 for text in texts]),
                match_offsets,
                side="right",
            )
            - 1
        )
        self._postings = np.zeros(
            (len(self._numbers) + 1, -(-len(texts) // 8)), np.uint8
        )
        np.bitwise_or.at(
            self._postings,
            (trigram_ids[match_offsets], text_ids >> 3),
            (128 >> (text_ids & 7)).astype(np.uint8),
        )

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy a query."""
        return np.flatnonzero(np.unpackbits(self._evaluate(query), count=self._size))

    def _evaluate(self, query: Query) -> np.ndarray:
        if isinstance(query, bytes):
            return self._postings[self._numbers[query]]
        empty_bitmap = self._postings[0]
        bitmaps = [self._evaluate(part) for part in query.parts]
        if isinstance(query, AnyOf):
            return np.bitwise_or.reduce([empty_bitmap, *bitmaps])
        return np.bitwise_and.reduce([~empty_bitmap, *bitmaps])


# Subpattern analysis: the exact strings it can match (None if unknown), and an additional query its matches satisfy.
_RegexInfo = tuple[set[bytes] | None, Query]


def _all_of(parts: Iterable[Query]) -> Query:
    flattened = frozenset(
        inner
        for part in parts
        for inner in (part.parts if isinstance(part, AllOf) else [part])
    )
    return next(iter(flattened)) if len(flattened) == 1 else AllOf(flattened)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    if FULL_SCAN in parts:
        return FULL_SCAN
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _add_required_trigrams(exact_strings: set[bytes] | None, query: Query) -> Query:
    """Extend the query to require all trigrams of at least one of the exact strings."""
    if exact_strings is None:
        return query
    string_queries = (
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in exact_strings
    )
    return _all_of([query, _any_of(string_queries)])


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    """Concatenate the nodes' exact strings, flushing them into the query whenever the set is unknown or too large."""
    exact_strings, query, is_exact = {b""}, FULL_SCAN, True
    for opcode, argument in nodes:
        suffixes, node_query = _analyze_node(str(opcode), argument)
        query = _all_of([query, node_query])
        if (
            suffixes is not None
            and len(exact_strings) * len(suffixes) <= MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in suffixes
            }
        else:
            exact_strings, query, is_exact = (
                suffixes or {b""},
                _add_required_trigrams(exact_strings, query),
                False,
            )
    return (
        (exact_strings, query)
        if is_exact
        else (None, _add_required_trigrams(exact_strings, query))
    )


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(exact_strings is not None for exact_strings, _ in branches):
        merged = set().union(*(exact_strings for exact_strings, _ in branches))
        if len(merged) <= MAX_EXACT_STRINGS:
            return merged, FULL_SCAN
    return None, _any_of(_add_required_trigrams(*branch) for branch in branches)


def _analyze_node(opcode: str, argument: object) -> _RegexInfo:
    match opcode, argument:
        case "LITERAL", code_point:
            return {chr(code_point).encode(errors="surrogatepass").lower()}, FULL_SCAN
        case "RANGE", (low, high) if high - low < MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node("LITERAL", code_point)
                    for code_point in range(low, high + 1)
                ]
            )
        case "IN", members:
            return _analyze_alternation(
                [_analyze_sequence([member]) for member in members]
            )
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, flags, _, body) if not flags & re.UNICODE:
            return _analyze_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, body):
            return _analyze_alternation(
                [_analyze_sequence([]), _analyze_sequence(body)]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            body,
        ):
            # Repetitions beyond the third add no new trigrams.
            info = _analyze_sequence([*body] * min(min_repeats, 3))
            return (
                info
                if min_repeats == max_repeats <= 3
                else (None, _add_required_trigrams(*info))
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}, FULL_SCAN
    return None, FULL_SCAN
