"""License detection by matching digests of canonicalized text.

Canonicalization lowercases the text, strips copyright lines and list numbers, normalizes spelling variants
and keeps only letters and digits. Matching therefore ignores line wrapping, comment markers and punctuation,
but not changes in wording: a license with an added clause does not match the original.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from chainlog.llm.known_licenses import build_license_variants
from chainlog.operators.groups import derive_columns, aggregate_by_key
from chainlog.workspace import materialize

# Maps spellings that are equivalent in license text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
}

# Require a symbol, year or placeholder so that license terms that happen to start with "copyright" are not stripped.
_COPYRIGHT_LINE = r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[<\[])|(?:(?<=\()c\)|©)\h*+(?:copyright|\d{4})).*+"
_LIST_NUMBER = r"(?:\d{1,2}[.)]|[a-z]\))\h"
_LINE_NOISE = rf"r'(?dm)^[^\p{{L}}\p{{N}}©\n]*+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})'"
_PUNCTUATION = r"r'[^\p{L}\p{N}\n]++'"


def canonicalize_lines(text_expr: str) -> str:
    """Build a SQL expression that canonicalizes text while preserving newlines."""
    canonical_expr = f"regexp_replace(lower({text_expr}), {_LINE_NOISE}, '')"
    for spelling, replacement in EQUIVALENT_SPELLINGS.items():
        canonical_expr = f"replace({canonical_expr}, '{spelling}', '{replacement}')"
    return f"regexp_replace({canonical_expr}, {_PUNCTUATION}, '')"


def scan_licenses(
    docs: DataFrame, variants: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Return the ``digest`` of each document's canonicalized ``text`` and the licenses detected in it.

    ``license`` is the license matching the entire text, if any. ``licenses`` is a sorted array that also includes
    licenses matching a full line, paragraph or span of consecutive paragraphs, such as an article footer or a
    source file header. ``variants`` overrides the built-in ``(license, text)`` pairs. Their SHA-256
    digests are broadcast, so document text is never shuffled. If several licenses share the same text, all are
    listed and ``license`` is the first in sort order.

    Null text has a null digest. Null text and text without letters or digits match no license. Rows are deduplicated
    on ``doc_id`` (including nulls) and digest. Empty input produces empty output, and other columns are ignored.
    """
    rows = [
        {"name": name, "text": text}
        for name, text in (build_license_variants() if variants is None else variants)
    ]
    table = pa.Table.from_pylist(
        rows, pa.schema({"name": pa.string(), "text": pa.string()})
    )
    license_texts = materialize(
        _canonicalize_texts(docs.sparkSession.createDataFrame(table), "name").where(
            "size(paragraphs) > 0"
        )
    )
    license_digests = license_texts.selectExpr(
        "name", f"{_digest('canonical')} AS unit"
    )

    paragraphs_expr = r"filter(paragraphs, part -> contains(part, '\n'))"
    segments_expr = rf"concat(split(canonical, '\n'), {paragraphs_expr}, {_candidate_paragraph_spans(license_texts)})"
    digests_expr = f"transform({segments_expr}, part -> {_digest('part')})"
    hashed_docs = derive_columns(
        _canonicalize_texts(docs, "doc_id"),
        digest=_digest("canonical"),
        parts=digests_expr,
    )
    segment_digests = hashed_docs.selectExpr(
        "doc_id", "digest", "explode_outer(array_prepend(parts, digest)) AS unit"
    )
    return aggregate_by_key(
        segment_digests.join(broadcast(license_digests), "unit", "left").where(
            "name IS NOT NULL OR unit <=> digest"
        ),
        ["doc_id", "digest"],
        license="min(name) FILTER (WHERE unit = digest)",
        licenses="sort_array(collect_set(name))",
    )


def _canonicalize_texts(texts: DataFrame, key_col: str) -> DataFrame:
    """Return each row's key, its ``canonical`` text and the non-empty ``paragraphs`` of that text."""
    canonical = texts.selectExpr(key_col, f"{canonicalize_lines('text')} AS canonical")
    return derive_columns(
        canonical,
        paragraphs=r"array_remove(split(btrim(canonical, '\n'), '\n\n+'), '')",
    )


def _candidate_paragraph_spans(license_texts: DataFrame) -> str:
    """Build SQL for ``paragraphs`` spans that start with a license's first paragraph, up to the longest license."""
    multi_paragraph = license_texts.where("size(paragraphs) > 1")
    start_hashes, max_paragraphs = multi_paragraph.selectExpr(
        f"collect_set({_hash_lines('paragraphs[0]')})", "max(size(paragraphs))"
    ).first()
    if not start_hashes:
        return "array()"
    span_expr = "concat_ws('', transform(sequence(first, last), place -> get(paragraphs, place)))"
    spans_expr = f"transform(sequence(first + 1, first + {max_paragraphs - 1}), last -> {span_expr})"
    is_start_expr = f"{_hash_lines('opening')} IN ({', '.join(f'{start_hash}L' for start_hash in sorted(start_hashes))})"
    return f"flatten(transform(paragraphs, (opening, first) -> if({is_start_expr}, {spans_expr}, array())))"


def _hash_lines(text_expr: str) -> str:
    return rf"xxhash64(replace({text_expr}, '\n', ''))"


def _digest(text_expr: str) -> str:
    return rf"sha2(replace({text_expr}, '\n', ''), 256)"
