"""Tests that trigram index pruning never drops a regex match. All credentials in these tests are fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainlog.llm import jobs
from chainlog.llm.trigrams import TrigramIndex, build_trigram_query, iter_trigrams
from tests.support.compare import assert_df_rows_equal

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}

regex_atoms = st.sampled_from(
    ["a", "b", "ab", "bAa", "é", ".", "[ab]", "[^a]", "[a-c]", r"\w", r"\b", "(?=a)"]
)
regex_patterns = st.recursive(
    regex_atoms,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{2,}", "{4}"]),
        ),
        inner.map("(?i:{})".format),
    ),
    max_leaves=6,
)


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return (
        TrigramIndex([text.encode() for text in texts], iter_trigrams(query))
        .candidates(query)
        .tolist()
    )


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|x", "(abc)?d", "(abc)*", r"\w{9}", "(?iu:key)"]
)
def test_pattern_without_required_trigram_falls_back_to_full_scan(pattern):
    assert candidates(pattern, ["", "zzz"]) == [0, 1]


def test_required_trigrams_must_occur_in_same_text():
    assert candidates(
        "(abc|xyz).*key", ["ab", "c key", "key XYZ", "abc", *[""] * 8, "abckey"]
    ) == [2, 12]


@settings(max_examples=200, deadline=None, database=None)
@given(regex_patterns, st.lists(st.text("abAé ", max_size=9), min_size=30, max_size=30))
def test_candidates_include_all_regex_matches(pattern, texts):
    matching_indices = {
        index for index, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))


def test_sample_corpus_matches_reference_scan(spark, corpus):
    expected = []
    for row in corpus.documents:
        spans = find_reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_df_rows_equal(jobs.document_secrets(spark, corpus.folder), expected)
