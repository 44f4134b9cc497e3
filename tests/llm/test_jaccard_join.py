"""Tests that the prefix-tree join finds exactly the same clusters as a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainlog.llm import jobs, postings
from chainlog.llm.jaccard_join import ShingleJoin, drop_near_duplicates
from chainlog.llm.prefix_tree import merge_similar
from tests.llm.corpus import (
    create_df_with_colliding_columns,
    make_document,
    frame,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_df_rows_equal


def merge_clusters_brute_force(sets, labels, threshold):
    labels = list(labels)
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and right and len(left & right) >= threshold * len(left | right):
            label_pair = labels[i], labels[j]
            labels = [
                min(label_pair) if label in label_pair else label for label in labels
            ]
    return labels


def get_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force(rows, width=5, threshold=0.75):
    rows_with_id = [row for row in rows if row["doc_id"] is not None]
    ids = [row["doc_id"] for row in rows_with_id]
    shingle_sets = [get_shingles(row["text"], width) for row in rows_with_id]
    null_id_results = [
        (None, len(get_shingles(row["text"], width)), None)
        for row in rows
        if row["doc_id"] is None
    ]
    return [
        *zip(
            ids,
            map(len, shingle_sets),
            merge_clusters_brute_force(shingle_sets, ids, threshold),
            strict=True,
        ),
        *null_id_results,
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.frozensets(st.integers(0, 11), min_size=1), st.integers(0, 60)),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_prefix_tree_matches_brute_force(labeled_sets, threshold):
    sets, labels = zip(*labeled_sets, strict=True)
    actual = merge_similar(
        [np.array(sorted(elements)) for elements in sets], np.array(labels), threshold
    )
    assert actual.tolist() == merge_clusters_brute_force(sets, labels, threshold)


def test_disjoint_set_stays_in_its_own_cluster():
    sets = [np.array([1, 2]), np.array([9]), np.array([1, 2])]
    assert merge_similar(sets, np.arange(3), Fraction(3, 4)).tolist() == [0, 1, 0]


def test_sample_corpus_matches_reference_sql(spark, corpus, corpus_database):
    expected = corpus_database.sql(jobs.get_reference_sql("near_duplicates")).fetchall()
    assert len({component for *_, component in expected}) < len(expected)
    assert_df_rows_equal(jobs.near_duplicates(spark, corpus.folder), expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text("edge", 200).split()
    spans = {
        10: (0, 16),
        11: (0, 13),
        12: (20, 124),
        13: (20, 98),
        14: (130, 174),
        15: (135, 179),
        16: (140, 184),
    }
    rows = [
        make_document(doc_id, " ".join(words[start:end]))
        for doc_id, (start, end) in spans.items()
    ]
    rows += [
        make_document(20, "Two  Words"),
        make_document(21, "two\nwords"),
        make_document(22, "two words more"),
        make_document(23, "É"),
        make_document(24, "é"),
    ]
    rows += [
        *make_edge_case_documents(),
        make_document(2**63 - 1, generate_text("nameless")),
        make_document(-(2**63), generate_text("nameless") + " tail"),
    ]
    expected = brute_force(rows)
    assert [component for _, _, component in expected[:12]] == [
        10,
        10,
        12,
        13,
        14,
        14,
        14,
        20,
        20,
        22,
        23,
        24,
    ]
    assert_df_rows_equal(
        ShingleJoin(create_df_with_colliding_columns(spark, rows)).groups(), expected
    )


def test_matches_brute_force_with_skewed_anchors_hot_shingles_and_multiple_rounds(
    spark, monkeypatch
):
    monkeypatch.setattr(postings, "MAX_FAN_OUT", 4)
    rng = Random(1)
    rows = [
        make_document(
            i, apply_random_edits(generate_text(i % 2, 70), rng.randint(0, 4), rng)
        )
        for i in range(240)
    ]
    expected = brute_force(rows)
    assert 10 < len({component for *_, component in expected}) < 200
    join = ShingleJoin(frame(spark, rows), tile_documents=12, hot_documents=1)
    assert_df_rows_equal(join.groups(), expected)

    shingle_sets = [get_shingles(row["text"], 5) for row in rows]
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(set(canonical_ids)), 2)
    ]
    assert_df_rows_equal(
        join.copies(),
        [
            (doc_id, canonical_id)
            for doc_id, canonical_id in enumerate(canonical_ids)
            if doc_id != canonical_id
        ],
    )
    assert_df_rows_equal(join.links(), [pair for pair in pairs if pair[2] >= 0.75])


def test_tile_assignments_are_linear_in_near_duplicates_despite_shared_passages(
    spark, monkeypatch
):
    original_tiles = ShingleJoin._tiles
    assignment_counts = []

    def tiles_spy(join, members_df, *args):
        assignment_counts.append(members_df.selectExpr("sum(size(tiles))").first()[0])
        return original_tiles(join, members_df, *args)

    monkeypatch.setattr(ShingleJoin, "_tiles", tiles_spy)
    near_duplicate_rows = [
        make_document(i, f"{generate_text('base')} copy{i}") for i in range(1500)
    ]
    shared_passage_rows = [
        make_document(
            -i, f"{generate_text('passage', 84)} {generate_text(i, 20, 'bb')}"
        )
        for i in range(1, 500)
    ]
    groups_df = ShingleJoin(
        frame(spark, near_duplicate_rows + shared_passage_rows), tile_documents=25
    ).groups()
    assert_df_rows_equal(
        groups_df.select("component_id").distinct(), [(-i,) for i in range(500)]
    )
    assert sum(assignment_counts) <= 2 * len(near_duplicate_rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = create_df_with_colliding_columns(spark, make_edge_case_documents())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_df_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (-1, -2, -3, -4, -5, -6, -8, -9, None, None)],
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        ShingleJoin(frame(spark, []), threshold=0)
