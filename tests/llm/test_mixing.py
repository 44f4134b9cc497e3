"""Tests that source targets match iterative water-filling and that sampled sizes match the targets."""

from collections import Counter
from itertools import cycle
from random import Random

import pytest

from chainlog.llm import jobs
from chainlog.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    build_mixed_corpus,
    water_fill,
)
from tests.brute_force.basics import group_by
from tests.llm.corpus import (
    assert_no_python_udfs,
    create_df_with_colliding_columns,
    make_document,
    frame,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_df_rows_equal, collect_records, collect_tuples


def compute_capped_targets(sizes, weights, volume, max_epochs):
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    remaining_budget = volume * sum(sizes.values())
    while uncapped:
        allocations = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, uncapped, remaining_budget = (
            targets | capped,
            uncapped - capped.keys(),
            remaining_budget - sum(capped.values()),
        )
    return targets


def assert_mix(mix_df, documents, weights, volume):
    rows = collect_records(
        mix_df.select("doc_id", "source", "size", "source_size", "target", "taken")
    )
    sizes = Counter()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in documents
    )
    for row in rows:
        sizes[row.source] += row.size
    targets = compute_capped_targets(sizes, weights, volume, 2)
    for source, source_rows in group_by(rows, lambda row: row.source).items():
        full_epochs = targets[source] // (sizes[source] or 1)
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert all(
            row.taken in (full_epochs * row.size, min(full_epochs + 1, 2) * row.size)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_sample_corpus_mix_matches_targets(spark, corpus):
    weights = dict(
        zip(sorted({row["source"] for row in corpus.documents}), cycle([3, 1, 2]))
    )
    mix_df = jobs.source_mix(spark, corpus.folder)
    assert_mix(mix_df, corpus.documents, weights, 1.5)
    assert_no_python_udfs(mix_df)


@pytest.mark.parametrize("volume", [0, 0.01, 1.5, 9])
def test_single_pass_water_fill_matches_iterative_reference(
    spark, many_partitions, volume
):
    rng = Random(0)
    sources = [
        (f"s{n}", rng.choice([0, 5, 5, 90, 4000]), rng.choice([0.0, 1.0, 2.5]))
        for n in range(99)
    ]
    sizes, weights = ({row[0]: row[index] for row in sources} for index in (1, 2))
    targets_df = water_fill(
        spark.createDataFrame(sources, ["source_key", "source_size", "weight"]),
        volume,
        3,
    )
    expected = compute_capped_targets(sizes, weights, volume, 3)
    assert dict(
        collect_tuples(targets_df.select("source_key", "target"))
    ) == pytest.approx(expected)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "￿", "😀", None]
    docs_df = frame(
        spark,
        [make_document(1, "x", source=source) for source in reversed(sources * 2)],
    )
    assert_df_rows_equal(
        assign_round_robin_weights(docs_df, [3, 1, 2, 7]),
        zip(sources, [3.0, 1.0, 2.0, 7.0, 3.0, 1.0], strict=True),
    )


def test_edge_case_rows_are_mixed_and_replicated_unchanged(spark):
    rows = [
        *make_edge_case_documents(),
        make_document(1, None, source="wordless"),
        make_document(2, "unlisted", source="other"),
    ]
    docs_df = create_df_with_colliding_columns(spark, rows)
    weights = {"web": 3, None: 1, "wordless": 2, "absent": 5}
    weights_df = spark.createDataFrame(weights.items(), "source STRING, weight INT")
    mix_df = mix_sources(docs_df, weights_df, 1.25)
    assert_mix(mix_df, rows, weights, 1.25)
    copy_counts = {
        row[:2]: row[2]
        for row in collect_tuples(mix_df.select("doc_id", "text", "copies"))
    }
    assert_df_rows_equal(
        build_mixed_corpus(docs_df, weights_df, 1.25),
        [row for row in collect_tuples(docs_df) for _ in range(copy_counts[row[:2]])],
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, many_partitions):
    rows = [make_document(i, generate_text(i, 1 + i % 30)) for i in range(400)]
    docs_df = frame(spark, rows)
    weights_df = spark.createDataFrame([("web", 1)], ["source", "weight"])

    def sample_documents(df, seed):
        return dict(
            collect_tuples(
                mix_sources(df, weights_df, 0.4, seed=seed)
                .where("copies = 1")
                .select("doc_id", "size")
            )
        )

    baseline = sample_documents(docs_df, 1)
    assert (
        baseline
        == sample_documents(docs_df.repartition(5), 1)
        != sample_documents(docs_df, 2)
    )
    assert sum(baseline.values()) == pytest.approx(
        0.4 * sum(1 + i % 30 for i in range(400)), abs=0.5
    )
