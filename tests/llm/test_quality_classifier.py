"""Tests for the quality classifier's boosted trees, text features, and held-out accuracy."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainlog.llm import jobs, quality_classifier
from chainlog.llm.batches import slice_batches
from chainlog.llm.boosting import fit_trees
from chainlog.llm.quality_classifier import (
    add_text_statistics,
    score_quality,
    train_quality_model,
)
from chainlog.llm.statistics import compute_text_statistics
from tests.llm.corpus import (
    DOCUMENTS,
    LABELS,
    create_df_with_colliding_columns,
    make_document,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import assert_df_rows_equal, collect_records, collect_tuples


def is_held_out(doc_id):
    return crc32(b"%d" % doc_id) % 5 == 0


def test_trees_learn_feature_interaction_and_match_row_wise_traversal():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)
    model = fit_trees(rows[:3000], labels[:3000].astype(float))
    assert np.mean((model.predict(rows[3000:]) > 0.5) == labels[3000:]) > 0.97

    def compute_margin(row):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves, strict=True
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return margin

    assert model.predict(rows[:20]) == pytest.approx(
        [1 / (1 + np.exp(-compute_margin(row))) for row in rows[:20]]
    )


def test_statistics_are_computed_independently_per_text():
    texts = ["Go go go ##\nGo go go ##\n\né1.", "", " go go "]
    batch_stats = compute_text_statistics(pa.array(texts))
    first_text_stats = {name: values[0] for name, values in batch_stats.items()}
    expected = {
        "words": 9,
        "lines": 3,
        "upper_share": 2 / 19,
        "symbol_share": 4 / 19,
        "top_word_share": 4 / 9,
    }
    expected |= {
        "repeated_pair_share": 3 / 9,
        "repeated_phrase_share": 0,
        "repeated_line_share": 1 / 3,
    }
    assert {name: first_text_stats[name] for name in expected} == pytest.approx(
        expected
    )
    for index, text in enumerate(texts):
        single_text_stats = compute_text_statistics(pa.array([text]))
        assert [values[0] for values in single_text_stats.values()] == [
            values[index] for values in batch_stats.values()
        ]


def test_batch_slicing_keeps_rows_intact():
    texts = ["abc", None, "x" * 50, "", "de", "fgh"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], size=8)
    ]
    assert len(slices) > 1 and sum(slices, []) == [text or "" for text in texts]


def test_predicts_held_out_labels_without_data_leakage(spark, corpus, tmp_path):
    true_labels = {row["doc_id"]: row["quality"] for row in corpus.labels}
    scores_df = jobs.quality_scores(spark, corpus.folder)
    rows = collect_records(scores_df)
    assert len(rows) == len(corpus.documents)
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.95
    )

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in corpus.labels
    ]
    docs_without_metadata = [
        row | {"lang": None, "source": None} for row in corpus.documents
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, LABELS), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(docs_without_metadata, DOCUMENTS),
        tmp_path / "documents.parquet",
    )
    assert_df_rows_equal(
        jobs.quality_scores(spark, str(tmp_path)), collect_tuples(scores_df)
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        make_document(i, generate_text(i) if i % 2 else "BUY!!! " * i)
        for i in range(1, 80)
    ]
    labels = [{"doc_id": i, "quality": i % 2} for i in range(1, 80)]
    labels += [
        {"doc_id": 1, "quality": 0},
        {"doc_id": 2},
        {"quality": 1},
        {"doc_id": 999, "quality": 1},
    ]
    features_df = add_text_statistics(
        create_df_with_colliding_columns(spark, rows + make_edge_case_documents())
    )
    model = train_quality_model(
        features_df, create_df_with_colliding_columns(spark, labels, LABELS)
    )
    predictions = collect_records(
        score_quality(features_df, model).select("doc_id", "score")
    )
    scores = {row.doc_id: row.score for row in predictions}
    assert len(predictions) == features_df.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert scores[-7] == scores[-8] > 0.8 and scores[4] < 0.2


def test_training_handles_empty_labels_and_respects_max_rows(spark, monkeypatch):
    features_df = add_text_statistics(
        frame(spark, [make_document(i, generate_text(i, 5)) for i in range(300)])
    )
    untrained_model = train_quality_model(features_df, frame(spark, [], LABELS))
    assert collect_tuples(
        score_quality(features_df, untrained_model).select("score").distinct()
    ) == [(0.5,)]
    monkeypatch.setattr(
        quality_classifier, "fit_trees", lambda rows, labels, settings: len(rows)
    )
    assert (
        train_quality_model(
            features_df, features_df.selectExpr("doc_id", "1 AS quality"), max_rows=40
        )
        == 40
    )
