"""Tests for language identification, including held-out accuracy and false positive rate correction."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from chainlog.llm import jobs, language_id
from chainlog.llm.language_id import (
    LanguageFilters,
    identify_languages,
    filter_by_language_score,
    train_language_filters,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_df_with_colliding_columns,
    make_document,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import assert_df_rows_equal, collect_records


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        make_document(i, generate_text(i, lang=lang), lang)
        for lang in SYLLABLES
        for i in range(30)
    ]
    return train_language_filters(
        create_df_with_colliding_columns(spark, rows + make_edge_case_documents())
    )


def test_identifies_language_of_held_out_documents(spark, corpus):
    true_langs = {row["doc_id"]: row["lang"] for row in corpus.documents}
    rows = collect_records(jobs.document_languages(spark, corpus.folder))
    assert sorted(row.doc_id for row in rows) == sorted(true_langs)
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_prediction_uses_full_text_and_ignores_case(filters):
    mixed_text = f"{generate_text(1, 20_000, 'aa')} {generate_text(2, 30_000, 'bb')}"
    texts = [generate_text("new", 5, "cc").upper(), mixed_text, "ka", "12 + ½ = 😀"]
    assert filters.identify(pa.array(texts)).field("lang_pred").to_pylist() == [
        "cc",
        "bb",
        "aa",
        "und",
    ]


def test_handles_edge_case_rows(spark, filters):
    docs_df = create_df_with_colliding_columns(
        spark, [*make_edge_case_documents(), make_document(1, "漢字")]
    )
    predictions = collect_records(
        identify_languages(docs_df, filters).select("doc_id", "lang_pred", "score")
    )
    assert len(predictions) == docs_df.count()
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {-1, -2, -3, None}
    assert [(row.lang_pred, row.score) for row in predictions if row.doc_id == 1] == [
        ("aa", 0)
    ]
    filtered_df = filter_by_language_score(docs_df, filters)
    assert filtered_df.columns == docs_df.columns
    assert_df_rows_equal(
        filtered_df.select("doc_id"),
        [(-4,), (-5,), (-7,), (-8,), (-9,), (-9,), (None,)],
    )


def test_false_positive_correction_discounts_nearly_saturated_filter(filters):
    noise = (np.random.default_rng(0).random(filters.planes.shape) < 0.97).astype(
        np.uint8
    ) << 3
    texts = pa.array(
        [
            f"{generate_text('new', 300, 'bb')} {' '.join(map(chr, range(0x4E00, 0x5100)))}"
        ]
    )

    def predict_language(false_positive_rate):
        rates = np.append(filters.false_positive_rates, false_positive_rate)
        noisy_filters = LanguageFilters(
            (*filters.languages, "noise"), filters.planes | noise, rates
        )
        return noisy_filters.identify(texts)[0]["lang_pred"].as_py()

    assert (predict_language(0), predict_language(0.97**3)) == ("noise", "bb")


def test_supports_multibyte_bitmask_and_enforces_max_languages(spark, monkeypatch):
    def generate_cjk_text(lang_index, seed):
        alphabet = [chr(0x4E00 + 4 * lang_index + offset) for offset in range(4)]
        return "".join(Random(seed).choices([" ", *alphabet], k=900))

    docs_df = frame(
        spark,
        [
            make_document(
                lang_index, generate_cjk_text(lang_index, 0), f"l{lang_index}"
            )
            for lang_index in range(19)
        ],
    )
    predictions = train_language_filters(docs_df).identify(
        pa.array([generate_cjk_text(lang_index, 1) for lang_index in range(19)])
    )
    assert predictions.field("lang_pred").to_pylist() == [
        f"l{lang_index}" for lang_index in range(19)
    ]
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 18)
    with pytest.raises(ValueError, match="18 languages"):
        train_language_filters(docs_df)


def test_returns_undetermined_without_training_labels(spark):
    docs_df = frame(spark, [make_document(1, generate_text(1), lang=None)])
    assert_df_rows_equal(
        identify_languages(docs_df, train_language_filters(docs_df)).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
