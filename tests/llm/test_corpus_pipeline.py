"""End-to-end pipeline tests on a synthetic corpus, and empty-input tests for every job."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from chainlog.llm import jobs
from chainlog.workspace import materialize
from tests.llm.corpus import (
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    create_df_with_colliding_columns,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import collect_records


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text("footer", 60)
    rows = [
        make_document(i, f"{generate_text(f'own{i}')}\n{footer}", source="site")
        for i in range(20)
    ]
    rows += [
        make_document(20, generate_text("own3") + " tu", source="mirror"),
        make_document(21, "404 - 503"),
        *make_edge_case_documents(),
    ]
    docs_df = create_df_with_colliding_columns(spark, rows)
    outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        outputs[name] = collect_records(docs_df)
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert Counter(row["doc_id"] for row in rows) - id_counts["language_id"] == Counter(
        [21, -1, -2, -3, -6, None]
    )
    assert id_counts["line_dedup"] == id_counts["language_id"]
    assert all(
        footer not in row.text and row.n_chars == len(row.text)
        for row in outputs["line_dedup"]
    )
    assert id_counts["line_dedup"] - id_counts["near_duplicates"] == Counter(
        [20, -7, -9]
    )
    assert id_counts["source_mix"].keys() <= id_counts[
        "near_duplicates"
    ].keys() and set(id_counts["source_mix"].values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.piece == 0)
        == id_counts["source_mix"]
    )


def test_run_preserves_input_and_deletes_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    stage_input_paths = []

    def drop_first(spark, docs_df, sf_dir):
        stage_input_paths.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        return docs_df.where(f"doc_id >= {len(stage_input_paths)}")

    rows = [make_document(i, generate_text(i)) for i in range(4)]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS), tmp_path / "documents.parquet"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_first", drop_first)] * 3)
    assert [
        row.doc_id for row in collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    ] == [3]
    assert [path.exists() for path in stage_input_paths] == [True, False, False]


def test_all_jobs_return_no_rows_for_empty_input(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS,
        "labels": LABELS,
        "embeddings": EMBEDDINGS,
    }.items():
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    all_jobs = [
        corpus_pipeline.run,
        jobs.quality_scores,
        jobs.document_languages,
        jobs.document_licenses,
        jobs.near_duplicates,
        jobs.texts_without_boilerplate,
        jobs.document_secrets,
        jobs.packed_sequences,
        jobs.embedding_neighbours,
        jobs.quality_verdicts,
        jobs.source_mix,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda job: job(spark, str(tmp_path)).collect(), all_jobs)
        )
