"""Tests for boilerplate removal based on the fraction of a site's pages that contain each line."""

from chainlog.llm import jobs
from chainlog.llm.boilerplate import find_boilerplate_lines, drop_boilerplate
from tests.llm.corpus import (
    assert_no_python_udfs,
    create_df_with_colliding_columns,
    make_document,
    frame,
    make_edge_case_documents,
)
from tests.support.compare import assert_df_rows_equal, collect_records, collect_tuples


def test_sample_corpus_matches_reference_sql(spark, corpus, corpus_database):
    expected = corpus_database.sql(
        jobs.get_reference_sql("texts_without_boilerplate")
    ).fetchall()
    cleaned_df = jobs.texts_without_boilerplate(spark, corpus.folder)
    assert any(num_dropped for *_, num_dropped in expected)
    assert_df_rows_equal(cleaned_df, expected)
    assert_no_python_udfs(cleaned_df)


def test_line_frequency_is_computed_per_site(spark):
    texts = [
        " menu\r\none\n\nmenu\nhalf",
        "menu\nhalf\n",
        "menu",
        "own\nown\nown\nown\nown",
    ]
    rows = [make_document(i, text, source=None) for i, text in enumerate(texts)]
    rows += [
        make_document(10 + i, text, source="")
        for i, text in enumerate(["menu", "menu", "", None])
    ]
    cleaned_df = drop_boilerplate(
        frame(spark, rows), max_ratio=0.5, min_pages=2, count_as="n_dropped_lines"
    )
    expected = [(0, "one\n\nhalf", 2), (1, "half\n", 1), (2, "", 1), (3, texts[3], 0)]
    expected += [(10, "menu", 0), (11, "menu", 0), (12, "", 0), (13, None, 0)]
    assert_df_rows_equal(
        cleaned_df.select("doc_id", "text", "n_dropped_lines"), expected
    )


def test_skips_small_sites_with_custom_host_expression(spark):
    urls = [f"https://big.example/{i}" for i in range(4)] + [
        "https://small.example/a"
    ] * 3
    pages_df = frame(
        spark, [make_document(i, "footer", source=url) for i, url in enumerate(urls)]
    )
    (line,) = collect_records(
        find_boilerplate_lines(pages_df, host="try_parse_url(source, 'HOST')")
    )
    assert line.site.endswith("big.example") and (line.pages, line.ratio) == (4, 1)


def test_removes_all_boilerplate_regardless_of_line_count(spark):
    rows = []
    for num_lines in (*range(1, 10), 16, 17, 150_000):
        boilerplate = "\n".join(f"line {i}" for i in range(num_lines))
        rows += [
            make_document(
                len(rows) + page,
                f"head {page}\n{boilerplate}\nfoot {page}",
                source=str(num_lines),
            )
            for page in range(4)
        ]
    cleaned_df = drop_boilerplate(frame(spark, rows), count_as="n_dropped_lines")
    expected = [
        (f"head {row['doc_id'] % 4}\nfoot {row['doc_id'] % 4}", int(row["source"]))
        for row in rows
    ]
    assert_df_rows_equal(cleaned_df.select("text", "n_dropped_lines"), expected)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = create_df_with_colliding_columns(spark, make_edge_case_documents())
    assert_df_rows_equal(drop_boilerplate(docs_df), collect_tuples(docs_df))
