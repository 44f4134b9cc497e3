"""Tests that license detection ignores formatting differences but does not match modified wording."""

import textwrap
from hashlib import sha256

from chainlog.llm import jobs
from chainlog.llm.known_licenses import TEXTS
from chainlog.llm.license_scan import scan_licenses
from tests.llm.corpus import (
    create_df_with_colliding_columns,
    make_document,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import collect_records


def run_license_scan(spark, texts, license_texts=None):
    docs_df = frame(spark, [make_document(i, text) for i, text in enumerate(texts)])
    return [
        (row.license, row.licenses)
        for row in collect_records(
            scan_licenses(docs_df, license_texts).orderBy("doc_id")
        )
    ]


def test_ignores_formatting_copyright_notices_and_spelling_variants(spark):
    def reformat_license(text, width):
        # The copyright holder is fictional.
        copyright_header = "/*\r\n * Copyright (c) 1999-2024 Example Holder <a@example.org>\r\n * © 2025 Others\r\n"
        variant_text = (
            text.replace("icense", "icence")
            .replace(" and ", " & ")
            .replace("HOLDER", "OWNER")
        )
        paragraphs = (
            variant_text.replace('"', "”")
            .replace("http:", "https:")
            .swapcase()
            .split("\n\n")
        )
        lines = (
            line
            for paragraph in paragraphs
            for line in textwrap.wrap(paragraph, width, break_long_words=False)
        )
        return copyright_header + "".join(f" * {line}\r\n" for line in lines) + " */"

    cases = [
        (name, reformat_license(text, width))
        for name, text in TEXTS.items()
        for width in range(20, 80, 3)
    ]
    assert run_license_scan(spark, [text for _, text in cases]) == [
        (name, [name]) for name, _ in cases
    ]


def test_modified_or_partial_license_text_does_not_match(spark):
    mit_text = TEXTS["MIT"]
    texts = [
        mit_text + "Not for resale.",
        mit_text.replace("free of charge", "for a fee"),
        mit_text[:400],
    ]
    texts += [
        "Not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
    ]
    assert run_license_scan(spark, texts) == [(None, [])] * len(texts)


def test_detects_notices_in_lines_and_paragraphs(spark):
    article = f"{generate_text(1)}\nRELEASED under the M.I.T. licence!\n{generate_text(2)}\n{TEXTS['MPL-2.0']}\n{generate_text(3)}"
    license_with_header = (
        f"The MIT License (MIT)\n\nCopyright <YEAR> <HOLDER>\n{TEXTS['MIT']}"
    )
    texts = [article, license_with_header, "// SPDX-License-Identifier: CC-BY-SA-4.0"]
    assert run_license_scan(spark, texts) == [
        (None, ["MIT", "MPL-2.0"]),
        ("MIT", ["MIT"]),
        ("CC-BY-SA-4.0", ["CC-BY-SA-4.0"]),
    ]


def test_detects_multi_paragraph_license_within_longer_text(spark):
    def make_source_file(text):
        # The copyright holder and the script are fictional.
        header = textwrap.indent(
            f"Copyright 2024 Example Holder\n{text}", "# ", lambda line: True
        )
        return f"#!/bin/sh\n\n{header}\necho one\n\necho two\n"

    assert run_license_scan(spark, map(make_source_file, TEXTS.values())) == [
        (None, [name]) for name in TEXTS
    ]
    modified_license = TEXTS["MIT"].replace(
        "\n\nTHE SOFTWARE", "\n\nNot for resale.\n\nTHE SOFTWARE"
    )
    multi_license_text = (
        f"{generate_text(1)}\n{TEXTS['BSD-3-Clause']}\n\n{TEXTS['Zlib']}"
    )
    assert run_license_scan(
        spark, [make_source_file(modified_license), multi_license_text]
    ) == [(None, []), (None, ["BSD-3-Clause", "Zlib"])]


def test_custom_license_texts_replace_defaults(spark):
    license_texts = [("B", "Use freely."), ("A", "use, freely"), ("blank", " - ")]
    assert run_license_scan(spark, ["USE FREELY", TEXTS["MIT"], ""], license_texts) == [
        ("A", ["A", "B"]),
        (None, []),
        (None, []),
    ]


def test_handles_edge_case_rows(spark):
    rows = collect_records(
        scan_licenses(
            create_df_with_colliding_columns(spark, make_edge_case_documents())
        )
    )
    digests = {row.doc_id: row.digest for row in rows}
    assert len(rows) == len(make_edge_case_documents()) - 1 and not any(
        row.license or row.licenses for row in rows
    )
    assert (digests[-1], digests[-2], digests[-3]) == (
        None,
        sha256().hexdigest(),
        sha256().hexdigest(),
    )
    assert (
        digests[-7]
        == digests[-8]
        == sha256(generate_text("twin").replace(" ", "").encode()).hexdigest()
    )


def test_detects_apache_notices_in_sample_corpus(spark, corpus):
    licenses_by_id = {
        row.doc_id: row.licenses
        for row in collect_records(jobs.document_licenses(spark, corpus.folder))
    }
    notice = "Licensed under the Apache License, Version 2.0."
    expected = {
        row["doc_id"] for row in corpus.documents if notice in row["text"].split("\n")
    }
    assert len(licenses_by_id) == len(corpus.documents)
    assert (
        expected
        and {
            doc_id for doc_id, names in licenses_by_id.items() if "Apache-2.0" in names
        }
        == expected
    )
