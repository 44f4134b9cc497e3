"""Fixtures that expose the sample corpus as Python rows and DuckDB views."""

from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest

from chainlog.llm.tables import CORPUS_SCHEMAS


@pytest.fixture(scope="session")
def corpus(sample):
    tables = {
        name: pq.read_table(f"{sample.folder}/{name}.parquet").to_pylist()
        for name in CORPUS_SCHEMAS
    }
    return SimpleNamespace(folder=sample.folder, **tables)


@pytest.fixture
def corpus_database(corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus.folder}/documents.parquet").create_view(
            "documents"
        )
        yield connection
