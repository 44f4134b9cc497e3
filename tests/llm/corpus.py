"""Synthetic documents and DataFrame helpers for tests."""

import re
from random import Random

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ren", "tu", "sa", "vo", "ni"],
    "bb": ["sch", "ürz", "pf", "eck", "ähl", "gr", "öb", "wy"],
    "cc": ["да", "ны", "ко", "жи", "ст", "ве", "лю", "пр"],
}

# Names that the operators use for intermediate or output columns, and names that need quoting.
COLLIDING_COLUMN_NAMES = (
    "row size score label rows site lines hashes kept digest draw target copies weight bucket rank length "
    "offset group number statistics secrets stratum words unit name _digest _salt _shares _rank _position a.b"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words=80, lang="aa"):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document(doc_id, text, lang="aa", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_edge_case_documents():
    """Return documents covering nulls in every column, empty, blank and very long texts, and duplicate texts and rows."""
    return [
        make_document(-1, None),
        make_document(-2, ""),
        make_document(-3, " \t\r\n\x0b\x0c"),
        make_document(-4, generate_text(-4, 60_000)),
        make_document(-5, "x" * 300_000),
        make_document(-6, "no break \x1c   İ 😀 \x00 é ́", lang=None),
        make_document(-7, generate_text("twin"), source=None),
        make_document(-8, generate_text("twin"), lang=None, source=None),
        make_document(-9, generate_text("repeated")),
        make_document(-9, generate_text("repeated")),
        make_document(None, generate_text("nameless")),
        make_document(None, None, lang=None, source=None),
    ]


def frame(spark, rows, schema=DOCUMENTS):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def create_df_with_colliding_columns(spark, rows, schema=DOCUMENTS):
    """Create a DataFrame with an extra string column for each name in COLLIDING_COLUMN_NAMES."""
    table = pa.Table.from_pylist(list(rows), schema)
    for name in COLLIDING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def assert_no_python_udfs(df):
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
