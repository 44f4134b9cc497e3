"""SQL expressions for word tokenization, and helpers to pass input columns through a job without name collisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from chainlog.operators.groups import named_columns

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def words(text: str) -> str:
    """Build a SQL expression that splits text into words. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {WORD_PATTERN}, 0)"


def word_count(text: str) -> str:
    """Build a SQL expression that counts the words in a text."""
    return f"CAST(size({words(text)}) AS BIGINT)"


def null_safe_key(value: str) -> str:
    """Build a non-null string join key that is distinct for each value, so nulls match only other nulls."""
    return f"coalesce('=' || CAST({value} AS STRING), '')"


def wrap_rows(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add a column for each expression."""
    return frame.select(struct("*").alias("row"), *named_columns(expressions))


def unwrap_rows(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Undo ``wrap_rows``. Each expression replaces the column of the same name or is appended as a new column."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in frame.schema["row"].dataType.names
    }
    return frame.select(
        *(
            columns | dict(zip(expressions, named_columns(expressions), strict=True))
        ).values()
    )
