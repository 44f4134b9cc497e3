"""Gap detection for integer sequences, such as offsets and block numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainlog.functions.expressions import struct
from chainlog.operators.groups import derive_columns
from chainlog.operators.ordered import last_before, with_running_aggregates

_BUCKET_BITS = 16


def gaps(
    df: DataFrame, keys: Sequence[str], sequence_column: str, min_size: int = 1
) -> DataFrame:
    """Find runs of at least ``min_size`` missing values in ``sequence_column``, which must be unique per key.

    Return the row after each gap, with the previous row as the ``before`` struct, plus ``first_missing``,
    ``last_missing`` and ``missing_count``. Each bucket of 65,536 values is first reduced to its first and
    last rows and those adjacent to a gap, so only these boundary rows are sorted across buckets.
    """
    partition_keys = ", ".join(
        [*keys, f"shiftright({sequence_column}, {_BUCKET_BITS})"]
    )
    window = f"OVER (PARTITION BY {partition_keys} ORDER BY {sequence_column})"
    flagged = derive_columns(
        df,
        _follows_closely=f"({sequence_column} - lag({sequence_column}) {window} <= {min_size}) IS TRUE",
        _followed_closely=f"(lead({sequence_column}) {window} - {sequence_column} <= {min_size}) IS TRUE",
    )
    boundaries = flagged.where("NOT (_follows_closely AND _followed_closely)")
    with_previous = with_running_aggregates(
        boundaries, keys, [sequence_column], before=last_before(struct(df.columns))
    ).where("NOT _follows_closely")
    return derive_columns(
        with_previous.select(*df.columns, "before"),
        first_missing=f"before.{sequence_column} + 1",
        last_missing=f"{sequence_column} - 1",
        missing_count=f"{sequence_column} - (before.{sequence_column} + 1)",
    ).where(f"missing_count >= {min_size}")
