"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

import math
from collections import Counter
from types import SimpleNamespace


def collect_records(df):
    """Collect rows as objects with timezone-aware timestamps."""
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def collect_tuples(df):
    """Collect rows as tuples."""
    return [tuple(vars(row).values()) for row in collect_records(df)]


def assert_df_rows_equal(df, expected):
    """Collect a DataFrame and compare it with the expected rows using ``assert_rows_equal``."""
    assert_rows_equal(collect_tuples(df), expected)


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal as multisets. Floats use a relative tolerance, so zero must match exactly."""
    actual, expected = _split_floats(actual), _split_floats(expected)
    actual_counts, expected_counts = (
        Counter(key for key, _ in rows) for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus, as {unexpected[:3]}; {len(missing)} missing, as {missing[:3]}"
        )
    key_order = {key: index for index, key in enumerate(expected_counts)}
    sorted_rows = (
        sorted(rows, key=lambda row: (key_order[row[0]], row[1]))
        for rows in (actual, expected)
    )
    for (key, actual_floats), (_, expected_floats) in zip(*sorted_rows, strict=True):
        pairs = zip(actual_floats, expected_floats, strict=True)
        assert all(
            math.isclose(a, b, rel_tol=1e-9) for a, b in pairs
        ), f"{key}: {actual_floats} != {expected_floats}"


def _split_floats(rows):
    return [
        (
            tuple(float if isinstance(value, float) else value for value in row),
            [value for value in row if isinstance(value, float)],
        )
        for row in rows
    ]


def get_final_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
