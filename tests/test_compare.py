"""Tests for the row comparison helper used throughout the test suite."""

import pytest

from tests.support.compare import assert_rows_equal


def test_ignores_row_order_and_float_rounding():
    assert_rows_equal([("a", 0.1 + 0.2), ("b", None)], [("b", None), ("a", 0.3)])


@pytest.mark.parametrize(
    "other", [[], [("a", 0.0)] * 2, [("b", 0.0)], [("a", 1e-300)], [("a", None)]]
)
def test_raises_on_row_count_or_value_mismatch(other):
    with pytest.raises(AssertionError):
        assert_rows_equal([("a", 0.0)], other)
