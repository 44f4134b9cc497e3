"""Skew-tolerant running totals, lag/lead values and row numbers.

A window function processes each group in a single task, which fails when one token or wallet accounts
for a third of the rows. This module splits rows into roughly equal ranges by (group, sort order), so
a skewed group spans many ranges. The window runs within each range, shuffling the rows only once, and
the result is merged with the carryover from the group's other ranges.
There are at most two carryover rows per range, regardless of the data distribution.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from chainlog.functions import exact
from chainlog.functions.expressions import struct
from chainlog.operators.groups import (
    derive_columns,
    get_shuffle_partitions,
    aggregate_by_key,
)
from chainlog.workspace import checkpoint, checkpoint_with_metrics

POSITION = "_position"

# A position stores the row's offset within its range in these low bits and the range ID in the high bits.
_OFFSET_BITS = 33
_RANGE_ID = f"shiftright({POSITION}, {_OFFSET_BITS})"
_ROW_OFFSET = f"({POSITION} & {2**_OFFSET_BITS - 1})"

_RANGES_PER_PARTITION = 2
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over the rows preceding or following each row. Use the factory functions below."""

    function: str
    value: str
    inclusive: bool
    backward: bool = False

    def within(
        self, value: str, keys: Sequence[str], order_by: Sequence[str], inclusive: bool
    ) -> str:
        """Build the SQL window expression for this aggregate."""
        agg_expr = (
            f"last({value}, true)"
            if self.function == "nearest"
            else f"{self.function}({value})"
        )
        partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
        sort_order = ", ".join(
            f"{name} {'DESC' if self.backward else 'ASC'}" for name in order_by
        )
        frame_end = "CURRENT ROW" if inclusive else "1 PRECEDING"
        return f"{agg_expr} OVER ({partition_clause} ORDER BY {sort_order} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    def summary(self, order_by: Sequence[str]) -> str:
        """Build the SQL expression that aggregates an entire range."""
        if self.function != "nearest":
            return f"{self.function}({self.value})"
        agg_function = "min_by" if self.backward else "max_by"
        return f"{agg_function}({self.value}, {struct(order_by)}) FILTER (WHERE ({self.value}) IS NOT NULL)"

    def merge(self, local: str, carryover: str) -> str:
        """Build the SQL expression that merges a range-local result with the carryover from other ranges."""
        return {
            "sum": f"coalesce({local}, 0) + coalesce({carryover}, 0)",
            "max": f"greatest({local}, {carryover})",
            "nearest": f"coalesce({local}, {carryover})",
        }[self.function]


@dataclass(frozen=True)
class ExactRunningSum:
    """An exact running sum of decimal strings, computed per limb."""

    value: str


def running_sum(value: str) -> RunningAggregate:
    """Define a cumulative sum that includes the current row."""
    return RunningAggregate("sum", value, inclusive=True)


def exact_running_sum(value: str) -> ExactRunningSum:
    """Define an exact cumulative sum of decimal strings that includes the current row."""
    return ExactRunningSum(value)


def max_before(value: str) -> RunningAggregate:
    """Define a running maximum that excludes the current row."""
    return RunningAggregate("max", value, inclusive=False)


def last_before(value: str) -> RunningAggregate:
    """Define an aggregate that returns the last non-null value before the current row."""
    return RunningAggregate("nearest", value, inclusive=False)


def first_after(value: str) -> RunningAggregate:
    """Define an aggregate that returns the first non-null value after the current row."""
    return RunningAggregate("nearest", value, inclusive=False, backward=True)


def first_at_or_after(value: str) -> RunningAggregate:
    """Define a backward fill: the first non-null value at or after the current row."""
    return RunningAggregate("nearest", value, inclusive=True, backward=True)


def with_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, then add a monotonically increasing ``POSITION`` column.

    Range bounds are sampled, so the input is read twice. The result is checkpointed because all
    downstream consumers must see the same bounds.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(sorted_df.withColumn(POSITION, monotonically_increasing_id()))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: RunningAggregate | ExactRunningSum,
) -> DataFrame:
    """Add a column per running aggregate, partitioned by the non-null ``keys`` and sorted by ``order_by``.

    With no keys, all rows form one group. Ties are broken arbitrarily but consistently across aggregates.
    """
    expanded_aggs, exact_sum_exprs = {}, {}
    for name, agg in aggregates.items():
        if isinstance(agg, ExactRunningSum):
            limb_sums = {
                f"_{name}_{index}": running_sum(limb)
                for index, limb in enumerate(exact.to_limbs(agg.value))
            }
            expanded_aggs.update(limb_sums)
            exact_sum_exprs[name] = exact.from_limbs(list(limb_sums))
        else:
            expanded_aggs[name] = agg

    order_by = [*order_by, POSITION]
    indexed, metrics = checkpoint_with_metrics(
        df.withColumn(POSITION, monotonically_increasing_id()), rows="count(*)"
    )
    bounds = _sample_range_bounds(indexed, metrics["rows"], [*keys, *order_by])
    range_id = _count_bounds_below(
        bounds, F.struct(*keys, *order_by), _range_count(indexed)
    )
    # A group spans multiple ranges only if it contains a range bound.
    split_groups = (
        indexed.sparkSession.range(0, 1, 1, 1).select(inline(bounds)).select(*keys)
    )
    split_group_rows = (
        indexed.join(broadcast(split_groups), list(keys), "left_semi")
        if keys
        else indexed
    )
    carryover = _compute_range_carryover(
        split_group_rows.withColumn("_range", range_id), keys, order_by, expanded_aggs
    )

    partition_keys = [*keys, "_range"]
    local_exprs = {
        f"_near_{name}": agg.within(agg.value, partition_keys, order_by, agg.inclusive)
        for name, agg in expanded_aggs.items()
    }
    joined = derive_columns(indexed.withColumn("_range", range_id), **local_exprs).join(
        broadcast(carryover), partition_keys, "left"
    )
    merged = derive_columns(
        joined,
        **{
            name: agg.merge(f"_near_{name}", f"_far_{name}")
            for name, agg in expanded_aggs.items()
        },
    )
    return derive_columns(merged, **exact_sum_exprs).select(*df.columns, *aggregates)


def _range_count(df: DataFrame) -> int:
    return _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _sample_range_bounds(
    df: DataFrame, row_count: int, order_by: Sequence[str]
) -> Column:
    """Sample bounds for roughly equal ranges, as a sorted constant array. The bounds only affect performance."""
    fraction = min(_range_count(df) * _SAMPLES_PER_RANGE / max(row_count, 1), 1.0)
    sample = df.selectExpr(f"{struct(order_by)} AS place").sample(fraction, seed=0)
    bounds_expr = f"filter(sort_array(collect_list(place)), (place, rank) -> (rank + 1) % {_SAMPLES_PER_RANGE} = 0)"
    bounds_json = sample.selectExpr(f"to_json({bounds_expr})").first()[0]
    return sort_array(
        from_json(lit(bounds_json), ArrayType(sample.schema["place"].dataType))
    )


def _count_bounds_below(
    bounds: Column, sort_key: Column, expected_count: int
) -> Column:
    """Count the bounds less than ``sort_key`` using binary search."""
    steps = lit(
        [1 << power for power in reversed(range(expected_count.bit_length() + 1))]
    )
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(bounds, low + step - 1) < sort_key, low + step
        ).otherwise(low),
    )


def _compute_range_carryover(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each group and range, compute the aggregate values carried over from the group's other ranges."""
    partials = aggregate_by_key(
        df,
        [*keys, "_range"],
        **{name: agg.summary(order_by) for name, agg in aggregates.items()},
    )
    carryover_exprs = [
        f"{agg.within(name, keys, ['_range'], inclusive=False)} AS _far_{name}"
        for name, agg in aggregates.items()
    ]
    return partials.selectExpr(*keys, "_range", *carryover_exprs)


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers by ``order_by``, starting at ``after + 1``, with a single shuffle."""
    indexed = derive_columns(with_positions(df, order_by), _range=_RANGE_ID)
    range_offsets = _compute_range_carryover(
        indexed, [], order_by, {"rows": running_sum("1")}
    )
    row_number_expr = (
        f"{after} + coalesce(_far_rows, 0) + {_ROW_OFFSET} + 1 AS {output_col}"
    )
    return indexed.join(broadcast(range_offsets), "_range").selectExpr(
        row_number_expr, *df.columns
    )
