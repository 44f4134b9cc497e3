"""Tests for the general-purpose operators on skewed data, where one key holds most rows."""

from itertools import accumulate, combinations
from random import Random

import pytest

from chainlog.operators import groups, ordered
from chainlog.operators.filters import LogFilter, filter_by_contracts
from chainlog.operators.gaps import gaps
from chainlog.operators.overlap import find_overlapping_sets
from chainlog.operators.similarity import find_most_similar_sets
from tests.brute_force.basics import group_by
from tests.support.compare import assert_df_rows_equal, get_final_plan, collect_records

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_aggregates_carry_across_partitions_of_hot_key(spark):
    rng = Random(3)
    keys = enumerate(rng.choices("abcde", [1, 1, 20, 1, 1], k=600))
    rows = [
        (key, step, rng.randrange(-9, 9), rng.choice([None] * 60 + [step]))
        for step, key in keys
    ]
    df = groups.derive_columns(
        spark.createDataFrame(rows, "key STRING, step INT, n INT, rare INT"),
        text="string(n)",
    )
    result_df = ordered.with_running_aggregates(
        df,
        ["key"],
        ["step"],
        total=ordered.running_sum("n"),
        exact_total=ordered.exact_running_sum("text"),
        peak=ordered.max_before("rare"),
        previous=ordered.last_before("rare"),
        following=ordered.first_after("rare"),
        upcoming=ordered.first_at_or_after("rare"),
    )
    expected = []
    for group in group_by(rows, lambda row: row[0]).values():
        non_null_values = [row[3] for row in group if row[3] is not None]
        for (_, step, _, _), total in zip(
            group, accumulate(row[2] for row in group), strict=True
        ):
            before = max(
                (value for value in non_null_values if value < step), default=None
            )
            after, at_or_after = (
                min((value for value in non_null_values if value >= s), default=None)
                for s in (step + 1, step)
            )
            expected.append(
                (step, total, str(total), before, before, after, at_or_after)
            )
    assert_df_rows_equal(result_df.drop("key", "n", "rare", "text"), expected)


def test_hot_key_is_split_across_range_partitions(spark):
    positions_df = ordered.with_positions(
        spark.range(4000).selectExpr("0 AS key", "id"), ["key", "id"]
    )
    partition_sizes = (
        positions_df.selectExpr(f"shiftright({ordered.POSITION}, 33) AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 1000


def test_running_aggregates_shuffle_once_and_split_hot_key(spark):
    result_df = ordered.with_running_aggregates(
        spark.range(4000).selectExpr("0 AS key", "id"),
        ["key"],
        ["id"],
        n=ordered.running_sum("1"),
    )
    tasks_df = result_df.selectExpr("n", "spark_partition_id() AS task")
    assert (
        get_final_plan(tasks_df).split("BroadcastQueryStage")[0].count("Exchange") == 1
    )
    assert (
        max(
            map(len, group_by(collect_records(tasks_df), lambda row: row.task).values())
        )
        < 1600
    )


def test_rows_are_numbered_consecutively(spark):
    numbered_df = ordered.number_rows(
        spark.range(500).selectExpr("-id AS x").repartition(5), ["x"], "n", after=2**40
    )
    assert_df_rows_equal(numbered_df, [(2**40 + 500 - i, -i) for i in range(500)])


@pytest.mark.parametrize("min_size", [1, 3])
def test_finds_gaps_within_and_between_buckets(spark, min_size):
    numbers = [
        -70_000,
        -2,
        -1,
        0,
        1,
        3,
        7,
        8,
        9,
        65_535,
        65_536,
        65_540,
        131_070,
        131_073,
        2**62,
    ]
    gaps_df = gaps(
        spark.createDataFrame([(n,) for n in numbers], "n BIGINT"), [], "n", min_size
    )
    expected = [
        (a + 1, b - 1)
        for a, b in zip(numbers, numbers[1:], strict=False)
        if b - a > min_size
    ]
    assert_df_rows_equal(gaps_df.select("first_missing", "last_missing"), expected)


def test_lookup_against_own_aggregate_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    min_values_df = groups.aggregate_by_key(skewed_df, ["key"], least="min(value)")

    def get_aggregate_plan(joined_df):
        return get_final_plan(
            groups.aggregate_by_key(joined_df, ["key"], above="count_if(value > least)")
        )

    assert "skew=true" in get_aggregate_plan(
        groups.lookup(skewed_df, min_values_df, ["key"], "left")
    )
    assert "skew=true" not in get_aggregate_plan(
        skewed_df.join(min_values_df, "key", "left")
    )


def test_top_per_key_limits_rows_before_shuffle(spark):
    top_df = groups.top_per_key(
        spark.range(1000).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id DESC"],
        2,
        "rank",
    )
    assert_df_rows_equal(top_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


def test_history_is_prefiltered_only_when_batch_fits_broadcast_limit(spark):
    history_df = spark.range(1000)
    batch_df = spark.range(3)
    assert groups.prefilter_by_batch_keys(history_df, batch_df, ["id"], 3).count() == 3
    assert (
        groups.prefilter_by_batch_keys(
            history_df, batch_df, ["id"], groups.MAX_BROADCAST_HASHES + 1
        )
        is history_df
    )


@pytest.mark.parametrize(("min_shared", "tile_sets"), [(1, 1000), (3, 4)])
def test_overlap_join_is_exact(spark, min_shared, tile_sets):
    rng = Random(5)
    sets = {
        set_id: {member for member in range(25) if rng.random() < 2 / (member + 2)}
        for set_id in range(40)
    }
    members_df = spark.createDataFrame(
        [(set_id, m) for set_id, members in sets.items() for m in members],
        ["set_id", "member"],
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert_df_rows_equal(
        find_overlapping_sets(members_df, min_shared, tile_sets),
        [pair for pair in pairs if pair[2] >= min_shared],
    )


def test_finds_identical_sets_among_many_similar_sets(spark):
    common_members = list(range(6))
    paired_set_rows = [
        (set_id, member)
        for set_id in range(200)
        for member in common_members + [100 + set_id // 2, 1000 + set_id // 2]
    ]
    identical_set_rows = [
        (set_id, member) for set_id in range(200, 600) for member in common_members
    ]
    matches = collect_records(
        find_most_similar_sets(
            spark.createDataFrame(
                paired_set_rows + identical_set_rows, ["set_id", "member"]
            ),
            5,
            0.5,
        )
    )
    assert sum(row.similarity == 1 for row in matches if row.set_id < 200) >= 195
    assert sum(row.similarity == 1 for row in matches if row.set_id >= 200) == 400


@pytest.mark.parametrize(
    ("log_filter", "kept"),
    [
        (LogFilter(), [0, 1, 2, 3]),
        (LogFilter([], []), [0, 1, 2, 3]),
        (LogFilter("0xAA"), [0, 2]),
        (LogFilter([None]), []),
        (LogFilter(topics=["A"]), [0, 1]),
        (LogFilter(topics=[["a", "b"], "c"]), [0]),
        (LogFilter(topics=[None, [], ["x", None]]), [1]),
        (LogFilter(["0xbb"], [None, None, "D"]), [1]),
    ],
)
def test_log_filters(spark, log_filter, kept):
    logs = [
        (0, "0xAa", ["a", "C"]),
        (1, "0xbb", ["a", None, "d"]),
        (2, "0xaa", None),
        (3, None, []),
    ]
    logs_df = spark.createDataFrame(
        logs, "id INT, contract_address STRING, topic_array ARRAY<STRING>"
    )
    assert [row.id for row in logs_df.where(log_filter.condition()).collect()] == kept


def test_empty_contract_table_keeps_all_events(spark):
    events_df = spark.createDataFrame([("0xaa",), ("0xbb",)], ["contract_address"])
    assert filter_by_contracts(events_df, events_df.limit(0)).count() == 2
