"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from chainlog.ingest import feed_checks
from chainlog.ingest.key_screen import KeyBloomFilter
from chainlog.models import features
from chainlog.operators import feeds, wire
from chainlog.plans import discover_jobs
from chainlog.sources.tables import stream_table
from chainlog.streaming.traffic import WindowCounts
from tests.support.builders import frame, log, message, make_notification, transfer
from tests.support.compare import get_final_plan
from tests.support.datasets import create_table_df

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, awkward, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )
    return lambda name: get_final_plan(JOBS[name](spark, awkward.folder))


@pytest.mark.parametrize(
    "name",
    [
        "watchlist_transfers",
        "staging_transfers_view",
        "sql_decode_functions",
        "unpack_webhook_batches",
        "multi_token_movements",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|EvalPython|InPandas", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["filter_logs_by_topics", "reconcile_topic_with_store", "approx_feed_latency"],
)
def test_messages_are_parsed_once_despite_filters(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    ["route_logs_to_filters", "transfers_at_pool_price", "token_audience_overlap"],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(plan_of, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_balances_use_one_pruned_scan_and_one_shuffle_with_partial_aggregation(plan_of):
    plan = plan_of("token_balances")
    expected_schema = (
        "contract_address:string,block_number:bigint,topics:string,raw_data:string"
    )
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [expected_schema]
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan


def test_stateful_stream_micro_batches_run_with_aqe(
    spark, awkward, tmp_path, monkeypatch
):
    job = WindowCounts(spark, str(tmp_path))
    observed_settings = []
    aqe_config_key = "spark.sql.adaptive.enabled"
    monkeypatch.setattr(
        job,
        "apply",
        lambda batch: observed_settings.append(
            batch.rows.sparkSession.conf.get(aqe_config_key)
        ),
    )
    job.catch_up(stream_table(spark, awkward.folder, "topic_messages"))
    assert observed_settings == ["true"]


@pytest.fixture
def largest_task_share(configure):
    """Disable auto-broadcast and AQE, and return a function that computes the largest partition's share of rows."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    configure(settings | {"spark.sql.shuffle.partitions": "24"})

    def get_max_partition_share(df):
        partition_sizes = [
            row["count"]
            for row in df.selectExpr("spark_partition_id() AS t")
            .groupBy("t")
            .count()
            .collect()
        ]
        return max(partition_sizes) / sum(partition_sizes)

    return get_max_partition_share


@pytest.mark.parametrize(
    "check", [feed_checks.connection_outcomes, feed_checks.refetch_ranges]
)
def test_skewed_connection_is_split_across_partitions(
    spark, largest_task_share, monkeypatch, check
):
    rows = [
        frame(i if i % 3 else 0, i, make_notification("s", log(i))) for i in range(1500)
    ]
    original_join = feeds.with_responses
    joined_dfs = []
    monkeypatch.setattr(
        feeds,
        "with_responses",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    check(create_table_df(spark, "subscription_frames", rows))
    assert largest_task_share(*joined_dfs) < 1 / 8


def test_wallet_active_days_are_spread_across_partitions(
    spark, largest_task_share, monkeypatch
):
    events = [transfer(i, i, i + 1) for i in range(1, 1500)]
    original_lookup, joined_dfs = features.lookup, []
    monkeypatch.setattr(
        features,
        "lookup",
        lambda *args: joined_dfs.append(original_lookup(*args)) or joined_dfs[-1],
    )
    assert (
        features.wallet_features(create_table_df(spark, "raw_events", events))
        .where("active_days = 1")
        .count()
        == 1500
    )
    assert largest_task_share(joined_dfs[-1]) < 1 / 8


def test_bloom_filter_splits_hot_key_across_partitions(
    spark, largest_task_share, tmp_path
):
    bloom_filter = KeyBloomFilter(spark, str(tmp_path))
    bloom_filter.rebuild(
        create_table_df(spark, "raw_events", [transfer(i, 1, 2) for i in range(1500)])
    )
    messages = [message(i, log(i if i % 3 else 0)) for i in range(1500)]
    logs_df = wire.parse_valid_messages(
        create_table_df(spark, "topic_messages", messages)
    )
    assert (
        largest_task_share(bloom_filter.screen(logs_df).where("maybe_stored")) < 1 / 8
    )
