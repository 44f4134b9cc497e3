"""Tests for table storage: commits, idempotent reruns and catalog objects."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from chainlog import workspace
from chainlog.analytics.balances import BalanceTable
from chainlog.ingest.archive import EventArchive
from chainlog.ingest.reorgs import merge_reorganizations
from chainlog.operators import screening
from chainlog.schemas import LOG_KEY
from chainlog.sources import event_store
from chainlog.sources.event_store import ParquetEvents
from chainlog.sources.filesystem import FileSystem
from chainlog.sources.folders import AppendTable, KeyedTable
from tests.support.builders import address, log, message, payments, transfer
from tests.support.compare import (
    assert_df_rows_equal,
    get_final_plan,
    collect_records,
    collect_tuples,
)
from tests.support.datasets import create_table_df


def test_appends_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT")
    with pytest.raises(ZeroDivisionError), table.committing("first") as folder:
        spark.range(100).write.parquet(folder)
        raise ZeroDivisionError
    assert table.read().count() == 0

    for label in ("first", "first", "second"):
        table.append(spark.range(2), label)
    assert (
        table.read().count()
        == spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()
        == 4
    )
    assert table.read(without="second").count() == 2


def test_keyed_table_preserves_upserts_and_deletes_across_compactions(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), "key BIGINT, value BIGINT", ["key"], fan_in=2),
        {},
    )
    batches = [
        {1: 1, 2: 2, 3: 3},
        {2: 0, 4: 4},
        {1: 5, 3: 0},
        {2: 6},
        {9: 0, 1: 0},
        {4: 7},
        {3: 8},
    ]
    for batch_id, changes in enumerate(batches):
        previous_state = dict(expected)
        expected = {key: value for key, value in (expected | changes).items() if value}
        table.upsert(
            spark.createDataFrame(changes.items(), ["key", "value"]),
            f"b{batch_id}",
            delete_where="value = 0",
        )
        assert_df_rows_equal(table.read(), expected.items())
        assert_df_rows_equal(table.read(without=f"b{batch_id}"), previous_state.items())
    assert {Path(file).parent.name[-2:] for file in table.read().inputFiles()} == {
        "b3",
        "b5",
        "b6",
    }
    assert_df_rows_equal(
        table.changes.read_commits(table.changes.commits()[5:6]).select("key"),
        [(9,), (1,), (4,)],
    )


def test_keyed_table_applies_additive_upserts(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key BIGINT, n BIGINT",
        ["key"],
        {"n": "sum(n)"},
        "n = 0",
        fan_in=2,
    )
    steps = [
        ("add", 5, 5),
        ("add", -5, 0),
        ("add", 2, 2),
        ("add", 1, 3),
        ("set", 9, 9),
        ("add", 1, 10),
        ("drop", 4, 0),
    ]
    for batch_id, (action, amount, expected) in enumerate([*steps, ("add", 6, 6)]):
        change_df = spark.sql(f"SELECT 1L AS key, {amount}L AS n, '{action}' AS action")
        table.upsert(
            change_df,
            f"b{batch_id}",
            delete_where="action = 'drop'",
            add_where="action = 'add'",
        )
        assert_df_rows_equal(table.read(), [(1, expected)] if expected else [])


def test_drop_scratch_tables_preserves_source_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = workspace.materialize(source_df)
    scratch_file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
    workspace.drop_scratch_tables(source_df, scratch_df)
    assert source_df.count() == 3 and not scratch_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        workspace.get_shared_folder(
            SimpleNamespace(conf={"spark.checkpoint.dir": "/x"}, sparkContext=context)
        )
        == "/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_reorg_merge_preserves_ids_and_is_idempotent(spark, tmp_path):
    store = ParquetEvents(spark, str(tmp_path))
    store.replace(create_table_df(spark, "raw_events", payments([(1, 2)] * 3)))
    logs = [
        log(1, removed=True),
        log(2, blockHash="old", removed=True),
        log(2, 77, blockHash="new"),
        log(9),
    ]
    messages_df = create_table_df(
        spark, "topic_messages", [message(*pair) for pair in enumerate(logs)]
    )
    merged_df = merge_reorganizations(store, messages_df).select(
        "id", "block_number", "outcome"
    )
    assert_df_rows_equal(
        merged_df, [(2, 77, "updated"), (3, 3, "kept"), (4, 100, "inserted")]
    )

    rows_before_rerun = collect_tuples(store.read())
    files_before_rerun = set(tmp_path.rglob("*"))
    merge_reorganizations(store, messages_df)
    assert_df_rows_equal(store.read(), rows_before_rerun)
    assert set(tmp_path.rglob("*")) == files_before_rerun


def test_reorg_merge_rewrites_only_affected_partition_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    store = ParquetEvents(spark, str(tmp_path / "a 100% odd name"), "merged.events")
    store.replace(
        create_table_df(
            spark,
            "raw_events",
            [transfer(block, 1, 2) for block in (1, 7200, 7300, 15_000)],
        )
    )
    files_before = set(store.read().inputFiles())
    original_hide = FileSystem.hide
    retraction_df = create_table_df(
        spark, "topic_messages", [message(0, log(7200, removed=True))]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            FileSystem, "hide", lambda fs, path: original_hide(fs, path) or 1 / 0
        )
        merge_reorganizations(store, retraction_df)
    with pytest.raises(RuntimeError, match="under way"):
        store.read()

    merge_reorganizations(store, retraction_df)
    assert_df_rows_equal(
        spark.table("merged.events").select("id"), [(1,), (7300,), (15_000,)]
    )
    assert {
        Path(file).parent.name for file in files_before ^ set(store.read().inputFiles())
    } == {"block_day=1"}


def test_reorg_merge_does_not_shuffle_unchanged_rows(
    spark, tmp_path, configure, monkeypatch, capsys
):
    store = ParquetEvents(spark, str(tmp_path))
    original_write = event_store._write_load
    store.replace(create_table_df(spark, "raw_events", payments([(1, 2)] * 900)))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def execute_and_explain(df):
        df.collect()
        df.explain("formatted")
        return df

    monkeypatch.setattr(
        event_store,
        "_write_load",
        lambda df, *args: original_write(execute_and_explain(df), *args),
    )
    logs = [log(1, removed=True), log(2), log(901)]
    merged_df = merge_reorganizations(
        store,
        create_table_df(
            spark, "topic_messages", [message(*pair) for pair in enumerate(logs)]
        ),
    )
    assert_df_rows_equal(
        execute_and_explain(merged_df).groupBy("outcome").count(),
        [("kept", 898), ("updated", 1), ("inserted", 1)],
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^,)]+)",
        capsys.readouterr().out,
    )
    assert max(map(float, shuffle_row_counts)) < 50


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bloom_join_is_exact_when_filter_is_saturated(spark, monkeypatch, how):
    monkeypatch.setattr(screening, "MAX_BROADCAST_CELLS", 2)
    logs_df = spark.range(300).selectExpr(
        "nullif(string(id % 200), '7') AS transaction_hash", "0 AS log_index", "id"
    )
    batch_df = logs_df.where("id % 7 = 0").withColumnRenamed("id", "partner")
    assert_df_rows_equal(
        screening.bloom_join(logs_df, batch_df, 43, how),
        collect_tuples(logs_df.join(batch_df, list(LOG_KEY), how)),
    )


def test_deleted_row_id_is_not_reused(spark, tmp_path):
    store = ParquetEvents(spark, str(tmp_path))
    store.replace(create_table_df(spark, "raw_events", payments([(1, 2)] * 2)))
    merge_reorganizations(
        store,
        create_table_df(spark, "topic_messages", [message(0, log(2, removed=True))]),
    )
    store.append(create_table_df(spark, "raw_events", [transfer(50, 1, 2)]))
    assert_df_rows_equal(store.read().select("id"), [(1,), (3,)])


def test_archive_rebuild_is_idempotent_and_block_reads_prune_partitions(
    spark, tmp_path
):
    events_df = create_table_df(
        spark,
        "raw_events",
        [transfer(block, 1, 2) for block in (1, 7200, 7300, 15_000)],
    )
    archive = EventArchive(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        archive.read()
    for _ in range(2):
        archive.rebuild(events_df)
    assert_df_rows_equal(archive.read().drop("block_day"), collect_tuples(events_df))
    assert [
        row.block_number for row in collect_records(archive.read_blocks(7201, 9000))
    ] == [7300]
    assert "PartitionFilters: [isnotnull(block_day" in get_final_plan(
        archive.read_blocks(7201, 9000)
    )


def test_balance_table_applies_each_event_exactly_once(spark, tmp_path):
    events_df = create_table_df(
        spark, "raw_events", payments([(0, 1, 5), (1, 2, 5), (2, 1, 2)])
    )
    table = BalanceTable(spark, str(tmp_path))
    table.refresh(events_df.where("id <= 1"))
    table.refresh(events_df.where("id <= 2"))
    assert_df_rows_equal(table.read().drop("token"), [(address(2), "5", 2)])

    for _ in range(2):
        BalanceTable(spark, str(tmp_path)).refresh(events_df)
    assert_df_rows_equal(
        table.read().drop("token"), [(address(1), "2", 3), (address(2), "3", 3)]
    )
    assert (table.merged_through(), len(list(tmp_path.iterdir()))) == (3, 3)
