"""A key index for the events table that lets small batches look up their keys without a full scan.

Loads are stored in chain order, which allows no pruning by transaction hash. Their keys are therefore copied into
sorted *runs*, each of which covers consecutive loads, is hash-bucketed by key, and has Parquet Bloom filters.
A new run merges the latest runs of similar size (size-tiered compaction), so the number of runs grows
logarithmically with table size.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chainlog.functions.expressions import text_literal
from chainlog.operators.groups import derive_columns, prefilter_by_batch_keys
from chainlog.schemas import LOG_KEY
from chainlog.sources.filesystem import FileSystem
from chainlog.sources.folders import AppendTable, Commit

MAX_LISTED_HASHES = 2000
MAX_UNINDEXED_LOADS = 16
BUCKET_KEYS = 250_000

_KEY_SCHEMA = "transaction_hash STRING, log_index INT"
_KEY_HASH = f"xxhash64({', '.join(LOG_KEY)})"
_SIZE_RATIO = 2


class Load(NamedTuple):
    """A single write to the events table. Its commit label encodes the row count, the highest ID assigned so far,
    and the earliest load it deleted rows from, which defaults to the load itself for an append.
    """

    number: int
    path: str
    rows: int
    highest_id: int
    earliest_changed: int

    @classmethod
    def of(cls, commit: Commit) -> "Load":
        row_count, highest_id, *changed_loads = map(int, commit.label.split("_"))
        return cls(
            commit.number,
            commit.path,
            row_count,
            highest_id,
            min([commit.number, *changed_loads]),
        )


class _Run(NamedTuple):
    path: str
    first: int
    last: int
    rows: int
    buckets: int


class KeyIndex:
    """An index stored as a folder of runs. It is derived data: unindexed keys are read directly from the loads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        read_events: Callable[[Sequence[str]], DataFrame],
    ):
        self._runs = AppendTable(spark, path, _KEY_SCHEMA)
        self._read_events = read_events

    def keys_near(
        self, loads: Sequence[Load], keys: DataFrame, count: int
    ) -> DataFrame:
        """Look up which ``keys`` (at most ``count`` rows) exist in the loads. The result may include other stored keys.

        For a small batch, update the index first if needed, then read only the buckets that its keys hash to.
        """
        runs = self._valid_runs(loads)
        unindexed_loads = _get_unindexed_loads(runs, loads)
        if count > MAX_LISTED_HASHES:
            return prefilter_by_batch_keys(
                self._read([run.path for run in runs], unindexed_loads),
                keys,
                LOG_KEY,
                count,
            )
        if (
            len(unindexed_loads) >= MAX_UNINDEXED_LOADS
            or sum(load.rows for load in unindexed_loads) > BUCKET_KEYS
        ):
            self._add_run(runs, unindexed_loads)
            runs, unindexed_loads = self._valid_runs(loads), []
        lookup_keys = keys.selectExpr(
            "transaction_hash", f"{_KEY_HASH} AS digest"
        ).collect()
        bucket_paths = {
            f"{run.path}/bucket={key.digest % run.buckets}"
            for run in runs
            for key in lookup_keys
        }
        hashes = ", ".join({text_literal(key.transaction_hash) for key in lookup_keys})
        return self._read(sorted(bucket_paths), unindexed_loads).where(
            f"transaction_hash IN ({hashes})" if hashes else "false"
        )

    def _valid_runs(self, loads: Sequence[Load]) -> list[_Run]:
        """Return the runs that are neither superseded by compaction nor invalidated by a correction, oldest first."""
        runs = []
        for commit in self._runs.commits():
            run = _Run(commit.path, *map(int, commit.label.split("_")))
            runs = [
                *(prior_run for prior_run in runs if prior_run.last < run.first),
                run,
            ]
        earliest_changed = min(
            (load.earliest_changed for load in _get_unindexed_loads(runs, loads)),
            default=None,
        )
        return [
            run
            for run in runs
            if earliest_changed is None or run.last < earliest_changed
        ]

    def _add_run(self, runs: list[_Run], new_loads: Sequence[Load]) -> None:
        first_load = new_loads[0].number
        row_count = sum(load.rows for load in new_loads)
        paths_to_merge = []
        for run in reversed(runs):
            if run.rows > _SIZE_RATIO * row_count:
                break
            first_load = run.first
            row_count = row_count + run.rows
            paths_to_merge = [*paths_to_merge, run.path]
        num_buckets = row_count // BUCKET_KEYS + 1
        keys = derive_columns(
            self._read(paths_to_merge, new_loads),
            bucket=f"pmod({_KEY_HASH}, {num_buckets})",
        )
        # Each Bloom filter is probed with every hash in a batch, so its false positive rate must be very low.
        bloom_filter_options = {
            "parquet.bloom.filter.expected.ndv#transaction_hash": row_count
            // num_buckets
            + 1,
            "parquet.bloom.filter.fpp#transaction_hash": 0.01 / MAX_LISTED_HASHES,
        }
        with self._runs.committing(
            f"{first_load}_{new_loads[-1].number}_{row_count}_{num_buckets}"
        ) as staging_path:
            writer = (
                keys.repartition("bucket")
                .sortWithinPartitions("bucket", *LOG_KEY)
                .write
            )
            writer.options(**bloom_filter_options).partitionBy("bucket").parquet(
                staging_path
            )
            fs = FileSystem(keys.sparkSession, staging_path)
            for name in {
                f"bucket={bucket}" for bucket in range(num_buckets)
            }.difference(fs.names(staging_path)):
                fs.create(f"{staging_path}/{name}")

    def _read(self, index_paths: Sequence[str], loads: Sequence[Load]) -> DataFrame:
        unindexed_keys = self._read_events([load.path for load in loads]).select(
            *LOG_KEY
        )
        return (
            self._runs.read_paths(index_paths).union(unindexed_keys)
            if index_paths
            else unindexed_keys
        )


def _get_unindexed_loads(runs: Sequence[_Run], loads: Sequence[Load]) -> list[Load]:
    return [load for load in loads if not runs or load.number > runs[-1].last]
