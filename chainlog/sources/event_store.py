"""Parquet-backed storage for the events table."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession

from chainlog.functions import clock
from chainlog.operators.constraints import as_new_events
from chainlog.operators.groups import derive_columns, named_columns
from chainlog.operators.screening import split_by_bloom_filter
from chainlog.schemas import CHAIN_ORDER, EVENT_COLUMNS, EVENT_SCHEMA, LOG_KEY
from chainlog.sources import catalog
from chainlog.sources.filesystem import FileSystem
from chainlog.sources.folders import AppendTable, CommitFolder, unique_label
from chainlog.sources.key_index import KeyIndex, Load
from chainlog.workspace import configured

_CORRECTION_PREFIX = "_correction-"

# Maximum concurrent file writers per task. A task falls back to sorting by day only if it writes more days than this.
_MAX_OPEN_DAYS = 16


class ParquetEvents:
    """A Parquet events table, created if it does not exist and registered in the catalog if given a name.

    Loads append to the current generation of the table, and corrections rewrite individual files in it. A full
    overwrite creates a new generation and retains the earlier ones for in-flight readers.
    """

    unstorable = "false"

    def __init__(self, spark: SparkSession, path: str, table_name: str | None = None):
        self.spark = spark
        self.table_name = table_name
        self._generations = CommitFolder(spark, path)
        if self._generations.latest() is None:
            self._generations.commit(self._generations.pending_path(), "created")
        self.register()

    def register(self) -> None:
        """Register the table in the catalog, unless it is unnamed or already registered."""
        if self.table_name:
            location = self._generations.current_path()
            catalog.register_events(
                self.spark, self.table_name, location, versions=self._generations.path
            )

    def read(self) -> DataFrame:
        """Read all stored events, including those inserted through the catalog."""
        generation = self._current()
        if generation.corrections:
            raise RuntimeError(
                "a correction of the events table is under way; if it crashed, the next write ends it"
            )
        return generation.read_all()

    def highest_id(self) -> int:
        """Return the highest ID ever stored, or 0 if there is none. IDs of deleted rows are not reused."""
        return max(self._for_writing().high_ids(), default=0)

    def stored_keys(self, keys: DataFrame, count: int) -> DataFrame:
        """Look up which ``keys`` (at most ``count`` rows) are stored. The result may include other stored keys."""
        generation = self._for_writing()
        index = KeyIndex(self.spark, f"{generation.path}/_keys", generation.read_paths)
        candidates = index.keys_near(generation.loads, keys, count)
        return (
            candidates.union(
                generation.read_paths(generation.inserted).select(*LOG_KEY)
            )
            if generation.inserted
            else candidates
        )

    def append(self, logs: DataFrame) -> None:
        """Append logs whose keys are not yet stored, assigning IDs after the current maximum."""
        generation = self._for_writing()
        high_ids = generation.high_ids()
        folder = generation.pending_path()
        generation.commit(
            folder,
            _write_load(
                as_new_events(logs, max(high_ids, default=0)), folder, high_ids
            ),
        )
        self._refresh()

    def replace(self, events: DataFrame) -> None:
        """Overwrite the table with complete event rows, including IDs. Output is partitioned by block day."""
        with self._generations.committing(unique_label()) as folder:
            generation = CommitFolder(self.spark, folder)
            load_path = generation.pending_path()
            rows = _repartition_by_day(events)
            generation.commit(
                load_path,
                _write_load(
                    rows, load_path, self._for_writing().high_ids(), ["block_day"]
                ),
            )
        self.register()

    def compact(self) -> None:
        """Compact the small loads produced by streaming into a single load to speed up scans."""
        self.replace(self._for_writing().read_all())

    def read_for_correction(self) -> DataFrame:
        """Read the stored events with a ``file`` column containing each row's source file."""
        return derive_columns(self._for_writing().read_all(), file="input_file_name()")

    def correct(self, outdated: DataFrame, events: DataFrame) -> None:
        """Delete ``outdated`` rows, taken from ``read_for_correction``, and insert complete event rows.

        Only files containing outdated rows are rewritten (copy-on-write). Their remaining rows are staged with
        the new events and a manifest of replaced files, then a single rename commits the correction. Hiding the
        replaced files and publishing the new load can safely be retried after a crash.
        """
        generation = self._for_writing()
        affected_files = outdated.groupBy("file").count()
        folder = generation.pending_path()
        delete_counts = dict(affected_files.collect())
        paths = [unquote(file) for file in delete_counts]
        # Most rows in a file are unaffected and are copied in their existing order.
        candidates, unaffected = split_by_bloom_filter(
            generation.read_paths(paths), outdated, sum(delete_counts.values())
        )
        retained = candidates.join(
            outdated.select(*LOG_KEY), list(LOG_KEY), "left_anti"
        )
        output = _with_block_day(unaffected).union(
            _repartition_by_day(retained.unionByName(events.select(*EVENT_COLUMNS)))
        )
        with configured(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_DAYS
        ):
            label = _write_load(output, folder, generation.high_ids(), ["block_day"])
        affected_files.select("file").write.parquet(f"{folder}/_replaces/files")
        load_paths = {
            f"{generation.path}/{path.rpartition(generation.name)[2].split('/')[1]}"
            for path in paths
        }
        earliest_changed = [
            str(load.number) for load in generation.loads if load.path in load_paths
        ][:1]
        FileSystem(self.spark, folder).rename(
            folder,
            f"{generation.path}/{_CORRECTION_PREFIX}{'_'.join([label, *earliest_changed])}",
        )
        self._for_writing()

    def _current(self) -> "_Generation":
        return _Generation(self.spark, self._generations.current_path())

    def _for_writing(self) -> "_Generation":
        """Finish applying any committed corrections and return the current generation."""
        generation = self._current()
        if not generation.corrections:
            return generation
        fs = FileSystem(self.spark, generation.path)
        for name in generation.corrections:
            for row in self.spark.read.parquet(
                f"{generation.path}/{name}/_replaces/files"
            ).toLocalIterator():
                fs.hide(unquote(row.file))
            generation.commit(
                f"{generation.path}/{name}", name.removeprefix(_CORRECTION_PREFIX)
            )
        self._refresh()
        return self._current()

    def _refresh(self) -> None:
        if self.table_name:
            self.spark.catalog.refreshTable(self.table_name)


class _Generation(AppendTable):
    """A snapshot of a generation's listing: ``loads``, files ``inserted`` via SQL, and unapplied ``corrections``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, EVENT_SCHEMA)
        names = self.names()
        self.name = self.path.rpartition("/")[2]
        self.loads = [Load.of(commit) for commit in self.commits_among(names)]
        self.inserted = [
            f"{self.path}/{name}"
            for name in names
            if name.endswith(".parquet") and name[0] not in "_."
        ]
        self.corrections = [
            name for name in names if name.startswith(_CORRECTION_PREFIX)
        ]

    def read_all(self) -> DataFrame:
        return self.read_paths([load.path for load in self.loads] + self.inserted)

    def high_ids(self) -> list[int]:
        """Return the ID high-water marks of the loads and of the direct inserts, where present."""
        ids = [load.highest_id for load in self.loads[-1:]]
        if self.inserted:
            ids.append(
                self.read_paths(self.inserted)
                .selectExpr("coalesce(max(id), 0)")
                .first()[0]
            )
        return ids


def _with_block_day(events: DataFrame) -> DataFrame:
    return derive_columns(events.select(*EVENT_COLUMNS), block_day=clock.block_day())


def _repartition_by_day(events: DataFrame) -> DataFrame:
    """Add ``block_day``, rebalance by it, and sort each partition by day and chain order."""
    return (
        _with_block_day(events)
        .hint("rebalance", "block_day")
        .sortWithinPartitions("block_day", *CHAIN_ORDER)
    )


def _write_load(
    events: DataFrame,
    folder: str,
    high_ids: Sequence[int],
    partition_by: Sequence[str] = (),
) -> str:
    """Write events to Parquet and return the load's commit label, ``<row count>_<highest ID>``."""
    observation = Observation()
    max_id_expr = f"array_max(array({', '.join(['max(id)', *map(str, high_ids)])}))"
    observed = events.observe(
        observation,
        *named_columns({"rows": "count(*)", "id": f"coalesce({max_id_expr}, 0)"}),
    )
    # Unlike the default codec, Zstandard compresses hex digits to about half a byte each.
    observed.write.partitionBy(*partition_by).parquet(folder, compression="zstd")
    return "{rows}_{id}".format(**observation.get)
