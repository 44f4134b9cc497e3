"""Parquet tables with atomic, idempotent writes that can be retried after a crash without duplicates or data loss.

Each write is staged in a hidden folder, then committed by renaming it to ``<number>-<label>``. Readers never
see partial writes, replayed batches are detected by label and skipped, and stored files are never modified
or deleted. Like streaming checkpoints, this requires a file system with atomic rename. Only one writer
per table is supported at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chainlog.operators.groups import (
    derive_columns,
    first_per_key,
    prefilter_by_batch_keys,
    aggregate_by_key,
)
from chainlog.sources.filesystem import FileSystem

_COMMIT_NAME_PATTERN = re.compile(r"(\d{10})-(.+)")


class Commit(NamedTuple):
    """Metadata for a committed write."""

    number: int
    label: str
    path: str


def unique_label() -> str:
    """Generate a unique commit label for a write that is not a replay."""
    return uuid.uuid4().hex


class CommitFolder:
    """A folder of numbered, labeled commits. If each commit is a full snapshot, read from ``current_path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)
        self._files.create(self.path)

    def names(self) -> list[str]:
        """List all entry names in the folder."""
        return self._files.names(self.path)

    def commits_among(self, names: Sequence[str]) -> list[Commit]:
        """Parse the commits from a folder listing, ignoring other entries."""
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, names))
        return [
            Commit(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def commits(self, without: str | None = None) -> list[Commit]:
        """List commits, oldest first. A batch excludes its own label via ``without`` so replays see the same state."""
        return [
            commit
            for commit in self.commits_among(self.names())
            if commit.label != without
        ]

    def latest(self) -> Commit | None:
        """Return the latest commit, or ``None`` if there are no commits."""
        return max(self.commits(), default=None)

    def current_path(self) -> str:
        """Return the path of the latest commit."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return latest.path

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self.commits())

    def next_number(self) -> int:
        """Return the sequence number of the next commit."""
        latest = self.latest()
        return latest.number + 1 if latest else 0

    def pending_path(self) -> str:
        """Return a new staging path that is hidden from readers."""
        return f"{self.path}/_pending-{unique_label()}"

    def commit(self, staging_path: str, label: str) -> None:
        """Atomically publish a staging path as the latest commit."""
        self._files.create(staging_path)
        self._files.rename(
            staging_path, f"{self.path}/{self.next_number():010d}-{label}"
        )

    @contextmanager
    def committing(self, label: str) -> Iterator[str]:
        """Yield a staging path and commit it if the block exits without an exception."""
        staging_path = self.pending_path()
        yield staging_path
        self.commit(staging_path, label)


class AppendTable(CommitFolder):
    """An append-only table. Any Parquet reader can read its folder recursively."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows idempotently, skipping the write if this label is already committed."""
        if not self.has(label):
            with self.committing(label) as staging_path:
                df.write.parquet(staging_path)

    def read(self, without: str | None = None) -> DataFrame:
        """Read the rows committed so far."""
        return self.read_commits(self.commits(without))

    def read_latest(self, without: str | None = None) -> DataFrame:
        """Read only the latest commit, for tables where each commit is a full snapshot."""
        return self.read_commits(self.commits(without)[-1:])

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits."""
        return self.read_paths([commit.path for commit in commits])

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given folders or files using the table's schema."""
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read_stream(self) -> DataFrame:
        """Read existing and newly appended rows as a stream."""
        return (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a changelog of batches.

    Each batch writes only the keys it changes. Compaction is tiered: every ``fan_in``-th commit merges the commits
    since the previous compaction, every ``fan_in``-th compaction does the same one level up, and so on. This keeps
    read and write amplification logarithmic. ``combine`` maps each non-key column to a SQL aggregate, so that
    deltas can be applied without reading the existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, str] | None = None,
        empty_where: str = "false",
        fan_in: int = 16,
    ):
        self.changes = AppendTable(
            spark, path, f"{schema}, _deleted BOOLEAN, _version BIGINT, _added BOOLEAN"
        )
        self.keys = tuple(keys)
        self._combine = combine
        self._empty_where = empty_where
        self._fan_in = fan_in

    def upsert(
        self,
        df: DataFrame,
        label: str,
        delete_where: str = "false",
        add_where: str = "false",
    ) -> None:
        """Upsert one row per key.

        Rows matching ``delete_where`` delete their key instead, and rows matching ``add_where`` are aggregated
        with the existing row. A merged row that matches the table's ``empty_where`` is treated as deleted.
        """
        version = self.changes.next_number()
        changes = derive_columns(
            df, _deleted=delete_where, _version=f"{version}L", _added=add_where
        )
        if (start_version := self._first_within(version)) < version:
            existing = self.changes.read_commits(
                [
                    commit
                    for commit in self._cover(label)
                    if commit.number >= start_version
                ]
            )
            merged = self._merged(
                existing.unionByName(changes.select(*existing.columns))
            )
            changes = merged if start_version else self._present(merged)
        self.changes.append(changes, label)

    def read(
        self,
        without: str | None = None,
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current row for each key.

        ``keep`` may filter the stored versions before they are merged, provided that it never keeps
        an old version of a key while dropping a newer one.
        """
        versions = self.changes.read_commits(self._cover(without))
        return self._present(self._merged(keep(versions) if keep else versions)).drop(
            "_deleted", "_version", "_added"
        )

    def read_touched(self, batch: DataFrame, max_batch_rows: int) -> DataFrame:
        """Read the current rows for the keys in ``batch``, which has unique keys and at most ``max_batch_rows`` rows."""
        candidates = self.read(
            keep=lambda versions: prefilter_by_batch_keys(
                versions, batch, self.keys, max_batch_rows
            )
        )
        return candidates.join(batch.select(*self.keys), list(self.keys), "left_semi")

    def _first_within(self, version: int) -> int:
        """Return the number of the earliest commit whose changes are included in commit ``version``."""
        span = 1
        while (version + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return version + 1 - span

    def _cover(self, without: str | None) -> list[Commit]:
        """Return the commits that have not been compacted into a later commit."""
        active_commits = []
        for commit in reversed(self.changes.commits(without)):
            if not active_commits or commit.number < self._first_within(
                active_commits[-1].number
            ):
                active_commits.append(commit)
        return active_commits

    def _merged(self, versions: DataFrame) -> DataFrame:
        """Merge all versions of each key into a single equivalent version."""
        if not self._combine:
            return first_per_key(versions, self.keys, ["_version DESC"])
        base_version_expr = (
            f"max(if(_added, -1, _version)) OVER (PARTITION BY {', '.join(self.keys)})"
        )
        active_versions = derive_columns(versions, _replaced=base_version_expr).where(
            "_version >= _replaced"
        )
        values = derive_columns(
            active_versions,
            **{name: f"if(_deleted, NULL, {name})" for name in self._combine},
        )
        metadata_aggs = {
            "_deleted": "bool_and(_deleted)",
            "_version": "max(_version)",
            "_added": "bool_and(_added IS TRUE)",
        }
        return aggregate_by_key(values, self.keys, **self._combine, **metadata_aggs)

    def _present(self, merged: DataFrame) -> DataFrame:
        return merged.where(f"NOT _deleted AND NOT ({self._empty_where})")
