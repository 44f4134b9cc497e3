"""Replay archived records through a streaming job in their original order, to rebuild or test its tables."""

import math
from collections.abc import Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from chainlog.operators.groups import derive_columns
from chainlog.sources.folders import AppendTable
from chainlog.streaming.jobs import StreamJob

MIN_SLICES = 3
SLICE_ROWS = 500_000_000
MIN_FILE_ROWS = 2_000


def slice_count(*archives: DataFrame) -> int:
    """Return the number of micro-batches to split the archives into so that batch size stays bounded."""
    return max(
        MIN_SLICES, math.ceil(sum(archive.count() for archive in archives) / SLICE_ROWS)
    )


def replay_slices(
    archive: DataFrame, order_column: str, folder: str, num_slices: int | None = None
) -> Iterator[DataFrame]:
    """Commit an archive to a landing folder in roughly equal slices, yielding the folder's stream after each.

    Slices are ranges of a timestamp or integer column and may be empty. All are staged in a single pass, then
    committed one at a time. Each slice has about one file per core, even if the archive is a single file.
    """
    num_slices = num_slices or slice_count(archive)
    order_expr = (
        f"unix_micros({order_column})"
        if (order_column, "timestamp") in archive.dtypes
        else order_column
    )
    fractions = ", ".join(f"{step / num_slices}D" for step in range(1, num_slices + 1))
    row_count, upper_bounds = archive.selectExpr(
        "count(*)", f"percentile_approx({order_expr}, array({fractions}))"
    ).first()
    split_points = ", ".join(f"{bound}L" for bound in (upper_bounds or [])[:-1])
    sliced_archive = derive_columns(
        archive,
        period=f"array_size(filter(array({split_points}), cut -> cut < {order_expr}))",
    )
    rows_per_file = max(
        math.ceil(
            row_count
            / num_slices
            / archive.sparkSession.sparkContext.defaultParallelism
        ),
        MIN_FILE_ROWS,
    )

    landing_table = AppendTable(archive.sparkSession, folder, archive.schema.toDDL())
    staging_path = landing_table.pending_path()
    sliced_archive.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "period"
    ).parquet(staging_path)
    for slice_index in range(num_slices):
        landing_table.commit(
            f"{staging_path}/period={slice_index}", f"period-{slice_index}"
        )
        yield landing_table.read_stream()


def run_over_slices(job: StreamJob, slices: Iterator[DataFrame]) -> None:
    """Run a job over ``replay_slices`` with one batch per slice, using a single query so its state stays loaded."""
    query = job.start(next(slices), interval="0 seconds")
    try:
        query.processAllAvailable()
        for _ in slices:
            query.processAllAvailable()
    finally:
        query.stop()


def replay_messages(job: StreamJob, messages: DataFrame, folder: str) -> None:
    """Run a job over archived messages in arrival order, restarting it from its checkpoint for each slice."""
    for stream in replay_slices(messages, "msg_time", folder):
        job.catch_up(stream)


class _CrashingJob(StreamJob):
    """Wraps a job to inject a failure after a batch is written but before its checkpoint is committed."""

    def __init__(self, job: StreamJob):
        super().__init__(job.checkpoint)
        self.job = job
        self.output_mode = job.output_mode
        self.stopped_as_planned = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.job.prepare(stream)

    def handle(self, batch_df: DataFrame, label: str) -> None:
        self.job.handle(batch_df, label)
        self.stopped_as_planned = True
        raise RuntimeError(
            f"recovery drill: stopping before batch {label} is committed"
        )


def simulate_crash(job: StreamJob, stream: DataFrame) -> None:
    """Test recovery by writing the next batch but leaving it uncommitted, so that a restart replays it."""
    crashing_job = _CrashingJob(job)
    try:
        crashing_job.catch_up(stream)
    except StreamingQueryException:
        if not crashing_job.stopped_as_planned:
            raise
