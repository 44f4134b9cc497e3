"""Working storage that outlives any executor, in the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession

from chainlog.operators.groups import named_columns
from chainlog.sources.filesystem import FileSystem

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode may fall back to a temporary folder."""
    context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="chainlog-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}_{uuid.uuid4().hex}"


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block, unless it is already cached. Lost partitions are recomputed."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def configured(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a Spark SQL session setting for the duration of a ``with`` block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that all downstream reads see the same rows."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and return it with SQL aggregate metrics observed in the same pass."""
    observation = Observation()
    return (
        checkpoint(frame.observe(observation, *named_columns(aggregates))),
        observation.get,
    )


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back. The table is deleted when the application exits.

    Iterative jobs use this instead of ``checkpoint``. A written table gives Spark an actual size for join
    planning, whereas a checkpoint inherits a size estimate that compounds with every iteration.
    """
    spark = frame.sparkSession
    folder = new_folder(spark, "scratch")
    frame.write.partitionBy(*partition_by).parquet(folder)
    FileSystem(spark, folder).delete_on_exit(folder)
    table = spark.read.schema(frame.schema).parquet(folder)
    _scratch_folders[table] = folder
    return table


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. DataFrames not returned by ``materialize`` are ignored."""
    for table in tables:
        if folder := _scratch_folders.pop(table, None):
            FileSystem(table.sparkSession, folder).delete_scratch(folder)


def materialize_measured(
    frame: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with SQL aggregate metrics observed in the same pass."""
    observation = Observation()
    return (
        materialize(frame.observe(observation, *named_columns(aggregates))),
        observation.get,
    )
