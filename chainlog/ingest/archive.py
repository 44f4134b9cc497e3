"""A cleaned copy of the events table, partitioned for block range scans."""

from pyspark.sql import DataFrame, SparkSession

from chainlog.functions import clock
from chainlog.operators.decoding import lowercase_columns
from chainlog.operators.groups import derive_columns, first_per_key, aggregate_by_key
from chainlog.protocol import BLOCKS_PER_DAY
from chainlog.schemas import CHAIN_ORDER, EVENT_SCHEMA, LOG_KEY
from chainlog.sources.folders import CommitFolder, unique_label


class EventArchive:
    """Lowercased, deduplicated events partitioned by ``block_day``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = CommitFolder(spark, path)

    def rebuild(self, events: DataFrame) -> None:
        """Replace the archive, deduplicating keys case-insensitively and keeping the row with the lowest ``id``.

        The write is range-partitioned by chain order rather than by day alone, so a large day spans many tasks.
        """
        deduplicated = derive_columns(
            first_per_key(lowercase_columns(events), LOG_KEY, ["id"]),
            block_day=clock.block_day(),
        )
        with self._versions.committing(unique_label()) as output_dir:
            deduplicated.orderBy("block_day", *CHAIN_ORDER).write.partitionBy(
                "block_day"
            ).parquet(output_dir)

    def read(self) -> DataFrame:
        """Read the entire archive."""
        return self.spark.read.schema(f"{EVENT_SCHEMA}, block_day BIGINT").parquet(
            self._versions.current_path()
        )

    def read_blocks(self, first_block: int, last_block: int) -> DataFrame:
        """Read the events in an inclusive block range, pruning partitions by ``block_day``."""
        partition_filter = f"block_day BETWEEN {first_block // BLOCKS_PER_DAY} AND {last_block // BLOCKS_PER_DAY}"
        return self.read().where(
            f"{partition_filter} AND block_number BETWEEN {first_block} AND {last_block}"
        )

    def manifest(self) -> DataFrame:
        """Return summary statistics for each ``block_day`` partition."""
        return aggregate_by_key(
            derive_columns(self.read(), data_chars="coalesce(length(raw_data), 0)"),
            ["block_day"],
            events="count(*)",
            contracts="count(DISTINCT contract_address)",
            transactions="count(DISTINCT transaction_hash)",
            first_block="min(block_number)",
            last_block="max(block_number)",
            data_chars="sum(data_chars)",
        )
