"""A Bloom filter over the stored keys that lets most new messages skip an exact lookup."""

from pyspark.sql import DataFrame, SparkSession

from chainlog.operators.groups import salted_lookup, aggregate_by_key
from chainlog.operators.screening import KEYS_PER_CELL, with_bloom_bits
from chainlog.sources.folders import CommitFolder


class KeyBloomFilter:
    """A blocked Bloom filter stored as a table, so it scales with the key count and stays distributed.

    Each key sets six bits of one 64-bit cell. At four keys per cell, the false positive rate is about 0.4%.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = CommitFolder(spark, path)

    def rebuild(self, events: DataFrame) -> None:
        """Rebuild the filter from all event keys. The version label records the number of cells."""
        num_cells = events.count() // KEYS_PER_CELL + 1
        bloom_filter = aggregate_by_key(
            with_bloom_bits(events, num_cells), ["cell"], bits="bit_or(pattern)"
        )
        with self._versions.committing(str(num_cells)) as folder:
            bloom_filter.sortWithinPartitions("cell").write.option(
                "parquet.writer.version", "v2"
            ).parquet(folder)

    def screen(self, logs: DataFrame) -> DataFrame:
        """Add a ``maybe_stored`` column, which is false only for keys that are definitely not stored."""
        bloom_filter = self.spark.read.schema("cell BIGINT, bits BIGINT").parquet(
            self._versions.current_path()
        )
        hashed_logs = with_bloom_bits(logs, int(self._versions.latest().label))
        joined = salted_lookup(
            hashed_logs, bloom_filter, ["cell"], "msg_partition, msg_offset", "left"
        )
        return joined.selectExpr(
            *logs.columns, "(bits & pattern) <=> pattern AS maybe_stored"
        )
