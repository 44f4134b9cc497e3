"""Shared base for streaming jobs: checkpointing, triggers and idempotent micro-batch processing."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chainlog.workspace import cached

DEFAULT_INTERVAL = "10 seconds"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """A cached, non-empty micro-batch. Its label is stable across replays and unique across checkpoints."""

    rows: DataFrame
    size: int
    label: str


class StreamJob:
    """A streaming query: ``prepare`` defines the streaming transformations and ``apply`` writes each batch."""

    output_mode = "append"

    def __init__(self, checkpoint: str):
        self.checkpoint = checkpoint

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream

    def apply(self, batch: Batch) -> None:
        """Write one batch. Implementations must be idempotent."""
        raise NotImplementedError

    def handle(self, batch_df: DataFrame, label: str) -> None:
        """Cache a batch, log its row count and apply it unless it is empty."""
        with cached(batch_df):
            row_count = batch_df.count()
            logger.info(
                "%s, batch %s: %d records", type(self).__name__, label, row_count
            )
            if row_count:
                self.apply(Batch(batch_df, row_count, label))

    def start(
        self, stream: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. With no interval, process the available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        on_batch = partial(self._on_batch, stream.sparkSession)
        return writer.foreachBatch(on_batch).start(checkpointLocation=self.checkpoint)

    def catch_up(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the checkpoint, then stop."""
        self.start(stream, interval=None).awaitTermination()

    def _on_batch(
        self, spark: SparkSession, batch_df: DataFrame, batch_id: int
    ) -> None:
        # Batch ids reset with a new checkpoint; the query id stored in the checkpoint disambiguates them.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # AQE is disabled in a stateful stream's session, so pass the batch to the caller's via a global temp view.
        view_name = f"batch_{query_id.replace('-', '_')}"
        batch_df.createOrReplaceGlobalTempView(view_name)
        try:
            self.handle(
                spark.table(f"global_temp.{view_name}"), f"{query_id}-{batch_id}"
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)
