"""Streaming consumer that loads the topic into the events table."""

from pyspark.sql import DataFrame

from chainlog.ingest.loader import Loader
from chainlog.streaming.jobs import StreamJob


class Consumer(StreamJob):
    """Passes each micro-batch of messages to a loader."""

    def __init__(self, loader: Loader, checkpoint: str):
        super().__init__(checkpoint)
        self.loader = loader

    def handle(self, batch_df: DataFrame, label: str) -> None:
        self.loader.load(batch_df, label)
