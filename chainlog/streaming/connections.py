"""Track each connection's subscription id in Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from chainlog.operators import feeds
from chainlog.operators.groups import (
    prefilter_by_batch_keys,
    salted_lookup,
    aggregate_by_key,
)
from chainlog.streaming.first_copies import IS_NEW, with_batch_time
from chainlog.streaming.jobs import Batch
from chainlog.workspace import checkpoint_with_metrics

MAX_BROADCAST_CONNECTIONS = 100_000


def with_lowest_frames(stream: DataFrame, frames: DataFrame) -> DataFrame:
    """Union an update-mode stream with one state row for each connection that has frames in the batch.

    Only the state rows populate ``lowest``, the connection's lowest-numbered frame so far. Frames can arrive
    before their subscription response, so a later batch may contain a lower one.
    """
    lowest_frame_expr = (
        "min(struct(frame_no, batch_time, subscriber_id, received_at, frame))"
    )
    is_changed = f"{lowest_frame_expr}.batch_time = max(batch_time)"
    connections = aggregate_by_key(
        with_batch_time(frames),
        ["connection_id"],
        lowest=lowest_frame_expr,
        is_changed=is_changed,
        is_corrected=f"{is_changed} AND NOT {IS_NEW}",
    )
    return stream.unionByName(connections, allowMissingColumns=True)


class FrameBatch:
    """A micro-batch from ``with_lowest_frames``, split into data ``rows`` and their connections' responses.

    ``changed_responses`` holds the new or updated responses, or ``None``. ``has_corrections`` is true if one of them
    arrived in a later batch than other frames of its connection; only then must earlier batches be reprocessed.
    """

    def __init__(self, batch: Batch):
        flag_columns = ("is_changed", "is_corrected")
        self.rows = batch.rows.where("lowest IS NULL").drop("lowest", *flag_columns)
        lowest_frames = batch.rows.where("lowest IS NOT NULL").select(
            "connection_id", "lowest.*", *flag_columns
        )
        self._responses, self._counts = checkpoint_with_metrics(
            feeds.parse_responses(lowest_frames, *flag_columns),
            connections="count(*)",
            changed="count_if(is_changed)",
            corrected="count_if(is_corrected)",
        )
        self.changed_responses = (
            self._responses.where("is_changed").drop(*flag_columns)
            if self._counts["changed"]
            else None
        )
        self.has_corrections = self._counts["corrected"] > 0

    def with_responses(self, df: DataFrame) -> DataFrame:
        """Join rows to this batch's connection responses, broadcasting a small response set to avoid a shuffle."""
        responses = self._responses.select(
            "connection_id", "response_no", "subscription_id"
        )
        if self._counts["connections"] <= MAX_BROADCAST_CONNECTIONS:
            return df.join(broadcast(responses), "connection_id")
        return feeds.with_responses(df, responses)

    def on_corrected(self, history: DataFrame) -> DataFrame:
        """Filter ``history`` to the connections whose response was corrected in this batch."""
        corrected_connections = self._responses.where("is_corrected").select(
            "connection_id"
        )
        candidates = prefilter_by_batch_keys(
            history, corrected_connections, ["connection_id"], self._counts["corrected"]
        )
        return salted_lookup(
            candidates,
            corrected_connections,
            ["connection_id"],
            "frame_no",
            "left_semi",
        )
