"""Emit logs only after they have enough confirmations to make a chain reorganization unlikely."""

from pyspark.sql import DataFrame, SparkSession

from chainlog.functions.expressions import struct
from chainlog.operators.groups import derive_columns, aggregate_grouping_sets
from chainlog.operators.ordered import max_before, with_running_aggregates
from chainlog.operators.wire import parse_valid_messages
from chainlog.schemas import ARRIVAL_ORDER, LOG_KEY
from chainlog.sources.folders import AppendTable
from chainlog.streaming.first_copies import IS_NEW, earliest, with_batch_time
from chainlog.streaming.jobs import Batch, StreamJob
from chainlog.workspace import checkpoint

_KEY = [*LOG_KEY, "block_hash"]
_COLUMNS = (*_KEY, "contract_address", "block_number")
_SCHEMA = "transaction_hash STRING, log_index INT, block_hash STRING, contract_address STRING, block_number BIGINT"
_NO_HEAD = -1


class ConfirmedLogs(StreamJob):
    """Buffers each log until the chain head (the highest block seen) is ``depth`` blocks past it.

    A log retracted before confirmation is never emitted; later retractions are ignored. Each retraction is
    checked against the head at its arrival, so the result does not depend on batch boundaries.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, depth: int = 64):
        super().__init__(f"{folder}/checkpoint")
        self.depth = depth
        self._head = AppendTable(spark, f"{folder}/head", "head BIGINT")
        self._pending = AppendTable(spark, f"{folder}/pending", _SCHEMA)
        self.table = AppendTable(spark, f"{folder}/confirmed", _SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Aggregate messages to one row per log and one row per block ``height``, each with its first arrival."""
        logs = derive_columns(
            parse_valid_messages(stream),
            block_hash="coalesce(block_hash, '')",
            height="block_number",
        )
        return aggregate_grouping_sets(
            with_batch_time(logs),
            [_KEY, ["height"]],
            message=earliest(["contract_address", "block_number", "removed"]),
            retraction=f"{earliest()} FILTER (WHERE removed)",
            is_new=IS_NEW,
        )

    def apply(self, batch: Batch) -> None:
        heights = batch.rows.select("height")
        heads = self._head.read_latest(without=batch.label).unionByName(
            heights, allowMissingColumns=True
        )
        previous_head, max_height = heads.selectExpr(
            f"coalesce(max(head), {_NO_HEAD})", "max(height)"
        ).first()
        head = max(previous_head, max_height)

        new_logs = batch.rows.where(
            "height IS NULL AND is_new AND NOT message.removed"
        ).select(*_KEY, "message.*")
        pending_logs = new_logs.select(*_COLUMNS).unionByName(
            self._pending.read_latest(without=batch.label)
        )
        with_retractions = pending_logs.join(
            _get_heads_at_retraction(batch.rows, previous_head), _KEY, "left"
        )
        valid_logs = checkpoint(
            with_retractions.where(
                f"head IS NULL OR head - {self.depth} >= block_number"
            ).select(*_COLUMNS)
        )

        self.table.append(
            valid_logs.where(f"block_number <= {head - self.depth}"), batch.label
        )
        self._pending.append(
            valid_logs.where(f"block_number > {head - self.depth}"), batch.label
        )
        self._head.append(
            batch.rows.sparkSession.sql(f"SELECT {head}L AS head"), batch.label
        )


def _get_heads_at_retraction(batch_df: DataFrame, previous_head: int) -> DataFrame:
    """Return the chain ``head`` just before the first retraction of each retracted log."""
    blocks = batch_df.where("height IS NOT NULL").select(
        *(f"message.{name}" for name in ARRIVAL_ORDER), "height"
    )
    retracted_logs = batch_df.where("height IS NULL AND retraction IS NOT NULL")
    retractions = retracted_logs.selectExpr("retraction.*", f"{struct(_KEY)} AS log")
    # Null heights sort first, so a retraction that itself advances the head sees the head from before the advance.
    timeline = blocks.unionByName(retractions, allowMissingColumns=True)
    with_head = with_running_aggregates(
        timeline, [], [*ARRIVAL_ORDER, "height"], head=max_before("height")
    )
    return with_head.where("log IS NOT NULL").selectExpr(
        "log.*", f"greatest(head, {previous_head}) AS head"
    )
