"""Streaming deduplication that keeps the first delivery of each log, however late its duplicates arrive.

``dropDuplicates`` keeps an arbitrary row within a batch, even though duplicates can differ, and it shuffles
all rows for a key to one task. A streaming aggregation in update mode avoids both problems. It emits every
key in the batch, and a key is new if all its messages so far have the same batch timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainlog.functions.expressions import struct
from chainlog.operators.groups import derive_columns, aggregate_by_key
from chainlog.schemas import ARRIVAL_ORDER, LOG_KEY

IS_NEW = "min(batch_time) = max(batch_time)"


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the ``batch_time`` column required by the ``IS_NEW`` aggregate."""
    return derive_columns(stream, batch_time="current_timestamp()")


def earliest(payload_columns: Sequence[str] = ()) -> str:
    """Build a SQL aggregate that selects the arrival-order and payload columns of the earliest message."""
    return f"min({struct([*ARRIVAL_ORDER, *payload_columns])})"


def deduplicate_stream(logs: DataFrame, payload_columns: Sequence[str]) -> DataFrame:
    """Emit the first message for each key once. Requires update mode and keeps one state row per key."""
    state_by_key = aggregate_by_key(
        with_batch_time(logs), LOG_KEY, message=earliest(payload_columns), is_new=IS_NEW
    )
    return state_by_key.where("is_new").select(*LOG_KEY, "message.*")
