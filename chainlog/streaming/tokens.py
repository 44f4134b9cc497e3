"""Streaming jobs for token transfers: sliding-window volumes, balances, and alerts on flagged wallets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.functions import exact
from chainlog.functions.expressions import struct
from chainlog.operators.decoding import explode_wallet_legs, with_transfer
from chainlog.operators.directory import add_membership_flags
from chainlog.operators.groups import derive_columns, aggregate_by_key
from chainlog.operators.wire import parse_valid_messages
from chainlog.schemas import ARRIVAL_ORDER, LOG_KEY
from chainlog.sources.folders import AppendTable, KeyedTable
from chainlog.streaming.first_copies import (
    earliest,
    deduplicate_stream,
    with_batch_time,
)
from chainlog.streaming.jobs import Batch, StreamJob


def _deduplicate_transfers(messages: DataFrame) -> DataFrame:
    """Deduplicate logs and return those whose first valid message is a transfer."""
    deduplicated = deduplicate_stream(
        with_transfer(parse_valid_messages(messages)), ["transfer"]
    )
    return deduplicated.where("transfer IS NOT NULL").select(
        *LOG_KEY, "msg_time", "transfer.*"
    )


class SlidingVolume(StreamJob):
    """Maintains each token's transfer count and exact volume in sliding windows, counting every log once."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_minutes: int = 60,
        slide_minutes: int = 15,
    ):
        super().__init__(f"{folder}/checkpoint")
        self.window_minutes = window_minutes
        self.slide_minutes = slide_minutes
        schema = "token STRING, window_start TIMESTAMP, transfers BIGINT, volume STRING"
        aggregates = {"transfers": "sum(transfers)", "volume": exact.total("volume")}
        self.table = KeyedTable(
            spark,
            f"{folder}/volumes",
            schema,
            ["token", "window_start"],
            combine=aggregates,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_transfers(stream)

    def apply(self, batch: Batch) -> None:
        window = F.window(
            "msg_time",
            f"{self.window_minutes} minutes",
            f"{self.slide_minutes} minutes",
        )
        windowed_transfers = batch.rows.select(
            "token", window.start.alias("window_start"), "amount"
        )
        batch_totals = aggregate_by_key(
            windowed_transfers,
            self.table.keys,
            transfers="count(*)",
            volume=exact.total("amount"),
        )
        self.table.upsert(batch_totals, batch.label, add_where="true")


class LiveBalances(StreamJob):
    """Maintains wallet balances from the topic's transfers, reversing those retracted by a reorganization.

    For each log and block, Spark's state store holds the first message, the first retraction, and the
    batches they arrived in. Each batch applies the delta between its logs' current and previous
    contributions, so it does not read earlier logs or balances.
    """

    output_mode = "update"

    _LOG = (*LOG_KEY, "block")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(f"{folder}/checkpoint")
        disputed_schema = """transaction_hash STRING, log_index INT, block STRING,
            counted STRUCT<transfer: STRUCT<token: STRING, sender: STRING, recipient: STRING, amount: STRING>>"""
        self._disputed = KeyedTable(
            spark, f"{folder}/disputed", disputed_schema, self._LOG
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/balances",
            "token STRING, wallet STRING, balance STRING",
            ["token", "wallet"],
            combine={"balance": exact.total("balance")},
            empty_where="balance = '0'",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # The prefix makes the block hash a non-null key that still distinguishes a null hash from an empty one.
        logs = derive_columns(
            with_transfer(parse_valid_messages(stream)),
            block="coalesce('#' || block_hash, '')",
        )
        return aggregate_by_key(
            with_batch_time(logs),
            self._LOG,
            first=earliest(["batch_time", "transfer"]),
            debut=f"min({struct(['batch_time', *ARRIVAL_ORDER, 'transfer'])})",
            copies_differ="min(xxhash64(transfer)) != max(xxhash64(transfer))",
            retracted_at="min(if(removed, batch_time, NULL))",
            now="max(batch_time)",
        )

    def apply(self, batch: Batch) -> None:
        was_counted = "debut.batch_time < now AND (retracted_at < now) IS NOT TRUE"
        adjustments_expr = f"""inline(array(
            struct(if(retracted_at IS NULL, first.transfer, NULL) AS transfer, 1 AS weight),
            struct(if({was_counted}, previous, NULL) AS transfer, -1 AS weight)))"""
        adjustments = (
            self._with_previous(batch)
            .selectExpr(adjustments_expr)
            .where("transfer IS NOT NULL")
        )
        wallet_legs = derive_columns(
            explode_wallet_legs(adjustments.select("transfer.*", "weight")),
            wallet="address",
        )
        balance_deltas = aggregate_by_key(
            wallet_legs, self.table.keys, balance=exact.total("change", weight="weight")
        )
        self.table.upsert(
            balance_deltas.where("balance != '0'"), batch.label, add_where="true"
        )

    def _with_previous(self, batch: Batch) -> DataFrame:
        """Add ``previous``, the transfer from each log's earliest message as of the previous batch.

        The state loses this value only when a conflicting out-of-order duplicate supersedes it a second time. The
        few logs superseded by such duplicates are therefore saved in a side table, read only by batches with conflicts.
        """
        is_disputed = (
            "copies_differ AND first.batch_time = now AND debut.batch_time < now"
        )
        disputed_logs = batch.rows.where(is_disputed)
        if disputed_logs.isEmpty():
            return derive_columns(batch.rows, previous="first.transfer")
        self._disputed.upsert(
            disputed_logs.selectExpr(*self._LOG, "struct(first.transfer) AS counted"),
            batch.label,
        )
        previous_expr = f"""CASE WHEN NOT ({is_disputed}) THEN first.transfer
            WHEN counted IS NULL THEN debut.transfer ELSE counted.transfer END"""
        return derive_columns(
            batch.rows.join(self._disputed.read(batch.label), list(self._LOG), "left"),
            previous=previous_expr,
        )


class WalletAlerts(StreamJob):
    """Appends one alert per transfer involving a wallet in ``flagged``, a table of distinct ``address`` values."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, flagged: DataFrame):
        super().__init__(f"{folder}/checkpoint")
        self.flagged = flagged
        schema = """transaction_hash STRING, log_index INT, msg_time TIMESTAMP, token STRING, sender STRING,
            recipient STRING, amount STRING, flagged_side STRING"""
        self.table = AppendTable(spark, f"{folder}/alerts", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_transfers(stream)

    def apply(self, batch: Batch) -> None:
        with_flags = add_membership_flags(
            batch.rows, self.flagged, from_flagged="sender", to_flagged="recipient"
        )
        side_expr = "CASE WHEN NOT to_flagged THEN 'sender' WHEN NOT from_flagged THEN 'recipient' ELSE 'both' END"
        alerts = with_flags.where("from_flagged OR to_flagged").selectExpr(
            *LOG_KEY,
            "msg_time",
            "token",
            "sender",
            "recipient",
            "amount",
            f"{side_expr} AS flagged_side",
        )
        self.table.append(alerts, batch.label)
