"""Current and historical balances per token and address.

Balances can be negative if the history is incomplete. The zero address, used for mints and burns, is excluded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.functions import exact
from chainlog.operators.decoding import transfers, explode_wallet_legs
from chainlog.operators.groups import derive_columns, lookup, aggregate_by_key
from chainlog.operators.ordered import (
    exact_running_sum,
    first_after,
    first_at_or_after,
    last_before,
    with_running_aggregates,
)
from chainlog.schemas import CHAIN_ORDER
from chainlog.sources.folders import KeyedTable
from chainlog.workspace import checkpoint

BALANCE_KEY = ("token", "address")


def compute_current_balances(events: DataFrame) -> DataFrame:
    """Compute the total ``received``, total ``sent`` and net ``balance`` per token and address."""
    totals = aggregate_by_key(
        explode_wallet_legs(transfers(events)),
        BALANCE_KEY,
        received=exact.total("amount", where="incoming"),
        sent=exact.total("amount", where="NOT incoming"),
        last_block="max(block_number)",
    )
    balance = f"{exact.subtract('received', 'sent')} AS balance"
    return totals.selectExpr(*BALANCE_KEY, "received", "sent", balance, "last_block")


def compute_balance_intervals(events: DataFrame) -> DataFrame:
    """Return each balance with its validity interval [``from_block``, ``to_block``); ``to_block`` is null if current."""
    legs = derive_columns(
        explode_wallet_legs(transfers(events)), from_block="block_number"
    )
    changes = aggregate_by_key(
        legs, [*BALANCE_KEY, "from_block"], net_change=exact.total("change")
    ).where("net_change != '0'")
    intervals = with_running_aggregates(
        changes,
        BALANCE_KEY,
        ["from_block"],
        to_block=first_after("from_block"),
        balance=exact_running_sum("net_change"),
    )
    return intervals.select(
        *BALANCE_KEY, "from_block", "to_block", "net_change", "balance"
    )


def compute_time_weighted_balances(events: DataFrame) -> DataFrame:
    """Sum each holder's positive balances weighted by blocks held, through the latest stored block.

    ``share`` is the holder's fraction of the token's weighted total.
    """
    head_block = events.agg(F.max("block_number")).scalar()
    intervals = (
        compute_balance_intervals(events)
        .where(exact.is_positive("balance"))
        .withColumn("head", head_block)
    )
    durations = derive_columns(
        intervals,
        blocks="coalesce(to_block, CAST(head AS DECIMAL(19, 0)) + 1) - from_block",
    )
    weights = checkpoint(
        aggregate_by_key(
            durations,
            BALANCE_KEY,
            balance_blocks=exact.total("balance", weight="blocks"),
        )
    )
    totals = aggregate_by_key(
        weights, ["token"], token_total=exact.total("balance_blocks")
    )
    share = f"{exact.ratio('balance_blocks', 'token_total')} AS share"
    return lookup(weights, totals, ["token"]).selectExpr(
        *BALANCE_KEY, "balance_blocks", share
    )


def match_fifo_lots(events: DataFrame) -> DataFrame:
    """Match each address's outgoing transfers to its incoming transfers in FIFO order.

    The running totals of incoming and outgoing amounts define the lot boundaries. Merging both sets of
    boundaries gives segments that each belong to one incoming and one outgoing transfer: the next of each
    to end. This needs two sorts and no join, so the work stays linear in the number of transfers.
    """
    legs = explode_wallet_legs(
        transfers(events).where("has_value AND sender != recipient")
    )
    lots = legs.select(*BALANCE_KEY, "incoming", *CHAIN_ORDER, "amount")
    running_totals = with_running_aggregates(
        lots, [*BALANCE_KEY, "incoming"], CHAIN_ORDER, cut=exact_running_sum("amount")
    )
    boundaries = running_totals.selectExpr(
        *BALANCE_KEY,
        "incoming",
        "cut",
        f"{exact.sort_key('cut')} AS place",
        "struct(id, block_number) AS transfer",
    )
    segments = with_running_aggregates(
        boundaries,
        BALANCE_KEY,
        ["place", "incoming"],
        previous_cut=last_before("cut"),
        receipt=first_at_or_after("if(incoming, transfer, NULL)"),
        spending=first_at_or_after("if(incoming, NULL, transfer)"),
    )
    matched = segments.where(
        "receipt IS NOT NULL AND spending IS NOT NULL AND NOT cut <=> previous_cut"
    )
    return derive_columns(
        matched, amount=exact.subtract("cut", "coalesce(previous_cut, '0')")
    ).selectExpr(
        "receipt.id AS in_id",
        "spending.id AS out_id",
        *BALANCE_KEY,
        "amount",
        "spending.block_number - receipt.block_number AS blocks_held",
    )


class BalanceTable:
    """A table of non-zero balances, updated incrementally from the events added since the last run.

    The watermark is the highest merged event id, so late-arriving rows for old blocks are not missed. It is
    committed atomically with the data as the commit label, so a crash cannot cause double counting.
    Changes to already merged rows are not detected; build a new table after merging chain reorganizations.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            "token STRING, address STRING, balance STRING, last_id BIGINT",
            BALANCE_KEY,
        )

    def merged_through(self) -> int | None:
        """Return the watermark: the highest event id included in the balances."""
        latest_commit = self._table.changes.latest()
        return int(latest_commit.label) if latest_commit else None

    def refresh(self, events: DataFrame) -> None:
        """Upsert the balances affected by events above the watermark. Nothing is written if there are no new events."""
        watermark = self.merged_through()
        new_events = events if watermark is None else events.where(f"id > {watermark}")
        max_id, event_count = new_events.selectExpr("max(id)", "count(*)").first()
        if not event_count:
            return
        legs = explode_wallet_legs(transfers(new_events.where(f"id <= {max_id}")))
        changes = checkpoint(
            aggregate_by_key(
                legs, BALANCE_KEY, balance=exact.total("change"), last_id="max(id)"
            )
        )
        combined = self._table.read_touched(changes, 2 * event_count).unionByName(
            changes
        )
        balances = aggregate_by_key(
            combined,
            BALANCE_KEY,
            balance=exact.total("balance"),
            last_id="max(last_id)",
        )
        self._table.upsert(balances, str(max_id), delete_where="balance = '0'")

    def read(self) -> DataFrame:
        """Read the balances. ``last_id`` is the id of the last event applied to each."""
        return self._table.read()
