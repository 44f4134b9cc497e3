"""Wallet analytics: profiles, retention, payer similarity, round-trip transfers and address poisoning."""

from pyspark.sql import DataFrame

from chainlog.operators.decoding import (
    CHAIN_POSITION,
    filter_wallet_transfers,
    explode_legs,
    payments,
    transfers,
    explode_wallet_legs,
)
from chainlog.operators.groups import (
    derive_columns,
    lookup,
    aggregate_by_key,
    aggregate_grouping_sets,
)
from chainlog.operators.ordered import first_after, with_running_aggregates, running_sum
from chainlog.operators.similarity import find_most_similar_sets
from chainlog.protocol import BLOCKS_PER_DAY, ZERO_ADDRESS
from chainlog.schemas import CHAIN_ORDER
from chainlog.workspace import checkpoint


def build_wallet_profiles(events: DataFrame) -> DataFrame:
    """Summarize each address's activity across all tokens.

    A single pass pre-aggregates transfers by address and token, day or counterparty, which spreads
    skewed addresses across many tasks. The partial aggregates are then rolled up per address.
    """
    legs = explode_wallet_legs(transfers(events))
    grouping_sets = [
        ("address", "token"),
        ("address", "block_day"),
        ("address", "counterparty"),
    ]
    partial_aggregates = aggregate_grouping_sets(
        legs,
        grouping_sets,
        sent="count_if(NOT incoming)",
        received="count_if(incoming)",
        first_block="min(block_number)",
        last_block="max(block_number)",
    )
    is_other = f"counterparty NOT IN (address, '{ZERO_ADDRESS}')"
    return aggregate_by_key(
        partial_aggregates,
        ["address"],
        sent_count="sum(sent) FILTER (WHERE token IS NOT NULL)",
        received_count="sum(received) FILTER (WHERE token IS NOT NULL)",
        tokens="count(token)",
        active_days="count(block_day)",
        first_block="min(first_block)",
        last_block="max(last_block)",
        counterparties=f"count_if({is_other})",
        top_counterparty=f"min_by(counterparty, struct(-sent - received, counterparty)) FILTER (WHERE {is_other})",
    )


def compute_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute daily sender retention per token, grouping wallets into cohorts by the day they first sent it.

    Window partitions hold one row per day, so their size is bounded by the date range, not by transfer volume.
    """
    sends = transfers(events).where(f"has_value AND sender != '{ZERO_ADDRESS}'")
    active_days = sends.select("token", "sender", "block_day").distinct()
    with_cohort_day = derive_columns(
        active_days, cohort_day="min(block_day) OVER (PARTITION BY token, sender)"
    )
    counts = aggregate_by_key(
        derive_columns(with_cohort_day, days_since="block_day - cohort_day"),
        ["token", "cohort_day", "days_since"],
        active_wallets="count(*)",
    )
    with_cohort_size = derive_columns(
        counts, cohort_size="max(active_wallets) OVER (PARTITION BY token, cohort_day)"
    )
    return derive_columns(with_cohort_size, retention="active_wallets / cohort_size")


def find_similar_payers(
    events: DataFrame, min_payees: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Match each wallet to the wallet with the most similar set of payees, which may indicate a common owner."""
    wallet_transfers = filter_wallet_transfers(transfers(events))
    payees = wallet_transfers.selectExpr(
        "sender AS set_id", "recipient AS member"
    ).distinct()
    similar = find_most_similar_sets(payees, min_payees, min_similarity)
    return similar.selectExpr(
        "set_id AS address", "partner AS similar_address", "similarity"
    )


def find_round_trip_transfers(
    events: DataFrame, max_blocks: int = BLOCKS_PER_DAY
) -> DataFrame:
    """Match payments to their earliest reverse payment of the same token and amount within ``max_blocks``."""
    keyed_payments = payments(transfers(events)).selectExpr(
        "token",
        "amount",
        "least(sender, recipient) AS low",
        "greatest(sender, recipient) AS high",
        "sender < recipient AS upward",
        *CHAIN_ORDER,
    )
    with_next_payments = with_running_aggregates(
        keyed_payments,
        ["low", "high", "token", "amount"],
        CHAIN_ORDER,
        next_up=first_after("if(upward, struct(id, block_number), NULL)"),
        next_down=first_after("if(upward, NULL, struct(id, block_number))"),
    )
    candidates = derive_columns(
        with_next_payments, back="if(upward, next_down, next_up)"
    ).selectExpr(
        "id",
        "back.id AS return_id",
        "token",
        "if(upward, low, high) AS sender",
        "if(upward, high, low) AS recipient",
        "amount",
        "try_subtract(back.block_number, block_number) AS blocks_apart",
    )
    return candidates.where(f"blocks_apart <= {max_blocks}")


def detect_address_poisoning(events: DataFrame) -> DataFrame:
    """Find new counterparties of a wallet whose first and last four hex digits match those of an earlier payee.

    Wallet apps display only those digits, so the victim may later copy the lookalike from their history.
    Payees with the same truncated address are numbered in order of first payment. Each new counterparty
    is joined only to the numbers assigned before its first contact, so the join produces no extra pairs.
    """
    keys = ["victim", "shown"]
    timeline_expr = """inline(filter(array(
        struct(first_contact AS moment, false AS is_payment), struct(first_payment AS moment, true AS is_payment)
    ), entry -> entry.moment IS NOT NULL))"""
    timeline = _find_lookalike_counterparties(events).selectExpr(
        *keys, "counterparty", "payments", timeline_expr
    )
    numbered = with_running_aggregates(
        timeline,
        keys,
        ["moment", "is_payment"],
        payees=running_sum("if(is_payment, 1, 0)"),
    )
    genuine_payees = numbered.where("is_payment").selectExpr(
        *keys, "payees AS payee_no", "counterparty AS genuine"
    )
    contacts = derive_columns(
        numbered.where("NOT is_payment AND payees > 0"),
        payee_no="explode(sequence(1L, payees))",
    )
    return lookup(contacts, genuine_payees, [*keys, "payee_no"]).selectExpr(
        "victim",
        "genuine",
        "counterparty AS lookalike",
        "moment.id AS contact_id",
        "payments AS mistaken_payments",
    )


def _find_lookalike_counterparties(events: DataFrame) -> DataFrame:
    """Return counterparties that share a truncated address (``shown``) with another of the same ``victim``."""
    wallet_transfers = filter_wallet_transfers(transfers(events))
    contacts = aggregate_by_key(
        derive_columns(
            explode_legs(wallet_transfers),
            victim="address",
            pays="has_value AND NOT incoming",
        ),
        ["victim", "counterparty"],
        first_contact=f"min({CHAIN_POSITION})",
        first_payment=f"min({CHAIN_POSITION}) FILTER (WHERE pays)",
        payments="count_if(pays)",
    )
    contacts = checkpoint(
        derive_columns(
            contacts, shown="substr(counterparty, 3, 4) || substr(counterparty, -4)"
        )
    )
    collisions = aggregate_by_key(
        contacts, ["victim", "shown"], contacts="count(*)"
    ).where("contacts > 1")
    return lookup(contacts, collisions, ["victim", "shown"], "left_semi")
