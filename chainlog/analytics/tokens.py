"""Fungible token analytics: volume, supply, largest transfers, net flows and approvals."""

from pyspark.sql import DataFrame

from chainlog.analytics.holders import get_positive_balances
from chainlog.functions import exact, words
from chainlog.functions.expressions import struct
from chainlog.operators.decoding import (
    ZERO_SLOT,
    explode_legs,
    topic_address,
    transfers,
    filter_well_formed,
)
from chainlog.operators.directory import (
    get_latest_entries,
    add_membership_flags,
    get_labeled_addresses,
)
from chainlog.operators.groups import (
    derive_columns,
    lookup,
    aggregate_by_key,
    top_per_key,
)
from chainlog.protocol import APPROVAL, ZERO_ADDRESS
from chainlog.schemas import CHAIN_ORDER

TOKEN_DAY_KEY = ("token", "block_day")


def compute_daily_volume(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute daily transfers, participants and volume per token, plus volume in token units if decimals are known."""
    daily_totals = aggregate_by_key(
        transfers(events),
        TOKEN_DAY_KEY,
        transfers="count(*)",
        senders="count(DISTINCT sender)",
        recipients="count(DISTINCT recipient)",
        volume=exact.total("amount"),
    )
    token_metadata = get_latest_entries(contracts).selectExpr(
        "contract_address AS token",
        "symbol",
        "if(decimals BETWEEN 0 AND 255, decimals, NULL) AS decimals",
    )
    volume_units = f"{exact.shift_decimal_point('volume', 'decimals')} AS volume_units"
    enriched = lookup(daily_totals, token_metadata, ["token"], "left")
    return enriched.selectExpr(
        *TOKEN_DAY_KEY,
        "symbol",
        "transfers",
        "senders",
        "recipients",
        "volume",
        volume_units,
    )


def compute_supply_history(events: DataFrame) -> DataFrame:
    """Compute daily mints and burns per token, and the cumulative ``supply`` since the start of the stored history."""
    is_mint = f"sender = '{ZERO_ADDRESS}'"
    is_burn = f"recipient = '{ZERO_ADDRESS}'"
    daily_totals = aggregate_by_key(
        transfers(events).where(f"{is_mint} OR {is_burn}"),
        TOKEN_DAY_KEY,
        minted=exact.total("amount", where=is_mint),
        burned=exact.total("amount", where=is_burn),
    )
    growth = derive_columns(daily_totals, growth=exact.subtract("minted", "burned"))
    return derive_columns(
        growth,
        supply=exact.total("growth", over="PARTITION BY token ORDER BY block_day"),
    ).drop("growth")


def get_largest_transfers(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the largest transfers per token, breaking ties in favor of the earlier transfer."""
    order_by = [f"{exact.sort_key('amount')} DESC", *CHAIN_ORDER]
    ranked = top_per_key(transfers(events), ["token"], order_by, limit, "transfer_rank")
    return ranked.select(
        "token", "transfer_rank", "id", "block_number", "sender", "recipient", "amount"
    )


def compute_transaction_net_flows(events: DataFrame) -> DataFrame:
    """Compute the net flow per transaction, token and address, excluding addresses that net to zero."""
    flows = aggregate_by_key(
        explode_legs(transfers(events)),
        ["transaction_hash", "token", "address"],
        net_amount=exact.total("change"),
        transfers="count_if(incoming OR address != counterparty)",
    )
    return flows.where("net_amount != '0'")


def compute_exchange_flows(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute daily inflows and outflows per token for wallets labeled as exchanges or their deposit addresses."""
    exchange_addresses = get_labeled_addresses(labels, "exchange", "deposit")
    flagged = add_membership_flags(
        transfers(events),
        exchange_addresses,
        from_inside="sender",
        to_inside="recipient",
    )
    daily_flows = aggregate_by_key(
        flagged.where("from_inside != to_inside"),
        TOKEN_DAY_KEY,
        inflows="count_if(to_inside)",
        outflows="count_if(from_inside)",
        inflow_amount=exact.total("amount", where="to_inside"),
        outflow_amount=exact.total("amount", where="from_inside"),
    )
    return derive_columns(
        daily_flows, net_amount=exact.subtract("inflow_amount", "outflow_amount")
    )


def get_active_allowances(events: DataFrame) -> DataFrame:
    """Return the latest approval per token, owner and spender, unless revoked. Spent amounts are not deducted."""
    approvals = derive_columns(
        filter_well_formed(events, APPROVAL, topic_count=3, slots=1),
        token="contract_address",
        owner_address=topic_address(2),
        spender=topic_address(3),
        word=words.slot("raw_data", 0),
    )
    keys = ["token", "owner_address", "spender"]
    latest = aggregate_by_key(
        approvals,
        keys,
        latest=f"max({struct([*CHAIN_ORDER, 'word'])})",
        approvals="count(*)",
    )
    return latest.where(f"latest.word != '{ZERO_SLOT}'").selectExpr(
        *keys,
        f"{words.unsigned('latest.word')} AS allowance",
        f"latest.word = repeat('f', {words.WORD_DIGITS}) AS is_unlimited",
        "latest.block_number AS approved_block",
        "approvals",
    )


def compute_spender_exposure(events: DataFrame) -> DataFrame:
    """Compute current exposure per token and spender by summing the lesser of each owner's allowance and balance."""
    balances = get_positive_balances(events).withColumnRenamed(
        "address", "owner_address"
    )
    funded_allowances = lookup(
        get_active_allowances(events), balances, ["token", "owner_address"]
    )
    spendable_amount = f"if({exact.sort_key('allowance')} < {exact.sort_key('balance')}, allowance, balance)"
    return aggregate_by_key(
        derive_columns(funded_allowances, within_reach=spendable_amount),
        ["token", "spender"],
        owners="count(*)",
        unlimited_owners="count_if(is_unlimited)",
        exposed_amount=exact.total("within_reach"),
    )
