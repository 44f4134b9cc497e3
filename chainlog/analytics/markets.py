"""Pool and vault analytics: prices, volumes, share prices and sandwich attacks."""

from pyspark.sql import DataFrame

from chainlog.functions import clock, exact, words
from chainlog.operators.decoding import (
    CHAIN_POSITION,
    ZERO_SLOT,
    swaps,
    transfers,
    filter_well_formed,
)
from chainlog.operators.directory import get_latest_entries
from chainlog.operators.groups import derive_columns, lookup, aggregate_by_key
from chainlog.operators.ordered import first_after, last_before, with_running_aggregates
from chainlog.protocol import RESERVES, STAKED, UNSTAKED
from chainlog.schemas import CHAIN_ORDER


def compute_price_candles(events: DataFrame) -> DataFrame:
    """Compute each pool's hourly OHLC and volume-weighted average prices in base units, with exact volumes."""
    trades = derive_columns(
        swaps(events),
        base=exact.absolute_value("base"),
        quote=exact.absolute_value("quote"),
        block_hour=clock.block_hour(),
    )
    candles = aggregate_by_key(
        derive_columns(trades, price=exact.ratio("quote", "base")),
        ["pool", "block_hour"],
        open_price=f"min_by(price, {CHAIN_POSITION})",
        high_price="max(price)",
        low_price="min(price)",
        close_price=f"max_by(price, {CHAIN_POSITION})",
        swaps="count(*)",
        base_volume=exact.total("base"),
        quote_volume=exact.total("quote"),
    )
    return candles.selectExpr(
        "pool",
        "block_hour",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        f"{exact.ratio('quote_volume', 'base_volume')} AS mean_price",
        "swaps",
        "base_volume",
        "quote_volume",
    )


def detect_sandwich_attacks(events: DataFrame) -> DataFrame:
    """Find swaps that another trader both front-ran and back-ran in the same pool and block.

    The front-run trades in the victim's direction and the back-run in the opposite direction.
    """
    swap_struct = "struct(id, transaction_hash, trader, base, quote)"
    candidates = with_running_aggregates(
        swaps(events),
        ["pool", "block_number"],
        ["log_index", "id"],
        front=last_before(swap_struct),
        back=first_after(swap_struct),
    )
    attacks = candidates.where(f"""front.trader = back.trader AND front.trader != trader
        AND array_size(array_distinct(array(front.transaction_hash, transaction_hash, back.transaction_hash))) = 3
        AND {exact.is_negative("front.base")} = {exact.is_negative("base")}
        AND {exact.is_negative("back.base")} != {exact.is_negative("base")}""")
    return attacks.selectExpr(
        "id AS victim_id",
        "front.id AS front_id",
        "back.id AS back_id",
        "pool",
        "block_number",
        "front.trader AS attacker",
        "trader AS victim",
        f"{exact.subtract(exact.negate('front.base'), 'back.base')} AS base_gain",
        f"{exact.subtract(exact.negate('front.quote'), 'back.quote')} AS quote_gain",
    )


def join_transfer_prices(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Price each transfer using the latest preceding reserves reported by any of its token's pools.

    The as-of join is implemented by unioning quotes and transfers, then forward-filling quotes in chain order.
    """
    token_transfers = transfers(events).select("token", *CHAIN_ORDER, "amount")
    timeline = token_transfers.unionByName(
        _extract_price_quotes(events, contracts), allowMissingColumns=True
    )
    priced = with_running_aggregates(
        timeline, ["token"], CHAIN_ORDER, latest=last_before("quote")
    )
    return priced.where("quote IS NULL").selectExpr(
        "id",
        "token",
        "amount",
        "latest.id AS quote_id",
        "latest.quote_token",
        "CAST(amount AS DOUBLE) * latest.price AS quote_value",
    )


def _extract_price_quotes(events: DataFrame, contracts: DataFrame) -> DataFrame:
    pools = get_latest_entries(contracts).where(
        "contract_kind = 'pool' AND base_token IS NOT NULL"
    )
    pairs = pools.selectExpr(
        "contract_address",
        "lower(base_token) AS token",
        "lower(quote_token) AS quote_token",
    )
    base = words.slot("raw_data", 0)
    quote = words.slot("raw_data", 1)
    reserves = filter_well_formed(events, RESERVES, topic_count=1, slots=2).where(
        f"'{ZERO_SLOT}' NOT IN ({base}, {quote})"
    )
    prices = derive_columns(
        reserves, price=exact.ratio(words.unsigned(quote), words.unsigned(base))
    )
    quotes = lookup(prices, pairs, ["contract_address"])
    return quotes.selectExpr(
        "token", *CHAIN_ORDER, "struct(id, quote_token, price) AS quote"
    )


def compute_vault_flows(events: DataFrame) -> DataFrame:
    """Compute each vault's daily staked and unstaked assets, shares outstanding and closing share price."""
    staking_events = derive_columns(
        filter_well_formed(events, STAKED, UNSTAKED, topic_count=2, slots=2),
        vault="contract_address",
        block_day=clock.block_day(),
        is_stake=f"startswith(topics, '{STAKED}')",
        assets=words.unsigned(words.slot("raw_data", 0)),
        shares=words.unsigned(words.slot("raw_data", 1)),
    )
    daily_flows = aggregate_by_key(
        staking_events,
        ["vault", "block_day"],
        staked=exact.total("assets", where="is_stake"),
        unstaked=exact.total("assets", where="NOT is_stake"),
        net_shares=exact.total("shares", weight="if(is_stake, 1, -1)"),
        share_price=f"max_by({exact.ratio('assets', 'shares')}, {CHAIN_POSITION}) FILTER (WHERE shares != '0')",
    )
    return derive_columns(
        daily_flows,
        net_shares=exact.total(
            "net_shares", over="PARTITION BY vault ORDER BY block_day"
        ),
    )
