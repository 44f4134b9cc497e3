"""Reports on tokens, their holders and their markets."""

from pyspark.sql import DataFrame, SparkSession

from chainlog.analytics import (
    balances,
    collectibles,
    holders,
    markets,
    sketches,
    tokens,
)
from chainlog.sources.tables import read_table
from chainlog.workspace import new_folder


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact current balance per address and token."""
    return balances.compute_current_balances(read_table(spark, data_dir, "raw_events"))


def incremental_balance_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balance table in three incremental refreshes, each merging about a third of the events."""
    events = read_table(spark, data_dir, "raw_events")
    table = balances.BalanceTable(spark, new_folder(spark, "balances"))
    for cutoff_id in (
        events.selectExpr("percentile_approx(id, array(1 / 3, 2 / 3))").first()[0] or ()
    ):
        table.refresh(events.where(f"id <= {cutoff_id}"))
    table.refresh(events)
    return table.read()


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical balance with the block range in which it was valid."""
    return balances.compute_balance_intervals(read_table(spark, data_dir, "raw_events"))


def time_weighted_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balances weighted by holding duration, for use in reward programs."""
    return balances.compute_time_weighted_balances(
        read_table(spark, data_dir, "raw_events")
    )


def fifo_lot_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outgoing transfers to received lots in FIFO order, for holding periods and cost basis."""
    return balances.match_fifo_lots(read_table(spark, data_dir, "raw_events"))


def token_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily transfers, participants and volume per token."""
    events = read_table(spark, data_dir, "raw_events")
    contracts = read_table(spark, data_dir, "known_contracts")
    return tokens.compute_daily_volume(events, contracts)


def token_supply_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mints, burns and running supply per token."""
    return tokens.compute_supply_history(read_table(spark, data_dir, "raw_events"))


def largest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest transfers per token."""
    return tokens.get_largest_transfers(read_table(spark, data_dir, "raw_events"))


def transaction_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net token flows of each address per transaction."""
    return tokens.compute_transaction_net_flows(
        read_table(spark, data_dir, "raw_events")
    )


def exchange_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily exchange inflows and outflows per token."""
    events = read_table(spark, data_dir, "raw_events")
    labels = read_table(spark, data_dir, "wallet_labels")
    return tokens.compute_exchange_flows(events, labels)


def open_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token allowances that are still active."""
    return tokens.get_active_allowances(read_table(spark, data_dir, "raw_events"))


def spender_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount of each token at risk if a spender is compromised."""
    return tokens.compute_spender_exposure(read_table(spark, data_dir, "raw_events"))


def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty largest holders per token."""
    return holders.get_top_holders(read_table(spark, data_dir, "raw_events"))


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ownership concentration per token."""
    return holders.compute_concentration(read_table(spark, data_dir, "raw_events"))


def daily_holder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count end-of-day holders per token, along with holders gained and lost."""
    return holders.count_daily_holders(read_table(spark, data_dir, "raw_events"))


def token_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find token pairs that share at least three holders."""
    return holders.compute_holder_overlap(read_table(spark, data_dir, "raw_events"))


def nft_current_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current owner of each NFT."""
    return collectibles.get_current_owners(read_table(spark, data_dir, "raw_events"))


def multi_token_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten single and batch multi-token events into one row per transferred token ID."""
    return collectibles.extract_multi_token_transfers(
        read_table(spark, data_dir, "raw_events")
    )


def pool_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly price candles and volumes per pool."""
    return markets.compute_price_candles(read_table(spark, data_dir, "raw_events"))


def sandwich_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sandwich attacks, returning the victim swaps and the attacker's profit."""
    return markets.detect_sandwich_attacks(read_table(spark, data_dir, "raw_events"))


def transfers_at_pool_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each transfer at the latest preceding pool price (an as-of join)."""
    events = read_table(spark, data_dir, "raw_events")
    contracts = read_table(spark, data_dir, "known_contracts")
    return markets.join_transfer_prices(events, contracts)


def vault_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily deposits, withdrawals and closing share price per staking vault."""
    return markets.compute_vault_flows(read_table(spark, data_dir, "raw_events"))


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily wallet sketches per token and use them to estimate daily and weekly active wallets."""
    wallet_sketches = sketches.ActiveWallets(spark, new_folder(spark, "active"))
    wallet_sketches.rebuild(read_table(spark, data_dir, "raw_events"))
    return wallet_sketches.estimates()


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of transfer amounts per token."""
    return sketches.estimate_amount_quantiles(read_table(spark, data_dir, "raw_events"))
