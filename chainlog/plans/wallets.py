"""Reports on wallets and on the graph of payments between them."""

from pyspark.sql import DataFrame, SparkSession

from chainlog.analytics import sketches, wallets
from chainlog.graph import communities, cycles, forests, pagerank, taint, trails
from chainlog.operators.directory import get_labeled_addresses
from chainlog.sources.tables import read_table


def wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each address's activity across all tokens."""
    return wallets.build_wallet_profiles(read_table(spark, data_dir, "raw_events"))


def wallet_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cohort retention for each token's first-time senders."""
    return wallets.compute_retention_cohorts(read_table(spark, data_dir, "raw_events"))


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose exact amount is returned directly to the sender within a day, a sign of wash trading."""
    return wallets.find_round_trip_transfers(read_table(spark, data_dir, "raw_events"))


def lookalike_address_poisoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lookalike addresses that imitate a wallet's real payee, and flag whether the wallet later paid them."""
    return wallets.detect_address_poisoning(read_table(spark, data_dir, "raw_events"))


def approx_similar_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each wallet to another with a nearly identical set of payees."""
    return wallets.find_similar_payers(read_table(spark, data_dir, "raw_events"))


def approx_busiest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that appear most frequently in transfers (heavy hitters)."""
    return sketches.find_frequent_addresses(read_table(spark, data_dir, "raw_events"))


def wallet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the payment graph."""
    return forests.find_wallet_networks(read_table(spark, data_dir, "raw_events"))


def first_funder_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each wallet's chain of first funders to its root, exposing wallet farms with a common funding source."""
    return forests.trace_funding_roots(read_table(spark, data_dir, "raw_events"))


def wallet_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's PageRank in the payment graph."""
    return pagerank.pagerank(read_table(spark, data_dir, "raw_events"))


def wallet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of wallets that transact mostly with each other, treating hubs separately."""
    return communities.detect_wallet_communities(
        read_table(spark, data_dir, "raw_events")
    )


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of wallets whose transfers of a token form cycles."""
    return cycles.find_circular_payment_groups(
        read_table(spark, data_dir, "raw_events")
    )


def trace_flagged_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets that tokens from phishing addresses could have reached within six hops."""
    phishing_addresses = get_labeled_addresses(
        read_table(spark, data_dir, "wallet_labels"), "phishing"
    )
    return trails.trace_token_flows(
        read_table(spark, data_dir, "raw_events"), phishing_addresses
    )


def proportional_taint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each holding that originates from phishing addresses."""
    phishing_addresses = get_labeled_addresses(
        read_table(spark, data_dir, "wallet_labels"), "phishing"
    )
    return taint.compute_tainted_holdings(
        read_table(spark, data_dir, "raw_events"), phishing_addresses
    )
