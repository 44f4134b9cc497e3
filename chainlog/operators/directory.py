"""Lookups on the manually maintained reference tables that identify addresses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chainlog.operators.groups import derive_columns, first_per_key, lookup


def get_latest_entries(contracts: DataFrame) -> DataFrame:
    """Return the latest entry per lowercased ``contract_address``, since it supersedes earlier ones."""
    normalized = derive_columns(contracts, contract_address="lower(contract_address)")
    return first_per_key(normalized, ["contract_address"], ["entry_id DESC"])


def get_labeled_addresses(labels: DataFrame, *label_names: str) -> DataFrame:
    """Return each distinct lowercased ``address`` reported with any of the given labels."""
    return (
        labels.where(col("wallet_label").isin(*label_names))
        .selectExpr("lower(wallet_address) AS address")
        .distinct()
    )


def add_membership_flags(
    df: DataFrame, addresses: DataFrame, /, **flags: str
) -> DataFrame:
    """Add a boolean column per ``flag=column``, true if the value is in ``addresses``, which must be distinct."""
    for flag, column in flags.items():
        members = addresses.selectExpr(f"address AS {column}", f"true AS {flag}")
        df = derive_columns(
            lookup(df, members, [column], "left"), **{flag: f"{flag} IS TRUE"}
        )
    return df
