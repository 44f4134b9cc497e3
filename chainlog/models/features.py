"""Numeric features for wallets and tokens, derived only from their transfers."""

from pyspark.sql import DataFrame

from chainlog.operators.decoding import explode_legs, transfers, explode_wallet_legs
from chainlog.operators.groups import (
    derive_columns,
    lookup,
    aggregate_by_key,
    aggregate_grouping_sets,
)
from chainlog.protocol import ZERO_ADDRESS
from chainlog.workspace import materialize

# Transfer amount on a log10 scale.
_LOG_AMOUNT = "log10(1 + CAST(amount AS DOUBLE))"


def wallet_activity(events: DataFrame) -> DataFrame:
    """Count sent and received transfers, distinct tokens and active days per ``address``."""
    return aggregate_by_key(
        explode_wallet_legs(transfers(events)),
        ["address"],
        sent_count="count_if(NOT incoming)",
        received_count="count_if(incoming)",
        tokens="count(DISTINCT token)",
        active_days="count(DISTINCT block_day)",
    )


def wallet_features(events: DataFrame) -> DataFrame:
    """Compute features per ``address`` from its own activity and that of its counterparties and tokens."""
    legs = derive_columns(explode_legs(transfers(events)), magnitude=_LOG_AMOUNT)
    aggregates = aggregate_grouping_sets(
        legs,
        [("address", "token"), ("address", "block_day"), ("address", "counterparty")],
        sent="count_if(NOT incoming)",
        received="count_if(incoming)",
        empty="count_if(NOT has_value)",
        sent_size="sum(magnitude) FILTER (WHERE NOT incoming)",
        received_size="sum(magnitude) FILTER (WHERE incoming)",
        first_block="min(block_number)",
        last_block="max(block_number)",
    )
    aggregates = materialize(aggregates)
    by_token = aggregates.where("token IS NOT NULL")
    by_token = lookup(
        by_token,
        aggregate_by_key(by_token, ["token"], token_wallets="count(*)"),
        ["token"],
    )
    wallet_stats = aggregate_by_key(
        by_token,
        ["address"],
        sent="sum(sent)",
        received="sum(received)",
        tokens="count(*)",
        sent_share="sum(sent) / sum(sent + received)",
        empty_share="sum(empty) / sum(sent + received)",
        passed_on_share="avg(if(sent > 0 AND received > 0, 1, 0))",
        mean_sent_size="try_divide(sum(sent_size), sum(sent))",
        mean_received_size="try_divide(sum(received_size), sum(received))",
        lifetime="double(max(last_block)) - min(first_block)",
        mean_token_lifetime="avg(double(last_block) - first_block)",
        mean_token_reach="avg(ln(token_wallets))",
    )
    wallet_stats = materialize(wallet_stats)
    counterparty_stats = wallet_stats.selectExpr(
        "address AS counterparty",
        "ln(sent + received) AS busyness",
        "sent_share AS partner_sent_share",
    )
    # Daily rows have a null counterparty. Salt the join key so they do not all land in one skewed partition.
    salted = derive_columns(
        aggregates.where("token IS NULL"),
        salt="if(counterparty IS NULL, hash(address), 0)",
    )
    interaction_stats = aggregate_by_key(
        lookup(
            salted,
            derive_columns(counterparty_stats, salt="0"),
            ["counterparty", "salt"],
            "left",
        ),
        ["address"],
        active_days="count(block_day)",
        payees="count_if(counterparty IS NOT NULL AND sent > 0)",
        payers="count_if(counterparty IS NOT NULL AND received > 0)",
        mutual_partners="count_if(counterparty IS NOT NULL AND sent > 0 AND received > 0)",
        mints=f"sum(received) FILTER (WHERE counterparty = '{ZERO_ADDRESS}')",
        payee_busyness="avg(busyness) FILTER (WHERE sent > 0)",
        payer_busyness="avg(busyness) FILTER (WHERE received > 0)",
        quietest_partner="min(busyness)",
        payee_sent_share="avg(partner_sent_share) FILTER (WHERE sent > 0)",
        payer_sent_share="avg(partner_sent_share) FILTER (WHERE received > 0)",
    )
    return (
        wallet_stats.join(interaction_stats, "address")
        .where(f"address != '{ZERO_ADDRESS}'")
        .fillna(-1)
    )


def token_features(events: DataFrame) -> DataFrame:
    """Compute distribution features per ``token``. Spam is sent in bulk by few senders to wallets that never use it."""
    aggregates = aggregate_grouping_sets(
        explode_legs(transfers(events)),
        [
            ("token", "address"),
            ("token", "transaction_hash"),
            ("token", "amount"),
            ("token", "block_day"),
        ],
        sent="count_if(NOT incoming)",
        received="count_if(incoming)",
    )
    transfer_count = "sum(sent) FILTER (WHERE block_day IS NOT NULL)"
    is_wallet = "address IS NOT NULL"
    return aggregate_by_key(
        aggregates,
        ["token"],
        size=f"ln({transfer_count})",
        sender_share=f"count_if({is_wallet} AND sent > 0) / count(address)",
        passed_on_share=f"count_if({is_wallet} AND sent > 0 AND received > 0) / count(address)",
        recipients_per_transfer=f"count_if({is_wallet} AND received > 0) / {transfer_count}",
        top_sender_share=f"max(sent) FILTER (WHERE {is_wallet}) / {transfer_count}",
        mint_share=f"sum(if(address = '{ZERO_ADDRESS}', sent, 0)) / {transfer_count}",
        empty_share=f"sum(if(amount = '0', sent, 0)) / {transfer_count}",
        amounts_per_transfer=f"count(amount) / {transfer_count}",
        transactions_per_transfer=f"count(transaction_hash) / {transfer_count}",
        days_per_transfer=f"count(block_day) / {transfer_count}",
        mean_size=f"avg({_LOG_AMOUNT})",
    )
