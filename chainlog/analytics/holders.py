"""Token holder analytics: rankings, concentration, daily counts and overlap between tokens."""

from pyspark.sql import DataFrame

from chainlog.analytics.balances import BALANCE_KEY
from chainlog.functions import exact
from chainlog.operators.decoding import explode_legs, transfers, explode_wallet_legs
from chainlog.operators.groups import (
    derive_columns,
    lookup,
    aggregate_by_key,
    top_per_key,
)
from chainlog.operators.ordered import (
    exact_running_sum,
    with_running_aggregates,
    running_sum,
)
from chainlog.operators.overlap import find_overlapping_sets
from chainlog.protocol import ZERO_ADDRESS
from chainlog.workspace import checkpoint


def get_positive_balances(events: DataFrame) -> DataFrame:
    """Return the positive balances per token and address."""
    balances = aggregate_by_key(
        explode_wallet_legs(transfers(events)),
        BALANCE_KEY,
        balance=exact.total("change"),
    )
    return balances.where(exact.is_positive("balance"))


def get_top_holders(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return each token's largest holders, with their ``share`` of the total held."""
    balances = checkpoint(get_positive_balances(events))
    ranked = top_per_key(
        balances,
        ["token"],
        [f"{exact.sort_key('balance')} DESC", "address"],
        limit,
        "holder_rank",
    )
    totals = aggregate_by_key(balances, ["token"], total_held=exact.total("balance"))
    share = f"{exact.ratio('balance', 'total_held')} AS share"
    return ranked.join(totals, "token").selectExpr(
        "token", "holder_rank", "address", "balance", share
    )


def compute_concentration(events: DataFrame) -> DataFrame:
    """Compute each token's Gini coefficient and Nakamoto coefficient (the fewest holders who own more than half)."""
    balances = checkpoint(get_positive_balances(events))
    totals = aggregate_by_key(
        balances, ["token"], holders="count(*)", total_held=exact.total("balance")
    )
    ranked = with_running_aggregates(
        derive_columns(balances, size=exact.sort_key("balance")),
        ["token"],
        ["size", "address"],
        place=running_sum("1"),
        held_so_far=exact_running_sum("balance"),
    )
    with_totals = derive_columns(
        lookup(ranked, totals, ["token"]),
        held_above=exact.subtract("total_held", "held_so_far"),
    )
    # A holder counts toward the majority unless the larger holders already own more than half.
    flagged = derive_columns(
        with_totals,
        is_needed=f"{exact.sort_key('held_above')} <= {exact.sort_key('held_so_far')}",
    )
    metrics = aggregate_by_key(
        flagged,
        ["token", "holders", "total_held"],
        spread=exact.total("balance", weight="2 * place - holders - 1"),
        majority_holders="count_if(is_needed)",
    )
    gini = f"{exact.ratio('spread', 'total_held')} / holders AS gini"
    return metrics.selectExpr(
        "token", "holders", "total_held", gini, "majority_holders"
    )


def count_daily_holders(events: DataFrame) -> DataFrame:
    """Count each token's end-of-day holders, and those ``gained`` and ``lost``, for every day with a transfer.

    Both windows run over one row per day, so partition size is bounded by the number of days, not transfer volume.
    """
    changes = aggregate_by_key(
        explode_legs(transfers(events)),
        [*BALANCE_KEY, "block_day"],
        change=exact.total("change"),
    )
    daily_window = "PARTITION BY token, address ORDER BY block_day"
    closing_balances = derive_columns(
        changes, balance=exact.total("change", over=daily_window)
    )
    holder_flags = derive_columns(
        closing_balances,
        holds=f"{exact.is_positive('balance')} AND address != '{ZERO_ADDRESS}'",
    )
    turnover = aggregate_by_key(
        derive_columns(
            holder_flags, held=f"lag(holds, 1, false) OVER ({daily_window})"
        ),
        ["token", "block_day"],
        gained="count_if(holds AND NOT held)",
        lost="count_if(held AND NOT holds)",
    )
    holder_count = (
        "sum(gained - lost) OVER (PARTITION BY token ORDER BY block_day) AS holders"
    )
    return turnover.selectExpr("token", "block_day", holder_count, "gained", "lost")


def compute_holder_overlap(events: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return token pairs with at least ``min_shared`` holders in common, with their Jaccard similarity."""
    memberships = get_positive_balances(events).selectExpr(
        "token AS set_id", "address AS member"
    )
    return find_overlapping_sets(memberships, min_shared).selectExpr(
        "set_a AS token_a",
        "set_b AS token_b",
        "shared AS shared_holders",
        "size_a AS holders_a",
        "size_b AS holders_b",
        "shared / (size_a + size_b - shared) AS jaccard",
    )
