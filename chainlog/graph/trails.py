"""Temporal reachability: trace where funds could have flowed from a set of source wallets."""

from pyspark.sql import DataFrame

from chainlog.operators.decoding import CHAIN_POSITION, payments, transfers
from chainlog.operators.groups import lookup, aggregate_by_key
from chainlog.workspace import materialize, materialize_measured

_WALLET_KEY = ("token", "address")


def trace_token_flows(
    events: DataFrame, sources: DataFrame, max_hops: int = 6
) -> DataFrame:
    """Find the wallets reachable, per token, from an ``address`` in ``sources`` through time-ordered payments.

    ``hops`` is the shortest path length and ``first_block`` the earliest arrival. An earlier arrival can follow
    every payment a later one can, so each wallet only tracks its earliest arrival and paths are never enumerated.
    Payments to sources are excluded, since a path through a source is no better than one starting there.
    """
    token_payments = payments(transfers(events)).selectExpr(
        "token", "sender", "recipient", f"{CHAIN_POSITION} AS sent_at"
    )
    to_non_sources = lookup(
        token_payments,
        sources.selectExpr("address AS recipient"),
        ["recipient"],
        "left_anti",
    )
    edges = materialize(to_non_sources.withColumnRenamed("sender", "address"))

    frontier_edges = lookup(edges, sources, ["address"], "left_semi")
    reached = None
    for hop in range(1, max_hops + 1):
        arrivals = frontier_edges.selectExpr(
            "token", "recipient AS address", f"{hop} AS hops", "sent_at AS arrival"
        )
        all_arrivals = (
            arrivals
            if reached is None
            else arrivals.unionByName(reached.drop("is_earlier"))
        )
        earliest_arrivals = aggregate_by_key(
            all_arrivals,
            _WALLET_KEY,
            hops="min(hops)",
            arrival="min(arrival)",
            is_earlier=f"min_by(hops, struct(arrival, hops)) = {hop}",
        )
        reached, metrics = materialize_measured(
            earliest_arrivals, wallets="count_if(is_earlier)"
        )
        if not metrics["wallets"]:
            break
        frontier_edges = lookup(edges, reached.where("is_earlier"), _WALLET_KEY).where(
            "sent_at > arrival"
        )
    return reached.selectExpr(
        *_WALLET_KEY, "hops", "arrival.block_number AS first_block"
    )
