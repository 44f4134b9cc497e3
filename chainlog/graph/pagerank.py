"""Weighted PageRank over the wallet payment graph."""

from pyspark.sql import DataFrame

from chainlog.operators.decoding import payments, transfers
from chainlog.operators.groups import derive_columns, lookup, aggregate_by_key
from chainlog.workspace import (
    cached,
    materialize,
    materialize_measured,
    drop_scratch_tables,
)

SHARD_EDGES = 100_000

_SHARD_KEY = ["address", "shard"]


def pagerank(
    events: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    shard_edges: int = SHARD_EDGES,
) -> DataFrame:
    """Compute each wallet's PageRank ``score``, weighting edges by payment count. Scores sum to 1.

    Edges are partitioned once, so iterations shuffle only scores. To limit skew, a hub's edges are salted
    into shards of about ``shard_edges``. Dangling nodes (wallets with no outgoing payments) spread their score
    uniformly. That mass is whatever an iteration did not send along edges, and is measured during the write.
    """
    counts = materialize(
        aggregate_by_key(
            payments(transfers(events)), ["sender", "recipient"], payments="count(*)"
        )
    )
    endpoints = counts.selectExpr(
        "stack(2, sender, payments, recipient, NULL) AS (address, sent)"
    )
    wallets = aggregate_by_key(
        endpoints,
        ["address"],
        sent="sum(sent)",
        shards=f"count(sent) DIV {shard_edges} + 1",
    )
    wallets, graph_metrics = materialize_measured(
        wallets, wallets="greatest(count(*), 1)"
    )
    edges = lookup(
        counts.withColumnRenamed("sender", "address"), wallets, ["address"]
    ).selectExpr(
        "address",
        "pmod(xxhash64(recipient), shards) AS shard",
        "recipient",
        "payments / sent AS share",
    )

    zero_totals = wallets.selectExpr("address", "0D AS received", "shards")
    totals = zero_totals
    scores = derive_columns(zero_totals, score=f"{1 / graph_metrics['wallets']}D")
    with cached(
        edges.repartition(*_SHARD_KEY).sortWithinPartitions(*_SHARD_KEY)
    ) as partitioned_edges:
        for _ in range(iterations):
            scored_edges = partitioned_edges.join(
                derive_columns(scores, shard="explode(sequence(0L, shards - 1))"),
                _SHARD_KEY,
            )
            contributions = scored_edges.selectExpr(
                "recipient", "score * share", "NULL"
            )
            new_totals = aggregate_by_key(
                zero_totals.union(contributions),
                ["address"],
                received="sum(received)",
                shards="max(shards)",
            )
            previous_totals, (totals, metrics) = totals, materialize_measured(
                new_totals, delivered="coalesce(sum(received), 0)"
            )
            drop_scratch_tables(previous_totals)
            base_score = (1 - damping * metrics["delivered"]) / graph_metrics["wallets"]
            scores = derive_columns(
                totals, score=f"{base_score}D + {damping}D * received"
            )
    return scores.select("address", "score")
