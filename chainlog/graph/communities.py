"""Community detection on the wallet payment graph.

Implements a parallel variant of the Louvain method (Blondel et al., 2008) that updates all nodes synchronously.
A graph is a symmetric edge list with the columns ``node``, ``neighbour`` and ``weight``.
"""

from pyspark.sql import DataFrame

from chainlog.graph.sweeps import SHARD_EDGES, optimize_modularity
from chainlog.operators.decoding import payments, transfers
from chainlog.operators.groups import lookup, aggregate_by_key
from chainlog.operators.ordered import number_rows
from chainlog.workspace import materialize

HUB_DEGREE_THRESHOLD = 100


def detect_wallet_communities(
    events: DataFrame, hub_partners: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return each wallet's ``community`` (identified by its smallest address), ``community_size`` and ``is_hub``.

    Hubs, wallets with more than ``hub_partners`` counterparties, are excluded from clustering because
    exchanges and pools would otherwise merge unrelated wallets. Each hub forms its own community, and
    wallets that transact only with hubs are assigned to the hub they transact with most.
    ``internal_share`` is the fraction of a wallet's payments that stay within its community.
    """
    pairs = payments(transfers(events)).selectExpr(
        "unhex(substr(least(sender, recipient), 3)) AS low",
        "unhex(substr(greatest(sender, recipient), 3)) AS high",
    )
    pairs = materialize(aggregate_by_key(pairs, pairs.columns, payments="count(*)"))
    endpoints = pairs.selectExpr("explode(array(low, high)) AS address")
    wallets = aggregate_by_key(
        endpoints, ["address"], is_hub=f"count(*) > {hub_partners}"
    )
    # Use integer node IDs: they are much smaller than addresses and are shuffled many times.
    wallets = materialize(number_rows(wallets, ["address"], "node"))
    for address_col, id_col in (("low", "node"), ("high", "neighbour")):
        node_ids = wallets.selectExpr(
            f"address AS {address_col}",
            f"node AS {id_col}",
            f"is_hub AS {address_col}_is_hub",
        )
        pairs = lookup(pairs, node_ids, [address_col]).drop(address_col)
    pairs = materialize(pairs)
    symmetric_expr = "stack(2, node, neighbour, low_is_hub, high_is_hub, neighbour, node, high_is_hub, low_is_hub)"
    edges = pairs.selectExpr(
        f"{symmetric_expr} AS (node, neighbour, is_hub, with_hub)", "payments"
    )

    # Log-scale the weights so that high-frequency pairs, such as trading bots, do not dominate their neighbourhood.
    graph = edges.where("NOT is_hub AND NOT with_hub").selectExpr(
        "node", "neighbour", "1 + ln(payments) AS weight"
    )
    top_hubs = aggregate_by_key(
        edges.where("with_hub"),
        ["node"],
        closest="min_by(neighbour, struct(-payments, neighbour))",
    )
    assignments = wallets.join(top_hubs, "node", "left").join(
        louvain(graph), "node", "left"
    )
    label_expr = "coalesce(label, if(is_hub, node, closest)) AS label"
    labels = materialize(
        assignments.selectExpr(
            "'0x' || lower(hex(address)) AS address", "node", "is_hub", label_expr
        )
    )

    communities = aggregate_by_key(
        labels, ["label"], community="min(address)", community_size="count(*)"
    )
    endpoints = _with_labels(pairs, labels.select("node", "label")).selectExpr(
        "explode(array(node, neighbour)) AS node",
        "payments",
        "label = neighbour_label AS internal",
    )
    internal_shares = aggregate_by_key(
        endpoints,
        ["node"],
        internal_share="sum(if(internal, payments, 0)) / sum(payments)",
    )
    members = lookup(labels.join(internal_shares, "node"), communities, ["label"])
    return members.select(
        "address", "community", "community_size", "is_hub", "internal_share"
    )


def louvain(graph: DataFrame, shard_edges: int = SHARD_EDGES) -> DataFrame:
    """Return a community ``label`` for each ``node``, contracting communities until modularity stops improving.

    Node IDs are sequential integers. Each task processes at most roughly ``shard_edges`` edges.
    """
    membership = graph.selectExpr("node", "node AS label").distinct()
    while (labels := optimize_modularity(graph, shard_edges)) is not None:
        relabelled = lookup(
            membership, labels.selectExpr("node AS label", "label AS merged"), ["label"]
        )
        membership = relabelled.selectExpr("node", "merged AS label")
        contracted = _with_labels(graph, labels).selectExpr(
            "label AS node", "neighbour_label AS neighbour", "weight"
        )
        graph = materialize(
            aggregate_by_key(contracted, ["node", "neighbour"], weight="sum(weight)")
        )
    return membership


def _with_labels(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the labels of both endpoints to each edge, as ``label`` and ``neighbour_label``."""
    neighbour_labels = labels.selectExpr(
        "node AS neighbour", "label AS neighbour_label"
    )
    return lookup(lookup(graph, labels, ["node"]), neighbour_labels, ["neighbour"])
