"""Forest algorithms on the wallet graph: first-funder trees and connected components by tree contraction."""

from functools import reduce

from pyspark.sql import DataFrame

from chainlog.operators.decoding import explode_legs, payments, transfers
from chainlog.operators.groups import (
    derive_columns,
    first_per_key,
    lookup,
    aggregate_by_key,
)
from chainlog.schemas import CHAIN_ORDER
from chainlog.workspace import materialize, materialize_measured, drop_scratch_tables

_JUMPS_PER_PASS = 3


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each non-root ``node`` in a forest, given its ``parent``.

    Uses pointer jumping: each iteration quadruples the distance a pointer covers.
    """
    pointers = materialize(parents.selectExpr("node", "parent AS root", "1 AS depth"))
    while True:
        previous_pointers = pointers
        jumps = pointers.selectExpr("node AS root", "root AS further", "depth AS steps")
        for _ in range(_JUMPS_PER_PASS):
            pointers = lookup(pointers, jumps, ["root"], "left").selectExpr(
                "node",
                "coalesce(further, root) AS root",
                "depth + coalesce(steps, 0) AS depth",
                "steps > 0 AS moved",
            )
        pointers, metrics = materialize_measured(pointers, moved="count_if(moved)")
        drop_scratch_tables(previous_pointers)
        if not metrics["moved"]:
            return pointers.drop("moved")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node connected to it. Edges must have ``low < high``.

    Each iteration attaches every node to its smallest neighbour's tree, then contracts each tree to its
    root. This at least halves the node count, regardless of path length.
    """
    links, levels = materialize(links.distinct()), []
    while True:
        trees = _build_min_neighbour_forest(links)
        levels.append(trees.union(trees.selectExpr("root AS node", "root").distinct()))
        cross_tree_edges = _map_to_roots(
            _map_to_roots(links, "low", trees), "high", trees
        ).where("low != high")
        contracted = cross_tree_edges.selectExpr(
            "least(low, high) AS low", "greatest(low, high) AS high"
        ).distinct()
        contracted, metrics = materialize_measured(contracted, links="count(*)")
        drop_scratch_tables(links)
        links = contracted
        if not metrics["links"]:
            members = reduce(
                lambda acc, level: _map_to_roots(level, "root", acc), reversed(levels)
            )
            return materialize(members.selectExpr("node", "root AS component"))


def _build_min_neighbour_forest(links: DataFrame) -> DataFrame:
    """Link each ``node`` to its smallest neighbour and return the non-root nodes with their tree's ``root``.

    A node's parent is the smaller of that neighbour and the neighbour's own smallest neighbour. The parent is
    never larger than the node itself, so the root is the smallest node in its tree.
    """
    adjacency = links.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)")
    min_neighbours = materialize(
        aggregate_by_key(adjacency, ["node"], neighbour="min(neighbour)")
    )
    two_hops = lookup(
        min_neighbours,
        min_neighbours.selectExpr("node AS neighbour", "neighbour AS beyond"),
        ["neighbour"],
    )
    trees = find_roots(
        two_hops.selectExpr("node", "least(neighbour, beyond) AS parent").where(
            "parent != node"
        )
    )
    drop_scratch_tables(min_neighbours)
    return trees.select("node", "root")


def _map_to_roots(rows: DataFrame, column: str, trees: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = lookup(
        rows,
        trees.selectExpr(f"node AS {column}", "root AS replacement"),
        [column],
        "left",
    )
    return derive_columns(joined, **{column: f"coalesce(replacement, {column})"}).drop(
        "replacement"
    )


def find_wallet_networks(events: DataFrame) -> DataFrame:
    """Group wallets into connected components of the payment graph, ignoring token and direction."""
    edges = payments(transfers(events)).selectExpr(
        "least(sender, recipient) AS low", "greatest(sender, recipient) AS high"
    )
    members = connected_components(edges)
    members_with_size = lookup(
        members,
        aggregate_by_key(members, ["component"], component_size="count(*)"),
        ["component"],
    )
    return members_with_size.selectExpr(
        "node AS address", "component", "component_size"
    )


def trace_funding_roots(events: DataFrame) -> DataFrame:
    """Trace every wallet back through its first funders to a root, a wallet whose first payment was outgoing."""
    legs = explode_legs(payments(transfers(events))).select(
        "address", "counterparty", "incoming", *CHAIN_ORDER
    )
    first_payments = first_per_key(legs, ["address"], CHAIN_ORDER)
    wallets = materialize(
        first_payments.selectExpr(
            "address AS node", "if(incoming, counterparty, NULL) AS parent"
        )
    )
    traced = wallets.join(
        find_roots(wallets.where("parent IS NOT NULL")), "node", "left"
    ).selectExpr(
        "node AS address",
        "parent AS funder",
        "coalesce(root, node) AS root_address",
        "coalesce(depth, 0) AS depth",
    )
    tree_sizes = aggregate_by_key(traced, ["root_address"], family_size="count(*)")
    return lookup(traced, tree_sizes, ["root_address"]).select(
        *traced.columns, "family_size"
    )
