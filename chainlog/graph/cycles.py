"""Circular payment detection using the strongly connected components (SCCs) of each token's payment graph."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from chainlog.operators.decoding import payments, transfers
from chainlog.operators.groups import derive_columns, lookup, aggregate_by_key
from chainlog.operators.ordered import POSITION, with_positions
from chainlog.workspace import materialize, materialize_measured, drop_scratch_tables

# Broadcast up to this many updated ranks (tens of megabytes) to avoid shuffling the edges.
MAX_BROADCAST_RANKS = 500_000

# Trimming is cheaper than splitting, so repeat it while a pass retains less than this fraction of the edges.
_TRIM_STOP_RATIO = 0.8

# Once at most this fraction of the ranks changes per iteration, the remaining updates are mostly along long chains.
_CONVERGENCE_RATIO = 0.1


def find_circular_payment_groups(events: DataFrame) -> DataFrame:
    """Find groups of wallets mutually reachable by payments in one token, identified by their smallest address."""
    binary_addresses = (
        f"unhex(substr({party}, 3)) AS {party}" for party in ("sender", "recipient")
    )
    token_payments = payments(transfers(events)).selectExpr("token", *binary_addresses)
    wallets = materialize(
        token_payments.selectExpr(
            "token", "explode(array(sender, recipient)) AS address"
        ).distinct()
    )
    # Use hashed node IDs: they are a tenth the size of a (token, address) key and are shuffled many times.
    seed = next(seed for seed in count() if _is_collision_free(wallets, seed))
    flows = derive_columns(
        token_payments,
        source=_number("sender", seed),
        target=_number("recipient", seed),
    )
    edges = materialize(
        aggregate_by_key(flows, ["source", "target"], transfers="count(*)")
    )
    members = materialize(strongly_connected_components(edges.drop("transfers")))

    internal_edges = _with_endpoint_labels(
        edges, members.withColumnRenamed("leader", "label")
    ).where("source_label = target_label")
    member_wallets = derive_columns(wallets, node=_number("address", seed)).join(
        members, "node"
    )
    member_wallets = materialize(
        member_wallets.selectExpr(
            "token", "'0x' || lower(hex(address)) AS address", "leader"
        )
    )
    transfer_counts = aggregate_by_key(
        internal_edges.withColumnRenamed("source_label", "leader"),
        ["leader"],
        transfers="sum(transfers)",
    )
    groups = aggregate_by_key(
        member_wallets, ["leader"], group_id="min(address)", group_size="count(*)"
    ).join(transfer_counts, "leader")
    return lookup(member_wallets, groups, ["leader"]).selectExpr(
        "token", "address", "group_id", "group_size", "transfers AS group_transfers"
    )


def _number(address: str, seed: int) -> str:
    return f"xxhash64({seed}, token, {address})"


def _is_collision_free(wallets: DataFrame, seed: int) -> bool:
    """Return whether this seed hashes every (token, address) pair to a unique node ID."""
    hashed = derive_columns(wallets, node=_number("address", seed))
    return (
        aggregate_by_key(hashed, ["node"], wallets="count(*)")
        .where("wallets > 1")
        .isEmpty()
    )


def strongly_connected_components(arrows: DataFrame) -> DataFrame:
    """Return each ``node`` that lies on a cycle, with the smallest node of its SCC as ``leader``.

    ``arrows`` holds directed edges with BIGINT ``source`` and ``target`` nodes. A short initial search finds the
    dense core of each component and contracts it to one node, keeping it out of the many iterations that long paths
    need. The rest is trimmed and split using joins until no edges remain, so no token has to fit in a single task.
    """
    arrows = _trim_sources_and_sinks(arrows)
    cores = _find_component_cores(arrows)
    contracted = _map_to_leaders(
        _map_to_leaders(arrows, "source", cores), "target", cores
    )
    arrows = materialize(contracted.where("source != target").distinct())
    component_dfs = []
    while not (arrows := _trim_sources_and_sinks(arrows)).isEmpty():
        resolved, arrows = _split_components(arrows, seed=len(component_dfs))
        component_dfs.append(resolved)
    if not component_dfs:
        return cores
    components = materialize(reduce(DataFrame.unionByName, component_dfs))
    return components.unionByName(
        _map_to_leaders(cores, "leader", components)
    ).distinct()


def _trim_sources_and_sinks(arrows: DataFrame) -> DataFrame:
    """Drop the edges of nodes that only send or only receive, which covers most nodes in a token's graph."""
    edge_count = arrows.count()
    while edge_count:
        endpoints = arrows.selectExpr(
            "posexplode(array(source, target)) AS (side, node)"
        )
        interior_nodes = materialize(
            aggregate_by_key(endpoints, ["node"], label="min(side) < max(side)").where(
                "label"
            )
        )
        arrows, metrics = materialize_measured(
            _with_endpoint_labels(arrows, interior_nodes).select("source", "target"),
            arrows="count(*)",
        )
        drop_scratch_tables(interior_nodes)
        if metrics["arrows"] >= _TRIM_STOP_RATIO * edge_count:
            break
        edge_count = metrics["arrows"]
    return arrows


def _find_component_cores(arrows: DataFrame) -> DataFrame:
    """Return partial SCCs as ``node`` and ``leader``. High-degree nodes rank first, as their ranks spread fastest."""
    nodes = aggregate_by_key(
        arrows.selectExpr("explode(array(source, target)) AS node"),
        ["node"],
        quietness="-count(*)",
    )
    ranked = with_positions(nodes, ["quietness", "node"]).selectExpr(
        "node", f"{POSITION} AS best"
    )
    return materialize(
        _label_cycle_nodes(
            _propagate_best_ranks(arrows, ranked, until_share=_CONVERGENCE_RATIO)
        )
    )


def _split_components(arrows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the SCCs resolved in this round and the remaining edges that may still lie on a cycle.

    Nodes are ranked randomly. All nodes of an SCC share the same minimum-rank ancestor and minimum-rank
    descendant, so an edge whose endpoints differ in either cannot lie on a cycle. If that ancestor and
    descendant are the same node, the node belongs to its SCC.
    """
    # The hash is one-to-one on BIGINT values, so a rank uniquely identifies its node.
    rank_expr = f"xxhash64({seed}, node)"
    nodes = arrows.selectExpr("explode(array(source, target)) AS node").distinct()
    best_ranks = _propagate_best_ranks(
        arrows, derive_columns(nodes, best=rank_expr), rank_expr
    )
    unresolved = best_ranks.where("ancestor != descendant").selectExpr(
        "node", "xxhash64(ancestor, descendant) AS label"
    )
    remaining_edges = _with_endpoint_labels(arrows, unresolved).where(
        "source_label = target_label"
    )
    return _label_cycle_nodes(best_ranks), materialize(
        remaining_edges.select("source", "target")
    )


def _label_cycle_nodes(best: DataFrame) -> DataFrame:
    """Group nodes that reach and are reachable from the same pivot, with each group's smallest as ``leader``."""
    resolved = best.where("ancestor = descendant")
    leaders = aggregate_by_key(
        resolved, ["ancestor"], leader="min(node)", nodes="count(*)"
    ).where("nodes > 1")
    return lookup(resolved, leaders, ["ancestor"]).select("node", "leader")


def _propagate_best_ranks(
    arrows: DataFrame,
    initial_ranks: DataFrame,
    rank_expr: str | None = None,
    until_share: float = 0,
) -> DataFrame:
    """Propagate the minimum ``ancestor`` and ``descendant`` rank to each node.

    Nodes start with their own rank as ``best``. Propagation stops once the fraction of ranks updated in an
    iteration is at most ``until_share``. Given ``rank_expr``, the SQL expression for a node's rank, each node also
    takes the ``best`` of its current best node (pointer jumping), which speeds up convergence on long paths.
    """
    state_key = ["forward", "node"]
    join_key = ["forward", "via"]
    edges = arrows.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (forward, via, node)"
    )
    state = derive_columns(
        derive_columns(initial_ranks, improved="true"),
        forward="explode(array(true, false))",
    )
    state, metrics = materialize_measured(state, improved="count(*)")
    stop_threshold = until_share * metrics["improved"]
    while metrics["improved"] > stop_threshold:
        updates = state.where("improved")
        updates = (
            broadcast(updates)
            if metrics["improved"] <= MAX_BROADCAST_RANKS
            else updates
        )
        candidates = edges.join(
            updates.selectExpr("forward", "node AS via", "best AS offer"), join_key
        )
        for children, parents in (
            [(state, updates), (updates, state)] if rank_expr else []
        ):
            parent_ranks = parents.selectExpr(
                "forward", f"{rank_expr} AS via", "best AS offer"
            ).where("offer < via")
            candidates = candidates.unionByName(
                children.selectExpr("forward", "best AS via", "node").join(
                    parent_ranks, join_key
                )
            )
        min_ranks = aggregate_by_key(
            state.unionByName(candidates, allowMissingColumns=True),
            state_key,
            old="min(best)",
            new="min(offer)",
        )
        previous_state = state
        state, metrics = materialize_measured(
            min_ranks.selectExpr(
                *state_key, "least(old, new) AS best", "(new < old) IS TRUE AS improved"
            ),
            improved="count_if(improved)",
        )
        drop_scratch_tables(previous_state)
    aggregations = {
        "ancestor": "min(best) FILTER (WHERE forward)",
        "descendant": "min(best) FILTER (WHERE NOT forward)",
    }
    best_ranks = materialize(aggregate_by_key(state, ["node"], **aggregations))
    drop_scratch_tables(state)
    return best_ranks


def _map_to_leaders(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined = lookup(
        rows,
        members.selectExpr(f"node AS {column}", "leader AS replacement"),
        [column],
        "left",
    )
    return derive_columns(joined, **{column: f"coalesce(replacement, {column})"}).drop(
        "replacement"
    )


def _with_endpoint_labels(arrows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``source_label`` and ``target_label``, keeping only edges with both endpoints labelled."""
    for endpoint in ("source", "target"):
        arrows = lookup(
            arrows,
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            [endpoint],
        )
    return arrows
