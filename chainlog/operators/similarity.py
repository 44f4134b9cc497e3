"""Approximate nearest-neighbour search over sets stored as distinct (``set_id``, ``member``) rows."""

from pyspark.sql import DataFrame

from chainlog.operators.groups import (
    derive_columns,
    first_per_key,
    lookup,
    aggregate_by_key,
)
from chainlog.operators.ordered import last_before, with_running_aggregates
from chainlog.workspace import materialize

NUM_TREES = 16
TREE_DEPTH = 6


def find_most_similar_sets(
    memberships: DataFrame, min_size: int, min_similarity: float
) -> DataFrame:
    """Return the best ``partner`` found by Jaccard ``similarity`` for each set with at least ``min_size`` members.

    Uses an LSH forest (Bawa, Condie and Ganesan, 2005). Each tree sorts all sets by an independent
    MinHash signature, placing every set next to the one with the longest common prefix. Exact
    similarity is computed only for adjacent sets. There are no hash buckets, so many identical sets
    cost no more than the same number of distinct sets.
    """
    set_sizes = aggregate_by_key(memberships, ["set_id"], size="count(*)").where(
        f"size >= {min_size}"
    )
    members = materialize(lookup(memberships, set_sizes, ["set_id"]))
    candidates = _find_candidate_pairs(members).where(
        f"small.size >= {min_similarity} * large.size"
    )
    pairs = candidates.selectExpr(
        "small.set_id", "large.set_id AS partner", "small.size + large.size AS sizes"
    )

    # Semi-join the smaller set's members against the larger set to avoid collecting a whole set into one row.
    probe_members = lookup(pairs, members.drop("size"), ["set_id"])
    shared_members = lookup(
        probe_members,
        members.selectExpr("set_id AS partner", "member"),
        ["partner", "member"],
        "left_semi",
    )
    overlaps = aggregate_by_key(
        shared_members, ["set_id", "partner", "sizes"], shared="count(*)"
    )
    similar_pairs = derive_columns(
        overlaps, similarity="shared / (sizes - shared)"
    ).where(f"similarity >= {min_similarity}")
    symmetric_pairs_expr = "inline(array(struct(set_id, partner), struct(partner AS set_id, set_id AS partner)))"
    return first_per_key(
        similar_pairs.selectExpr(symmetric_pairs_expr, "similarity"),
        ["set_id"],
        ["similarity DESC", "partner"],
    )


def _find_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return distinct pairs of sets that are adjacent in any tree, ordered by size as ``small`` and ``large``."""
    minhash_exprs = ", ".join(
        f"min(xxhash64(tree, {level}, digest))" for level in range(TREE_DEPTH)
    )
    tree_members = derive_columns(
        derive_columns(members, digest="xxhash64(member)"),
        tree=f"explode(sequence(1, {NUM_TREES}))",
    )
    signatures = aggregate_by_key(
        tree_members, ["tree", "set_id", "size"], signature=f"array({minhash_exprs})"
    )
    leaves = derive_columns(
        signatures, leaf="struct(size, set_id)", tie_break="xxhash64(tree, set_id)"
    ).drop("set_id", "size")
    with_neighbours = with_running_aggregates(
        leaves, ["tree"], ["signature", "tie_break"], neighbour=last_before("leaf")
    )
    pairs = with_neighbours.where("neighbour IS NOT NULL")
    return pairs.selectExpr(
        "least(leaf, neighbour) AS small", "greatest(leaf, neighbour) AS large"
    ).distinct()
