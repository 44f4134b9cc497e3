"""Exact set overlap join over distinct (``set_id``, ``member``) rows."""

from pyspark.sql import DataFrame

from chainlog.operators.groups import (
    derive_columns,
    lookup,
    aggregate_by_key,
    top_per_key,
)
from chainlog.workspace import materialize

SETS_PER_TILE = 1000


def find_overlapping_sets(
    memberships: DataFrame, min_overlap: int, sets_per_tile: int = SETS_PER_TILE
) -> DataFrame:
    """Return pairs ``set_a < set_b`` sharing at least ``min_overlap`` members, with ``shared``, ``size_a``, ``size_b``.

    A self-join on member is quadratic for frequent members such as exchanges, which appear in nearly every
    set. However, a qualifying pair still shares a member after each set excludes its ``min_overlap - 1``
    most frequent members. Only the remaining members generate candidate pairs, and the excluded members
    are checked for those candidates alone (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
    """
    memberships = materialize(memberships)
    with_frequency = lookup(
        memberships,
        aggregate_by_key(memberships, ["member"], sets="count(*)"),
        ["member"],
    )
    frequent_members = top_per_key(
        with_frequency, ["set_id"], ["sets DESC", "member"], min_overlap - 1, "rank"
    )
    set_stats = aggregate_by_key(memberships, ["set_id"], size="count(*)").join(
        aggregate_by_key(frequent_members, ["set_id"], aside="collect_list(member)"),
        "set_id",
        "left",
    )
    set_stats = materialize(
        derive_columns(set_stats, aside="coalesce(aside, array())").where(
            f"size >= {min_overlap}"
        )
    )

    prefix_members = lookup(
        with_frequency.where("sets > 1"), set_stats, ["set_id"]
    ).where("NOT array_contains(aside, member)")
    pairs = _count_candidate_pairs(prefix_members, sets_per_tile)
    for side in "ab":
        side_stats = set_stats.selectExpr(
            f"set_id AS set_{side}", f"size AS size_{side}", f"aside AS aside_{side}"
        )
        pairs = lookup(pairs, side_stats, [f"set_{side}"])

    pair_cols = ["set_a", "set_b", "size_a", "size_b", "proposed"]
    probe_expr = """inline_outer(concat(
        transform(aside_a, member -> struct(set_b AS set_id, member AS member)),
        transform(array_except(aside_b, aside_a), member -> struct(set_a AS set_id, member AS member))))"""
    membership_flags = derive_columns(memberships, found="true")
    probed = lookup(
        pairs.selectExpr(*pair_cols, probe_expr),
        membership_flags,
        ["set_id", "member"],
        "left",
    )
    overlaps = derive_columns(
        aggregate_by_key(probed, pair_cols, found="count(found)"),
        shared="proposed + found",
    )
    return overlaps.where(f"shared >= {min_overlap}").select(
        "set_a", "set_b", "shared", "size_a", "size_b"
    )


def _count_candidate_pairs(prefix_members: DataFrame, sets_per_tile: int) -> DataFrame:
    """Count the prefix members shared by each candidate pair.

    Each member's sets are hashed into tiles of about ``sets_per_tile``, with one row per tile pair,
    which bounds the work per row. Identical rows, such as those from the wallets in an airdrop,
    are exploded only once, and pair counts are partially aggregated map-side.
    """
    tiled = derive_columns(
        derive_columns(prefix_members, tiles=f"sets DIV {sets_per_tile} + 1"),
        tile="pmod(xxhash64(set_id), tiles)",
    )
    tiles = aggregate_by_key(
        tiled, ["member", "tiles", "tile"], ids="sort_array(collect_list(set_id))"
    )
    replicated_tiles = derive_columns(tiles, other="explode(sequence(0, tiles - 1))")
    tile_pairs = aggregate_by_key(
        derive_columns(
            replicated_tiles, low="least(tile, other)", high="greatest(tile, other)"
        ),
        ["member", "low", "high"],
        firsts="any_value(ids) FILTER (WHERE tile = low)",
        seconds="any_value(ids) FILTER (WHERE tile = high)",
    )
    candidates = (
        aggregate_by_key(
            derive_columns(tile_pairs, same_tile="low = high"),
            ["same_tile", "firsts", "seconds"],
            members="count(*)",
        )
        .selectExpr("same_tile", "members", "seconds", "explode(firsts) AS first")
        .selectExpr("same_tile", "members", "first", "explode(seconds) AS second")
        .where("NOT same_tile OR first < second")
        .selectExpr(
            "least(first, second) AS set_a",
            "greatest(first, second) AS set_b",
            "members",
        )
    )
    return aggregate_by_key(candidates, ["set_a", "set_b"], proposed="sum(members)")
