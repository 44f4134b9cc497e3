"""Near-duplicate detection with an exact Jaccard self-join on word shingles, using prefix trees.

1. Exact deduplication: documents with identical shingle sets are linked to the smallest id, which represents them.
2. Prefix filtering: shingles are ordered globally by ascending frequency. For two similar sets, the suffix
   starting at their first shared shingle covers at least ``threshold`` of each set, so a document is only routed
   to the anchors (blocking keys) of its prefix. Most documents have no shared shingle in their prefix and are
   pruned. Near duplicates share a few anchors, so they are shuffled a few times rather than once per shingle.
3. Verification: each anchor's documents are joined with a prefix tree, in tiles of bounded size. An oversized
   anchor is hash-partitioned into tiles twice, independently, which connects a duplicate cluster in linear time.
   Documents still outside the anchor's largest component are then joined with all its other documents.

The components are exact, even though comparisons between already connected documents are skipped.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast

from chainlog.graph.forests import connected_components
from chainlog.llm.expressions import unwrap_rows, wrap_rows
from chainlog.llm.prefix_tree import merge_similar, iter_similar_sets
from chainlog.llm.shingles import (
    find_hot_shingles,
    profile_sets,
    count_shared_shingles,
    build_shingle_sets,
)
from chainlog.operators.groups import (
    MAX_BROADCAST_HASHES,
    derive_columns,
    first_per_key,
    salted_lookup,
    aggregate_by_key,
)
from chainlog.workspace import materialize, materialize_measured

TILE_DOCUMENTS = 500
HOT_DOCUMENTS = 100_000

# Broadcasting this many document-to-tile assignments takes a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# When sizing tiles, a long document counts as one document per this many shingles.
_SHINGLES_PER_DOCUMENT = 1000
_DOCUMENT_WEIGHT = f"greatest(n_shingles / {_SHINGLES_PER_DOCUMENT}, 1)"


class ShingleJoin:
    """Jaccard similarity self-join over a corpus. The constructor eagerly reads the corpus and finds candidates.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles, compared
    by 64-bit hashes, is at least ``threshold``. ``tile_documents`` and ``hot_documents`` only affect performance.

    Texts are never truncated. Null texts and texts without words have empty sets and are never linked, nor are
    rows with a null id. Rows with the same id share the links of all their texts. Empty input produces
    empty output, and other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.75,
        tile_documents: int = TILE_DOCUMENTS,
        hot_documents: int = HOT_DOCUMENTS,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._width = width
        self._ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._tile_documents = tile_documents
        texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
        self._texts = texts.where("doc_id IS NOT NULL")
        self._profiles, corpus_metrics = materialize_measured(
            profile_sets(texts, width), postings="sum(n_shingles)"
        )

        valid_profiles = self._profiles.where("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = aggregate_by_key(
            valid_profiles,
            ["digest"],
            first="min(doc_id)",
            n_shingles="min(n_shingles)",
            rows="count(*)",
        )
        representatives = materialize(representatives)
        self._copies = salted_lookup(
            valid_profiles,
            representatives.where("rows > 1").select("digest", "first"),
            ["digest"],
            "doc_id",
        )

        shared_shingles = count_shared_shingles(
            self._texts,
            width,
            corpus_metrics["postings"] or 0,
            find_hot_shingles(valid_profiles, hot_documents),
        )
        members = _group_by_anchor(
            shared_shingles, representatives, self._ratio, tile_documents
        )
        self._members, self._routed = materialize_measured(
            members,
            rows="count(*)",
            crowded="count_if(chunks > 1)",
            chunks="coalesce(sum(chunks), 0)",
        )

    def copies(self) -> DataFrame:
        """Return each ``doc_id`` with a duplicate shingle set, and the smallest id with that set as ``first``."""
        return self._copies.where("doc_id != first").select("doc_id", "first")

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        edges = self._spanning_links(
            _assign_initial_tiles(self._members),
            self._routed["rows"] + self._routed["crowded"],
        )
        components = connected_components(
            edges.union(self.copies().select("first", "doc_id"))
        )
        if self._routed["crowded"]:
            skewed_members = materialize(
                _with_component_labels(self._members.where("chunks > 1"), components)
            )
            tiles = _assign_remaining_tiles(skewed_members, self._tile_documents)
            tiles, tile_metrics = materialize_measured(tiles, places="sum(size(tiles))")
            if tile_metrics["places"]:
                known_edges = components.where("component != node").select(
                    "component", "node"
                )
                components = connected_components(
                    self._spanning_links(tiles, tile_metrics["places"]).union(
                        known_edges
                    )
                )
        return _with_component_labels(self._profiles, components).selectExpr(
            "doc_id", "n_shingles", "label AS component_id"
        )

    def links(self) -> DataFrame:
        """Return all similar pairs ``low < high`` with their ``similarity``, excluding documents in ``copies``.

        The output is quadratic in cluster size, so use ``groups`` for corpora with large near-duplicate clusters.
        """
        width, threshold = self._width, self._ratio

        def find_similar_pairs(tile: pa.Table) -> pa.Table:
            ids = tile["label"].to_numpy()
            pairs = [(ids[:0], ids[:0], np.empty(0))]
            for index, matches, similarities in iter_similar_sets(
                build_shingle_sets(tile["text"], width), ids, threshold
            ):
                pairs.append(
                    (
                        np.minimum(ids[index], ids[matches]),
                        np.maximum(ids[index], ids[matches]),
                        similarities,
                    )
                )
            return pa.table(
                list(map(np.concatenate, zip(*pairs, strict=True))),
                ["low", "high", "similarity"],
            )

        chunked = derive_columns(
            self._members,
            label="doc_id",
            chunk="pmod(xxhash64(doc_id), chunks)",
            partners="chunks",
        )
        tiles = self._tiles(_assign_chunk_pairs(chunked), self._routed["chunks"])
        edges = tiles.applyInArrow(
            find_similar_pairs, "low BIGINT, high BIGINT, similarity DOUBLE"
        )
        return aggregate_by_key(edges, ["low", "high"], similarity="max(similarity)")

    def _spanning_links(self, members: DataFrame, num_assignments: int) -> DataFrame:
        """Return edges ``low < high`` connecting the labels of similar documents in a tile, at most one per document."""
        width, threshold = self._width, self._ratio

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            labels = tile["label"].to_numpy()
            merged = merge_similar(
                build_shingle_sets(tile["text"], width), labels, threshold
            )
            return pa.table(
                {"low": merged[merged != labels], "high": labels[merged != labels]}
            )

        return self._tiles(members, num_assignments).applyInArrow(
            find_spanning_edges, "low BIGINT, high BIGINT"
        )

    def _tiles(self, members: DataFrame, num_assignments: int) -> GroupedData:
        """Group the members' ``label`` and ``text`` by tile, using a broadcast join if ``num_assignments`` is small."""
        member_texts = self._texts.join(
            broadcast(members) if num_assignments <= MAX_BROADCAST_ROWS else members,
            "doc_id",
        )
        return member_texts.selectExpr(
            "anchor", "inline(tiles)", "label", "text"
        ).groupBy("anchor", "one", "other")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each near-duplicate cluster and preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    clusters = ShingleJoin(docs, width, threshold).groups().where("doc_id IS NOT NULL")
    id_stats = aggregate_by_key(
        clusters, ["doc_id"], leads="min(component_id) = doc_id", rows="count(*)"
    )
    duplicate_ids, metrics = materialize_measured(
        id_stats.where("rows > 1 OR NOT leads"),
        ids="count(*)",
        leading="count_if(leads)",
    )
    if metrics["ids"] <= MAX_BROADCAST_HASHES:
        duplicate_ids = broadcast(duplicate_ids)
    wrapped = wrap_rows(docs, doc_id="CAST(doc_id AS BIGINT)")
    deduplicated = wrapped.join(duplicate_ids, "doc_id", "left_anti")
    if metrics["leading"]:
        repeated_representatives = wrapped.join(
            duplicate_ids.where("leads"), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            first_per_key(repeated_representatives, ["doc_id"], ["row.text NULLS LAST"])
        )
    return unwrap_rows(deduplicated)


def _group_by_anchor(
    shared_shingles: DataFrame,
    representatives: DataFrame,
    threshold: Fraction,
    tile_documents: int,
) -> DataFrame:
    """Return the candidate documents for each ``anchor`` and the number of ``chunks`` needed to hold them.

    A document is pruned if its suffix is too short to reach the threshold even against the anchor's smallest set.
    This avoids comparing pages that only have one long passage in common.
    """
    set_sizes = aggregate_by_key(
        representatives.withColumnRenamed("first", "doc_id"),
        ["doc_id"],
        n_shingles="min(n_shingles)",
    )
    suffix_size_expr = (
        "sum(shingles) OVER (PARTITION BY doc_id ORDER BY frequency DESC, anchor DESC)"
    )
    with_suffix_sizes = derive_columns(
        shared_shingles.join(set_sizes, "doc_id"), to_come=suffix_size_expr
    )
    prefixes = with_suffix_sizes.where(
        f"to_come * {threshold.denominator} >= n_shingles * {threshold.numerator}"
    )
    candidates = materialize(
        aggregate_by_key(
            prefixes, ["doc_id", "n_shingles", "anchor"], to_come="max(to_come)"
        )
    )
    with_min_size = salted_lookup(
        candidates,
        aggregate_by_key(candidates, ["anchor"], smallest="min(n_shingles)"),
        ["anchor"],
        "doc_id",
    )
    min_union_expr = "(n_shingles + smallest - to_come)"
    candidates = materialize(
        with_min_size.where(
            f"to_come * {threshold.denominator} >= {min_union_expr} * {threshold.numerator}"
        )
    )
    anchor_stats = aggregate_by_key(
        candidates,
        ["anchor"],
        members="count(*)",
        chunks=_chunk_count_expr("true", tile_documents),
    )
    return salted_lookup(
        candidates,
        anchor_stats.where("members > 1").drop("members"),
        ["anchor"],
        "doc_id",
    )


def _chunk_count_expr(condition: str, tile_documents: int) -> str:
    return f"ceil(sum(if({condition}, ceil({_DOCUMENT_WEIGHT}), 0)) / {tile_documents})"


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign a single tile to anchors that fit in one, and partition larger anchors by two independent hashes."""
    tile_expr = (
        "struct(deal AS one, pmod(xxhash64(deal, anchor, doc_id), chunks) AS other)"
    )
    tiles_expr = (
        f"transform(sequence(1, least(chunks, 2)), deal -> {tile_expr}) AS tiles"
    )
    return members.selectExpr("anchor", "doc_id", "doc_id AS label", tiles_expr)


def _assign_remaining_tiles(members: DataFrame, tile_documents: int) -> DataFrame:
    """Pair each chunk of documents outside an anchor's largest component with every chunk of that anchor."""
    component_sizes = aggregate_by_key(members, ["anchor", "label"], size="count(*)")
    largest_components = aggregate_by_key(
        component_sizes, ["anchor"], core="max(struct(size, label)).label"
    )
    flagged = derive_columns(
        salted_lookup(members, largest_components, ["anchor"], "doc_id"),
        stray="label != core",
    )
    flagged = materialize(
        flagged.select("anchor", "doc_id", "n_shingles", "label", "stray")
    )
    chunk_counts = aggregate_by_key(
        flagged,
        ["anchor"],
        strays=_chunk_count_expr("stray", tile_documents),
        others=_chunk_count_expr("NOT stray", tile_documents),
    )
    chunked = derive_columns(
        salted_lookup(flagged, chunk_counts.where("strays > 0"), ["anchor"], "doc_id"),
        chunk="if(stray, pmod(xxhash64(doc_id), strays), strays + pmod(xxhash64(doc_id), others))",
        partners="strays + if(stray, others, 0)",
    )
    return _assign_chunk_pairs(chunked)


def _assign_chunk_pairs(chunked: DataFrame) -> DataFrame:
    """Assign each document to the tiles that pair its ``chunk`` with the first ``partners`` chunks of its anchor."""
    tile_expr = (
        "struct(least(chunk, partner) AS one, greatest(chunk, partner) AS other)"
    )
    tiles_expr = f"transform(sequence(0, partners - 1), partner -> {tile_expr})"
    return chunked.selectExpr("anchor", "doc_id", "label", f"{tiles_expr} AS tiles")


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's component id as ``label``, defaulting to its own ``doc_id``."""
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return derive_columns(joined, label="coalesce(component, doc_id)").drop("component")
