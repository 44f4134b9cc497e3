"""Approximate nearest neighbour search by Euclidean distance, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and the bucket count scales with the data. A query probes its most
likely buckets, where each task computes exact distances and emits only the top candidates. The hash depends
only on direction and its selectivity varies with the data, so the number of probes is tuned on a sample
of the queries to reach the target recall against brute-force search.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from chainlog.llm.batches import run_starts
from chainlog.llm.cross_polytope import CrossPolytopeHash
from chainlog.operators.groups import (
    derive_columns,
    first_per_key,
    lookup,
    aggregate_by_key,
    top_per_key,
)
from chainlog.workspace import materialize, materialize_measured

BUCKET_VECTORS = 512
CELL_VECTORS = 2048
TUNING_QUERIES = 200

_MIN_TABLE_BITS = 5
_BLOCK_VALUES = 1 << 16
_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index: materialized ``entries`` (``vec_id``, ``embedding``, ``buckets``) and their hash functions."""

    entries: DataFrame
    hashing: CrossPolytopeHash


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id,
    and returns fewer than ``k`` rows only if there are too few other vectors. The score is the exact distance in
    double precision. Ranks start at 1, with ties broken by the smaller id. Shorter vectors are zero-padded.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or non-finite
    component. For duplicate ids, the nearest vector is used, and the first query in sort order.
    The result is empty if either input is empty.
    """
    index = build_index(vectors)
    probes, achieved_recall = tune_probes(index, queries, k, recall)
    _log.info(
        "%d probes in each table reach a recall of %.3f on the sampled queries",
        probes,
        achieved_recall,
    )
    return search(index, queries, k, probes)


def build_index(
    vectors: DataFrame,
    tables: int = 8,
    bucket_vectors: int = BUCKET_VECTORS,
    seed: int = 0,
) -> VectorIndex:
    """Index valid vectors in ``tables`` hash tables, sized to average at most ``bucket_vectors`` per bucket."""
    valid_vectors = _filter_valid_vectors(vectors)
    count, dimensions = valid_vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    bits = max((count // bucket_vectors).bit_length(), _MIN_TABLE_BITS)
    hasher = CrossPolytopeHash.draw(dimensions, tables, bits, seed)
    return VectorIndex(
        materialize(valid_vectors.withColumn("buckets", _assign_buckets(hasher, 1))),
        hasher,
    )


def tune_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = TUNING_QUERIES,
) -> tuple[int, float]:
    """Return the minimum number of probes per table that reaches ``recall``, and the recall achieved.

    Recall is measured on at most ``sample_size`` queries, with ground truth from one full scan of the index.
    """
    sample = (
        _deduplicate_queries(queries)
        .orderBy(xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(sample, pa.table(batch), k).to_batches()

    ground_truth = _select_top_k(
        index.entries.drop("buckets").mapInArrow(brute_force_search, _MATCH_SCHEMA), k
    )
    neighbours = index.entries.join(broadcast(ground_truth), "vec_id")
    neighbours = aggregate_by_key(
        neighbours, ["query_id", "vec_id"], buckets="min(buckets)"
    ).toArrow()
    if not len(neighbours):
        return 1, 1.0
    query_ids = neighbours["query_id"].to_numpy()
    buckets = _to_padded_matrix(neighbours["buckets"], dtype=np.int64)
    sampled = zip(
        sample["vec_id"].to_numpy(), _to_padded_matrix(sample["embedding"]), strict=True
    )
    required_probes = np.concatenate(
        [
            _count_required_probes(
                index.hashing, vector, buckets[query_ids == query_id]
            )
            for query_id, vector in sampled
        ]
    )
    probes = int(np.quantile(required_probes, recall, method="inverted_cdf"))
    return probes, float(np.mean(required_probes <= probes))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    cell_vectors: int = CELL_VECTORS,
) -> DataFrame:
    """Search as in ``nearest_neighbours``, starting at ``probes`` and retrying with more if under ``k`` matches."""
    pending = _deduplicate_queries(queries)
    results = []
    while True:
        probes = min(probes, index.hashing.table_size)
        pending = materialize(
            pending.withColumn("buckets", _assign_buckets(index.hashing, probes))
        )
        matches = materialize(
            _select_top_k(_search_buckets(index.entries, pending, k, cell_vectors), k)
        )
        completed_ids = matches.where(f"rank = {k}").select("query_id")
        pending = pending.join(
            completed_ids.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti"
        )
        if probes == index.hashing.table_size or pending.isEmpty():
            return reduce(DataFrame.unionByName, results, matches)
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        probes *= 4


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, value -> abs(value) < double('inf')) AND exists(embedding, value -> value != 0)"
    return vectors.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {is_valid}"
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return first_per_key(_filter_valid_vectors(queries), ["vec_id"], ["embedding"])


def _assign_buckets(hasher: CrossPolytopeHash, probes: int) -> Column:
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        buckets = hasher.buckets(_to_padded_matrix(pa.chunked_array([vectors])), probes)
        return pa.FixedSizeListArray.from_arrays(buckets.ravel(), buckets[0].size).cast(
            pa.list_(pa.int64())
        )

    return arrow_udf(hash_vectors, "ARRAY<BIGINT>")("embedding")


def _count_required_probes(
    hasher: CrossPolytopeHash, query: np.ndarray, neighbour_buckets: np.ndarray
) -> np.ndarray:
    """Count the probes per table that ``query`` needs to find each neighbour, one per row of ``neighbour_buckets``."""
    probes = 1
    while True:
        probes = min(16 * probes, hasher.table_size)
        hits = (
            hasher.buckets(query[None], probes) == neighbour_buckets[:, :, None]
        ).any(axis=1)
        if hits.any(axis=1).all():
            return hits.argmax(axis=1) + 1


def _search_buckets(
    entries: DataFrame, queries: DataFrame, k: int, cell_vectors: int
) -> DataFrame:
    """Return each query's top candidates from every bucket it probes.

    Skewed buckets are salted into a grid of cells: entries are hashed to rows and queries to columns,
    and each side is replicated along the other axis.
    """
    entry_buckets, query_buckets = (
        derive_columns(df, bucket="explode(buckets)").drop("buckets")
        for df in (entries, queries)
    )
    bucket_members = entry_buckets.selectExpr("bucket", "false AS asks").union(
        query_buckets.selectExpr("bucket", "true AS asks")
    )
    grids = aggregate_by_key(
        bucket_members,
        ["bucket"],
        rows=f"greatest(ceil(count_if(NOT asks) / {cell_vectors}), 1)",
        columns=f"greatest(ceil(count_if(asks) / {cell_vectors}), 1)",
    )
    grids, skew_metrics = materialize_measured(
        grids.where("rows * columns > 1"), buckets="count(*)"
    )

    def assign_cells(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        if not skew_metrics["buckets"]:
            return derive_columns(df, row="0L", column="0L")
        cell_exprs = {
            salt_axis: f"pmod(xxhash64(vec_id), coalesce({salt_axis}s, 1))",
            replica_axis: f"explode(sequence(0, coalesce({replica_axis}s, 1) - 1))",
        }
        return derive_columns(lookup(df, grids, ["bucket"], "left"), **cell_exprs).drop(
            "rows", "columns"
        )

    def rerank(cell_queries: pa.Table, cell_entries: pa.Table) -> pa.Table:
        return _rerank(cell_queries, cell_entries, k)

    cell_keys = ("bucket", "row", "column")
    cogrouped = (
        assign_cells(query_buckets, "column", "row")
        .groupBy(*cell_keys)
        .cogroup(assign_cells(entry_buckets, "row", "column").groupBy(*cell_keys))
    )
    return cogrouped.applyInArrow(rerank, _MATCH_SCHEMA)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = aggregate_by_key(matches, ["query_id", "vec_id"], score="min(score)")
    ranked = top_per_key(deduplicated, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _rerank(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Rank entries by exact distance and return enough candidates to cover each query's top ``k``."""
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    if not len(queries) or not len(entries):
        return pa.table(
            {"query_id": query_ids[:0], "vec_id": entry_ids[:0], "score": np.empty(0)}
        )
    query_vectors, entry_vectors = _to_padded_matrix(
        queries["embedding"]
    ), _to_padded_matrix(entries["embedding"])
    dimensions = max(query_vectors.shape[1], entry_vectors.shape[1])
    query_vectors, entry_vectors = (
        np.pad(matrix, [(0, 0), (0, dimensions - matrix.shape[1])])
        for matrix in (query_vectors, entry_vectors)
    )
    # Over-fetch so that self-matches and duplicate ids cannot displace other neighbours.
    limit = k + 1 + len(entry_ids) - len(np.unique(entry_ids))
    eligible = _limit_duplicate_vectors(entry_vectors, entry_ids, limit)
    entry_ids, entry_vectors = entry_ids[eligible], entry_vectors[eligible]

    query_idx, entry_idx = np.nonzero(
        _select_candidates(query_vectors, entry_vectors, limit)
        & (query_ids[:, None] != entry_ids)
    )
    blocks = np.array_split(
        np.arange(len(entry_idx)), len(entry_idx) * dimensions // _BLOCK_VALUES + 1
    )
    scores = np.concatenate(
        [
            np.linalg.norm(
                entry_vectors[entry_idx[block]] - query_vectors[query_idx[block]],
                axis=1,
            )
            for block in blocks
        ]
    )
    order = np.lexsort((entry_ids[entry_idx], scores, query_idx))
    top_idx = order[_positions_in_runs(query_idx[order]) < limit]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_idx]],
            "vec_id": entry_ids[entry_idx[top_idx]],
            "score": scores[top_idx],
        }
    )


def _limit_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, limit: int
) -> np.ndarray:
    """Return the row indices of the ``limit`` smallest ids per distinct vector. Larger ids lose every tie-break."""
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    return order[_positions_in_runs(group_ids[order]) < limit]


def _select_candidates(
    query_vectors: np.ndarray, entry_vectors: np.ndarray, limit: int
) -> np.ndarray:
    """Return a mask of each query's ``limit`` nearest entries from one matrix product, allowing for rounding error."""
    squared_norms = (entry_vectors**2).sum(axis=1)
    kth = min(limit, len(entry_vectors)) - 1
    estimates = squared_norms - 2 * query_vectors @ entry_vectors.T
    tolerance = 1e-12 * (squared_norms.max() + (query_vectors**2).sum(axis=1))
    return (
        estimates <= (np.partition(estimates, kth, axis=1)[:, kth] + tolerance)[:, None]
    )


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    starts = run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def _to_padded_matrix(lists: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with one row per list."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix
