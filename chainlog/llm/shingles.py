"""Word shingling and the global shingle ordering used by the Jaccard join.

Shingles are ordered by document ``frequency`` and then by ``anchor``, the smallest id of a document that
contains them. Both are computed over the whole corpus. Most shingles occur once, so to keep counting
cheap, postings are shuffled in packed blocks at just over four bytes each, and only shared shingles
are returned. Shingles whose truncated hashes collide are counted as one. This changes their
position in the ordering, but the join result is the same for any ordering.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from chainlog.llm.batches import (
    map_batches,
    lengths_to_offsets,
    run_starts,
    slice_batches,
)
from chainlog.llm.postings import bucket_postings, stable_argsort, unpack_postings
from chainlog.operators.groups import aggregate_by_key
from chainlog.workspace import materialize

MAX_HOT_SHINGLES = 1_000_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SAMPLING_INTERVAL = 1024


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words forms a single shingle, and a text with no words has none.
    """
    sets = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingles = word_hashes[: max(len(word_hashes) - width + 1, 1)].copy()
        for shift in range(1, min(width, len(word_hashes))):
            shingles *= _HASH_MULTIPLIER
            shingles += word_hashes[shift : shift + len(shingles)]
        shingles.sort()
        sets.append(shingles[run_starts(shingles)])
    return sets


def profile_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's ``n_shingles``, 128-bit set ``digest`` and ``gauge`` sample for ``find_hot_shingles``."""
    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, gauge ARRAY<BIGINT>"
    return map_batches(texts, partial(_profile_batches, width=width), schema)


def find_hot_shingles(profiles: DataFrame, min_frequency: int) -> np.ndarray:
    """Return shingles estimated to occur in at least ``min_frequency`` documents, from a ~0.1% sample of postings.

    The estimate only selects the counting strategy. All of a shingle's postings are counted either way.
    """
    sample_counts = aggregate_by_key(
        profiles.selectExpr("explode(gauge) AS shingle"), ["shingle"], seen="count(*)"
    )
    hot = sample_counts.where(
        f"seen * {_SAMPLING_INTERVAL} >= {min_frequency}"
    ).orderBy(desc("seen"), "shingle")
    return hot.limit(MAX_HOT_SHINGLES).toArrow()["shingle"].to_numpy().view(np.uint64)


def count_shared_shingles(
    texts: DataFrame, width: int, n_postings: int, hot: np.ndarray
) -> DataFrame:
    """Count each document's ``shingles`` by ``frequency`` (above 1) and ``anchor``. A count may span several rows.

    ``n_postings`` is the total number of postings in the corpus. The ``hot`` shingles would skew their buckets,
    so they are pre-aggregated map-side and their counts, one row per shingle, are broadcast.
    """
    hot = np.sort(hot)
    buckets = bucket_postings(
        texts, partial(_extract_cold_postings, width=width, hot=hot), n_postings
    )
    cold_counts = buckets.applyInArrow(
        _count_bucket, "doc_id BIGINT, frequency BIGINT, anchor BIGINT, shingles BIGINT"
    )
    if not len(hot):
        return cold_counts
    hot_postings = map_batches(
        texts,
        partial(_extract_hot_postings, width=width, hot=hot),
        "doc_id BIGINT, shingle BIGINT",
    )
    hot_postings = materialize(hot_postings)
    hot_frequencies = aggregate_by_key(
        hot_postings, ["shingle"], frequency="count(*)", anchor="min(doc_id)"
    )
    shared_postings = hot_postings.join(broadcast(hot_frequencies), "shingle").where(
        "frequency > 1"
    )
    return cold_counts.unionByName(
        aggregate_by_key(
            shared_postings, ["doc_id", "frequency", "anchor"], shingles="count(*)"
        )
    )


def _flatten_to_postings(
    part: pa.RecordBatch, sets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = np.repeat(
        part["doc_id"].fill_null(0).to_numpy(), [len(shingles) for shingles in sets]
    )
    return doc_ids, np.concatenate(sets)


def _isin_sorted(shingles: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(shingles), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, shingles), mode="clip")
        == shingles
    )


def _profile_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        sizes = np.array([len(shingles) for shingles in sets])
        doc_ids, shingles = _flatten_to_postings(batch, sets)
        is_sampled = (
            shingles ^ doc_ids.view(np.uint64)
        ) * _HASH_MULTIPLIER < 2**64 // _SAMPLING_INTERVAL
        samples = pa.ListArray.from_arrays(
            lengths_to_offsets(is_sampled)[lengths_to_offsets(sizes)],
            shingles[is_sampled].view(np.int64),
        )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": digests,
                "gauge": samples,
            }
        )


def _extract_hot_postings(
    batches: Iterator[pa.RecordBatch], width: int, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        doc_ids, shingles = _flatten_to_postings(
            batch, build_shingle_sets(batch["text"], width)
        )
        is_hot = _isin_sorted(shingles, hot)
        yield pa.record_batch(
            {"doc_id": doc_ids[is_hot], "shingle": shingles[is_hot].view(np.int64)}
        )


def _extract_cold_postings(
    part: pa.RecordBatch, width: int, hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    doc_ids, shingles = _flatten_to_postings(
        part, build_shingle_sets(part["text"], width)
    )
    is_cold = ~_isin_sorted(shingles, hot)
    return doc_ids[is_cold], shingles[is_cold]


def _count_bucket(blocks: pa.Table) -> pa.Table:
    doc_ids, _, codes = unpack_postings(blocks)
    order = stable_argsort(codes)
    doc_ids = doc_ids[order]
    starts = run_starts(codes[order])
    counts = np.diff(starts, append=len(codes))
    is_shared = counts > 1
    postings = {
        "doc_id": doc_ids[np.repeat(is_shared, counts)],
        "frequency": np.repeat(counts[is_shared], counts[is_shared]),
        "anchor": np.repeat(
            np.minimum.reduceat(doc_ids, starts)[is_shared], counts[is_shared]
        ),
    }
    aggregated = (
        pa.table(postings)
        .group_by(list(postings), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return aggregated.rename_columns({"count_all": "shingles"})
