"""Group postings, (document id, hash) pairs, by hash without creating a row per posting.

There is about one posting per word, and a row would be several times the size of the word, so postings are
shuffled in blocks: half of each hash selects a bucket, the other half is stored as its code, and ids are
delta-encoded. Only large blocks are efficient, so a task's fan-out is capped at ``MAX_FAN_OUT``. A corpus
with more buckets is partitioned in several rounds, each of which narrows the bucket range.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from chainlog.llm.batches import map_batches, run_starts, slice_batches
from chainlog.operators.groups import derive_columns, get_shuffle_partitions

BUCKET_POSTINGS = 1_000_000
MAX_FAN_OUT = 8192

# With fewer buckets, hash partitioning would leave some partitions empty and others heavily skewed.
_MIN_BUCKETS_PER_PARTITION = 4
_BLOCK_SCHEMA = "bucket BIGINT, gaps BINARY, homes BINARY, codes BINARY"

Extractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def bucket_postings(texts: DataFrame, extract: Extractor, postings: int) -> GroupedData:
    """Extract postings from batches of texts and group them by bucket, as blocks for ``unpack_postings``.

    ``extract`` returns a batch's document ids and hashes, and ``postings`` is the estimated total count.
    """
    target_buckets = max(
        postings / BUCKET_POSTINGS,
        _MIN_BUCKETS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession),
    )
    n_rounds = math.ceil(math.log(target_buckets, MAX_FAN_OUT))
    fan_out = math.ceil(target_buckets ** (1 / n_rounds))
    n_buckets, *spans = (fan_out**power for power in range(n_rounds, -1, -1))

    def pack_initial_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, hashes in map(extract, slice_batches(batches)):
            bucket_ids = (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(
                32
            )
            yield from _pack_postings(
                doc_ids,
                bucket_ids.astype(np.uint32),
                hashes.astype(np.uint32),
                spans[0],
            ).to_batches()

    blocks = map_batches(texts, pack_initial_blocks, _BLOCK_SCHEMA)
    for span, next_span in pairwise(spans):
        salted_groups = derive_columns(
            blocks, portion=f"pmod(xxhash64(gaps, codes), {span})"
        ).groupBy("bucket", "portion")
        blocks = salted_groups.applyInArrow(_make_repacker(next_span), _BLOCK_SCHEMA)
    return blocks.groupBy("bucket")


def unpack_postings(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode ``blocks`` into the document id, final bucket id and hash code of each posting."""
    codec, decoded = pa.Codec("zstd"), []
    for deltas, bucket_ids, codes in zip(
        *(blocks[name].to_pylist() for name in ("gaps", "homes", "codes")), strict=True
    ):
        doc_ids = np.frombuffer(
            codec.decompress(deltas, 2 * len(codes), asbytes=True), np.int64
        ).cumsum()
        bucket_ids = codec.decompress(bucket_ids, len(codes), asbytes=True)
        decoded.append(
            (
                doc_ids,
                np.frombuffer(bucket_ids, np.uint32),
                np.frombuffer(codes, np.uint32),
            )
        )
    return tuple(map(np.concatenate, zip(*decoded, strict=True)))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of 32-bit keys several times faster by sorting packed (key, index) values."""
    packed = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    return np.sort(packed).astype(np.uint32)


def _make_repacker(span: int) -> Callable[[pa.Table], pa.Table]:
    def repack(blocks: pa.Table) -> pa.Table:
        return _pack_postings(*unpack_postings(blocks), span)

    return repack


def _pack_postings(
    owners: np.ndarray, homes: np.ndarray, codes: np.ndarray, span: int
) -> pa.Table:
    """Encode one block per range of ``span`` buckets. ``owners`` are document ids and ``homes`` final bucket ids."""
    order = np.argsort(owners, kind="stable")
    order = order[stable_argsort(homes[order] // span)]
    owners, homes, codes = owners[order], homes[order], codes[order]
    starts = run_starts(homes // span)
    blocks = [slice(*bounds) for bounds in pairwise([*starts, len(homes)])]
    compress = partial(pa.Codec("zstd").compress, asbytes=True)
    return pa.table(
        {
            "bucket": pa.array(homes[starts] // span, pa.int64()),
            "gaps": pa.array(
                [compress(np.diff(owners[block], prepend=0)) for block in blocks],
                pa.binary(),
            ),
            "homes": pa.array(
                [compress(homes[block]) for block in blocks], pa.binary()
            ),
            "codes": pa.array(
                [codes[block].tobytes() for block in blocks], pa.binary()
            ),
        }
    )
