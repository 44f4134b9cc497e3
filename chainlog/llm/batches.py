"""Executor-side text processing on Arrow and NumPy arrays, in slices of a few megabytes to bound memory use."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of ``text``. Null texts become empty."""
    for batch in batches:
        text_index = batch.schema.get_field_index("text")
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        target_bytes = offsets[-1] // max(round(offsets[-1] / size), 1) + 1
        for start, end in pairwise(
            [*run_starts(offsets[1:] // target_bytes), len(batch)]
        ):
            chunk = batch.slice(start, end - start)
            yield chunk.set_column(text_index, "text", chunk["text"].fill_null(""))
            # Arrow's allocator would otherwise retain the slice's memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def map_batches(
    docs: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to documents with a bounded Arrow batch size."""
    _limit_batch_bytes(docs)
    return docs.mapInArrow(func, schema)


def map_text(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. It receives one slice at a time, with no nulls."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in slice_batches([pa.record_batch({"text": texts})])
            ]
        )

    _limit_batch_bytes(docs)
    return arrow_udf(apply, result_type)("text")


def _limit_batch_bytes(docs: DataFrame) -> None:
    """Cap Arrow batches at twice the slice size, unless the session already sets a limit.

    Spark's default allows batches of tens of megabytes, and an executor holds several copies off-heap.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded words or lines. The terms of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over each text's terms."""
        return segment_sums(values[self.codes], self.offsets)

    def spelling(self, encode: Callable[[str], int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary's encoded characters, with a space around each entry, and the offsets of those spaces."""
        joined = " ".join(["", *self.vocabulary.to_numpy(zero_copy_only=False), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lookup_table = np.bincount(code_points).astype(np.uint32)
        unique_code_points = np.flatnonzero(lookup_table)
        lookup_table[unique_code_points] = [
            encode(chr(code_point)) for code_point in unique_code_points
        ]
        return lookup_table[code_points], lengths_to_offsets(
            pc.utf8_length(self.vocabulary).to_numpy() + 1
        )


def split_words(texts: pa.Array) -> Terms:
    """Split texts into words on ASCII whitespace."""
    return _encode_non_empty_terms(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Terms:
    """Split texts into non-empty lines."""
    return _encode_non_empty_terms(pc.split_pattern(texts, "\n"))


def _encode_non_empty_terms(term_lists: pa.ListArray) -> Terms:
    encoded = term_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = codes != encoded.dictionary.index("").as_py()
    return Terms(
        encoded.dictionary,
        codes[non_empty],
        lengths_to_offsets(non_empty)[term_lists.offsets.to_numpy()],
    )
