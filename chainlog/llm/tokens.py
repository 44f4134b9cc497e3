"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chainlog.llm.batches import (
    SLICE_BYTES,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    split_words,
)

MAX_REMEMBERED_BYTES = 40 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 1000
_WHITESPACE_PROBE = " It's  a\ttest,\r\n\nof 12 ways\x0bto\x0cspace words . "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_token_id``, and split into chunks of up to ``max_tokens``.

    Each output row has the ``doc_id``, the 0-based chunk index ``piece``, its ``start`` offset in the document,
    its ``length`` and its ``ids`` as little-endian 32-bit integers. A null or empty text yields one chunk with only
    the EOS token. Rows are encoded independently, even with a null or duplicate id; other columns are ignored.

    ``tokenizer_file`` is a ``tokenizers`` library file and need not exist on the executors. If the tokenizer is
    whitespace-insensitive, each worker process caches token ids per word, up to ``MAX_REMEMBERED_BYTES``.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = _encode_by_word if _is_whitespace_insensitive(tokenizer) else _encode_texts
    # Workers reuse a broadcast value across tasks, so the words they add to the cache persist too.
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(
            tokenizer=tokenizer,
            words=pa.array([], pa.string()),
            ids=pa.array([], _TOKEN_IDS_TYPE),
        )
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2 * SLICE_BYTES):
            ids, counts = encode(broadcast_cache.value, batch["text"])
            yield _build_chunk_batch(
                batch["doc_id"],
                np.insert(ids, np.cumsum(counts), eos_token_id),
                counts + 1,
                max_tokens,
            )

    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def _is_whitespace_insensitive(tokenizer: Tokenizer) -> bool:
    full_text_ids = tokenizer.encode(_WHITESPACE_PROBE, add_special_tokens=False).ids
    return (
        full_text_ids
        == _encode_words(tokenizer, _WHITESPACE_PROBE.split()).flatten().to_pylist()
    )


def _encode_texts(
    memory: SimpleNamespace, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all texts and the token count of each text."""
    ids = pa.array(
        [
            memory.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ],
        _TOKEN_IDS_TYPE,
    )
    return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(np.int64)


def _encode_by_word(
    memory: SimpleNamespace, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode like ``_encode_texts``, but tokenize only the words missing from this worker's cache."""
    words = split_words(texts)
    vocabulary = words.vocabulary.cast(pa.string())
    vocab_indices = pc.index_in(memory.words, vocabulary).fill_null(-1).to_numpy()
    cache_indices = np.full(len(vocabulary), -1)
    cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
        vocab_indices >= 0
    )
    new_words = vocabulary.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(memory.words) + np.arange(len(new_words))

    new_word_list = new_words.to_numpy(zero_copy_only=False).tolist()
    word_batches = (
        new_word_list[start : start + _WORDS_PER_CALL]
        for start in range(0, len(new_word_list), _WORDS_PER_CALL)
    )
    combined_ids = pa.concat_arrays(
        [
            memory.ids,
            *(_encode_words(memory.tokenizer, batch) for batch in word_batches),
        ]
    )
    if (
        combined_ids.nbytes + memory.words.nbytes + new_words.nbytes
        <= MAX_REMEMBERED_BYTES
    ):
        memory.words, memory.ids = (
            pa.concat_arrays([memory.words, new_words]),
            combined_ids,
        )
    ids = combined_ids.take(cache_indices)
    return ids.take(words.codes).flatten().to_numpy(), words.totals(
        ids.value_lengths().to_numpy()
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
    return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    )
    lengths = np.minimum(
        token_counts[doc_indices] - chunk_indices * max_tokens, max_tokens
    )
    byte_offsets = (4 * lengths_to_offsets(lengths)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_tokens,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
