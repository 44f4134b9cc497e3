"""Tests that sequence packing preserves token IDs, respects all limits, and leaves little unused capacity."""

from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from chainlog.llm import jobs, tokens
from chainlog.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from chainlog.llm.tokens import tokenize_into_chunks, tokenizer_path
from tests.brute_force.basics import group_by
from tests.llm.corpus import (
    create_df_with_colliding_columns,
    make_document,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import (
    assert_df_rows_equal,
    assert_rows_equal,
    collect_records,
    collect_tuples,
)


def compute_reference_pieces(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for row in rows:
        token_ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            yield row["doc_id"], piece_index, start, len(
                token_ids[start : start + max_tokens]
            ), token_ids[start : start + max_tokens].tobytes()


def count_sequences(packed_df, limits):
    sequences = group_by(
        collect_records(packed_df.select("sequence_id", "offset", "length")),
        lambda row: row.sequence_id,
    )
    for pieces in sequences.values():
        offsets, lengths = np.array(
            sorted((row.offset, row.length) for row in pieces)
        ).T
        assert offsets.tolist() == [0, *lengths.cumsum()[:-1]]
        assert (
            np.array([lengths.sum(), len(lengths), (lengths**2).sum()])
            <= limits.capacities
        ).all()
    return len(sequences)


def create_pieces_df(spark, lengths):
    return spark.createDataFrame(
        [(7, 0, length) for length in lengths],
        "doc_id BIGINT, piece INT, length BIGINT",
    )


def test_sample_corpus_packs_efficiently_and_preserves_token_ids(spark, corpus):
    packed_df = jobs.packed_sequences(spark, corpus.folder)
    expected = [
        (*metadata, crc32(token_bytes))
        for *metadata, token_bytes in compute_reference_pieces(
            corpus.documents, jobs.TOKENIZER, 4096
        )
    ]
    assert_df_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_sequences(packed_df, jobs.SEQUENCE_LIMITS)
        <= 1.01 * sum(row[3] for row in expected) / 4096 + 1
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    rows = [
        *make_edge_case_documents(),
        make_document(1, "a<|endoftext|> it's ΟΔΟΣ 's　x"),
    ]
    limits = SequenceLimits(tokens=500)
    packed_df = pack_pieces(
        tokenize_into_chunks(
            create_df_with_colliding_columns(spark, rows),
            tokenizer_path(name),
            1,
            limits.tokens,
        ),
        limits,
    )
    expected = list(compute_reference_pieces(rows, name, limits.tokens))
    assert_df_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    unpacked = [
        (doc_id, token_ids.tobytes())
        for row in collect_records(assemble_sequences(packed_df))
        for doc_id, token_ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    ]
    assert_rows_equal(unpacked, [(row[0], row[-1]) for row in expected])


@pytest.mark.parametrize("remembered", [0, 20_000])
def test_full_word_cache_does_not_change_token_ids(spark, monkeypatch, remembered):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", remembered)
    monkeypatch.setattr(tokens, "SLICE_BYTES", 1000)
    rows = [make_document(i, generate_text(i)) for i in range(60)]
    pieces_df = tokenize_into_chunks(
        frame(spark, rows).coalesce(1), tokenizer_path(jobs.TOKENIZER), 1, 64
    )
    assert_df_rows_equal(pieces_df, compute_reference_pieces(rows, jobs.TOKENIZER, 64))


def test_best_fit_selects_fullest_sequence_within_all_limits():
    def assign_sequences(lengths, **limits):
        return pack_best_fit(np.array(lengths), SequenceLimits(tokens=10, **limits))[
            0
        ].tolist()

    assert assign_sequences([6, 7, 3, 4]) == [0, 1, 1, 0]
    assert assign_sequences([6, 7, 3, 4], attention=50) == [0, 1, 0, 2]
    assert assign_sequences([1, 1, 1, 1, 1], documents=2) == [0, 0, 1, 1, 2]
    assert assign_sequences([8, 3, 3, 1], documents=4) == [0, 1, 1, 0]
    assert assign_sequences([8, 3, 3, 1], documents=4, weights=(0, 1, 0)) == [
        0,
        1,
        1,
        1,
    ]


def test_duplicate_ids_split_into_equal_groups_regardless_of_partitioning(spark):
    lengths = np.random.default_rng(0).integers(1, 100, 3000).tolist()
    limits = SequenceLimits(128, 6, 12_000)
    packed_df = pack_pieces(create_pieces_df(spark, lengths), limits, group_pieces=500)
    ungrouped_sequence_count = (
        pack_best_fit(np.sort(lengths)[::-1], limits)[0].max() + 1
    )
    assert count_sequences(packed_df, limits) <= ungrouped_sequence_count + 6
    assert_df_rows_equal(
        packed_df.selectExpr("sequence_id % 6 AS part").groupBy("part").count(),
        [(n, 500) for n in range(6)],
    )
    assert_df_rows_equal(
        pack_pieces(
            create_pieces_df(spark, lengths).repartition(3), limits, group_pieces=500
        ),
        collect_tuples(packed_df),
    )


def test_treats_null_length_as_zero_and_rejects_oversized_piece(spark):
    assert_df_rows_equal(
        pack_pieces(create_pieces_df(spark, [4096, None])).select(
            "sequence_id", "offset"
        ),
        [(0, 0), (0, 4096)],
    )
    with pytest.raises(ValueError, match="4097 tokens"):
        pack_pieces(create_pieces_df(spark, [4097]))
