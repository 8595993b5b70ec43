import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.chunks import split_into_chunks
from ledgerloom.llm.corpus import tokenizer_path
from ledgerloom.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_pieces,
    pack_documents,
)
from tests.llm.samples import to_multiset, documents, make_edge_case_rows

TOKENIZER_FILE = tokenizer_path(queries.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def reference_pieces(
    doc_id: int | None, text: str | None, capacity: int
) -> list[tuple]:
    ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
    ends = range(len(ids), 0, -capacity)[::-1]
    return [
        (doc_id, piece, start, end - start, np.array(ids[start:end], "<u4").tobytes())
        for piece, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return the sequence lengths, asserting that each sequence is contiguous and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_corpus_packing_plan_is_complete_with_high_utilization(
    spark, usual, corpus_texts
):
    plan = queries.packing_plan(spark, usual).collect()
    expected = [
        piece
        for doc_id, text in corpus_texts.items()
        for piece in reference_pieces(doc_id, text, 2048)
    ]
    assert to_multiset(row[:5] for row in plan) == to_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert np.mean(sequence_lengths(plan, 2048)) > 0.97 * 2048


def test_edge_case_rows_round_trip_through_packed_sequences(odd):
    packed_df = pack_documents(odd, TOKENIZER_FILE, capacity=64)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert to_multiset(row[:5] for row in pieces) == to_multiset(
        piece for row in make_edge_case_rows() for piece in reference_pieces(*row, 64)
    )
    assert sorted(sequence_lengths(pieces, 64)) == sorted(
        row.n_tokens for row in sequences.values()
    )
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_splits_only_documents_exceeding_capacity(spark):
    packed_df = pack_documents(
        documents(spark, [" a" * num_tokens for num_tokens in (7, 8, 15)]),
        TOKENIZER_FILE,
        capacity=8,
    )
    expected = [(0, 0, 8), (1, 0, 1), (1, 1, 8), (2, 0, 8), (2, 8, 8)]
    assert to_multiset(packed_df.select("doc_id", "start", "length")) == to_multiset(
        expected
    )


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * id % 100 AS length", "'x' AS lane"
    )
    packed_rows = pack_pieces(pieces_df, lanes=5, capacity=100, open_bins=8).collect()
    assert len(sequence_lengths(packed_rows, 100)) < 2000
    assert to_multiset(packed_rows) == to_multiset(
        pack_pieces(pieces_df.repartition(3), lanes=5, capacity=100, open_bins=8)
    )


def test_empty_input_produces_no_sequences(odd):
    assert (
        assemble_sequences(pack_documents(odd.limit(0), TOKENIZER_FILE)).collect() == []
    )


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_open_bins_match_reference_best_fit(lengths, max_open_bins):
    bins, open_bins, next_bin_id = OpenBins(20, max_open_bins), [], 0
    for length in lengths:
        candidates = [entry for entry in open_bins if entry[0] >= length]
        free_space, bin_id = min(
            candidates, key=lambda entry: entry[0], default=(20, next_bin_id)
        )
        next_bin_id += not candidates
        open_bins = [(free_space - length, bin_id)] * (free_space > length) + [
            entry for entry in open_bins if entry[1] != bin_id
        ]
        if len(open_bins) > max_open_bins:
            open_bins.remove(min(open_bins, key=lambda entry: entry[0]))
        assert bins.place(length) == (bin_id, 20 - free_space)


def test_rejects_oversized_item():
    with pytest.raises(ValueError):
        OpenBins(20, 2).place(21)


WHITESPACE_AND_WORDS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000aé1.漢",
    "  ",
    "'s",
    "<|endoftext|>",
]


@given(
    st.lists(st.lists(st.sampled_from(WHITESPACE_AND_WORDS)).map("".join), max_size=4)
)
@settings(max_examples=500, deadline=None)
def test_chunking_preserves_pre_tokenization(texts):
    def pre_tokenize(text: str) -> list[str]:
        return [word for word, _ in TOKENIZER.pre_tokenizer.pre_tokenize_str(text)]

    chunks = split_into_chunks(pa.array(texts, pa.string()))
    words_per_chunk = pa.array(
        map(pre_tokenize, chunks.distinct.to_pylist()), pa.list_(pa.string())
    )
    assert chunks.expand(words_per_chunk).to_pylist() == list(map(pre_tokenize, texts))
