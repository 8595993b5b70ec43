"""Pack documents into training sequences using bounded-space online best-fit bin packing.

``tokenize_and_split`` tokenizes documents into pieces, ``pack_pieces`` assigns each piece a sequence and offset,
and ``assemble_sequences`` concatenates the pieces of each sequence. Token IDs are stored in binary columns as
little-endian unsigned 32-bit integers.
"""

import codecs
import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerloom.llm.batches import (
    MEGABYTE,
    from_bytes,
    segment_ids,
    group_sorted_batches,
    split_batches_by_size,
    to_python_strings,
)
from ledgerloom.llm.chunks import (
    ID_LIST_TYPE,
    SPACED_WORD_PATTERN,
    Chunks,
    split_into_chunks,
    get_word_pattern,
)
from ledgerloom.llm.corpus import select_id_and_text
from ledgerloom.llm.vocabulary import BYTE_ALPHABET, STABLE_CHARACTERS

SEQUENCE_LENGTH = 2048

_MAX_CACHE_BYTES = 32 * MEGABYTE

# Special token that separates chunks in one tokenizer call. It contains a split point, so no chunk can contain it.
_CHUNK_SEPARATOR = "\x7f \x7f"
_CHUNKS_PER_CALL = 256

# NUL is not in STABLE_CHARACTERS, so it can terminate words. The model sees it as byte 0xFF, which UTF-8 never uses.
_WORD_END = "\x00"
_MERGE_BARRIER = BYTE_ALPHABET[0xFF]
_MODEL_ALPHABET = _MERGE_BARRIER + BYTE_ALPHABET[1:]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a sequence and offset."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file, capacity),
        estimate_num_shards(docs),
        capacity,
    )


def estimate_num_shards(docs: DataFrame, docs_per_shard: int = 20_000) -> int:
    """Return a shard count that keeps shards small. Avoid tiny shards, as each leaves a few partially filled sequences."""
    return max(math.ceil(docs.count() / docs_per_shard), 1)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start`` in its document, ``length`` and ``ids``.

    ``eos_id`` is appended to each document's tokens, so a null or empty text yields a single one-token piece. Only
    documents longer than ``capacity`` are split: the first piece holds the remainder and all others are full.
    Rows with a null or duplicate ID are processed normally.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    by_words = _can_join_words(json.loads(tokenizer_json))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ChunkEncoder(tokenizer_json, by_words)
        for batch in split_batches_by_size(batches, 2 * MEGABYTE):
            encoded = encoder.encode(batch["text"])
            token_offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.values.to_numpy(), token_offsets[1:], eos_id
            ).astype("<u4", copy=False)
            n_full_pieces, remainder = np.divmod(np.diff(token_offsets), capacity)
            piece_offsets = np.cumsum([0, *(n_full_pieces + 1)])
            doc_index = segment_ids(piece_offsets)
            piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
            first_length = remainder[doc_index] + 1
            length = np.where(piece_index == 0, first_length, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": first_length + piece_index * capacity - length,
                    "length": length,
                    "ids": from_bytes(ids, np.cumsum([0, *length])),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _ChunkEncoder:
    """Tokenizes texts with a chunk cache, calling the tokenizer only on cache misses.

    Pre-tokenizing a word costs the library more than applying its BPE merges. With ``by_words``, chunks are first split
    into words, which repeat more often and can be passed to the model many per string. Chunks containing an added token
    or a character outside ``STABLE_CHARACTERS`` are not split and fall back to the full tokenizer pipeline.
    """

    def __init__(self, tokenizer_json: str, by_words: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._tokenizer.add_special_tokens([_CHUNK_SEPARATOR])
        self._model = Tokenizer(self._tokenizer.model)
        self._by_words = by_words
        self._chunks, self._ids = [], []

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = split_into_chunks(texts)
        if not self._by_words:
            return chunks.expand(self._recall(chunks.distinct))
        words = _split_into_words(chunks.distinct, self._unusual(chunks.distinct))
        return chunks.expand(words.expand(self._recall(words.distinct)))

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        """Look up token IDs, encoding cache misses. Cached pages stay in place and are never copied or hashed into a table."""
        indices = pc.index_in(pa.chunked_array(self._chunks, pa.string()), chunks)
        cached_ids = pa.chunked_array(self._ids, ID_LIST_TYPE).filter(
            indices.is_valid()
        )
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        ids = pa.concat_arrays([*cached_ids.chunks, self._learn(chunks.take(misses))])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _learn(self, chunks: pa.Array) -> pa.ListArray:
        ids = self._word_ids(chunks) if self._by_words else self._chunk_ids(chunks)
        if (
            len(ids)
            and sum(page.nbytes for page in (*self._chunks, *self._ids, chunks, ids))
            <= _MAX_CACHE_BYTES
        ):
            self._chunks.append(chunks)
            self._ids.append(ids)
        return ids

    def _chunk_ids(self, chunks: pa.Array) -> pa.ListArray:
        return _encode_delimited(
            self._tokenizer, _join_chunks(chunks, _CHUNK_SEPARATOR), _CHUNK_SEPARATOR
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        is_fallback = self._unusual(words)
        joined = _join_chunks(words.filter(~is_fallback), _WORD_END)
        byte_texts = (
            codecs.charmap_decode(text.encode(), "strict", _MODEL_ALPHABET)[0]
            for text in joined
        )
        ids = pa.concat_arrays(
            [
                _encode_delimited(self._model, byte_texts, _MERGE_BARRIER),
                self._chunk_ids(words.filter(is_fallback)),
            ]
        )
        return ids.take(
            np.where(
                is_fallback,
                np.sum(~is_fallback) + np.cumsum(is_fallback),
                np.cumsum(~is_fallback),
            )
            - 1
        )

    def _unusual(self, chunks: pa.Array) -> np.ndarray:
        is_fallback = pc.match_substring_regex(chunks, f"[^{STABLE_CHARACTERS}]")
        for token in self._added:
            is_fallback = pc.or_(is_fallback, pc.match_substring(chunks, token))
        return np.asarray(is_fallback)


def _can_join_words(spec: dict) -> bool:
    """Check whether words keep their token IDs when encoded as one string. Raise ``ValueError`` if chunking could change them."""
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        get_word_pattern(spec) != SPACED_WORD_PATTERN
        or model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        return False
    return (
        model["vocab"].keys() >= set(BYTE_ALPHABET)
        and sum(_MERGE_BARRIER in token for token in model["vocab"]) == 1
    )


def _split_into_words(chunks: pa.Array, skip_mask: np.ndarray) -> Chunks:
    """Split each chunk into words using ``SPACED_WORD_PATTERN``. A chunk flagged in ``skip_mask`` is kept as one word."""
    chunks_to_split = pc.if_else(
        pc.or_(skip_mask, pc.match_substring_regex(chunks, r"^ ?\p{L}+$")), None, chunks
    )
    # Arrow regexes have no lookahead, so first split the last whitespace character before a word from the rest of its run.
    presplit = pc.replace_substring_regex(
        chunks_to_split, r"(\s)(\s\S)", rf"\1{_WORD_END}\2"
    )
    delimited = pc.replace_substring_regex(
        presplit, SPACED_WORD_PATTERN.replace(r"\s+(?!\S)|", ""), rf"\0{_WORD_END}"
    )
    words = pc.split_pattern(
        pc.coalesce(
            pc.replace_substring(delimited, _WORD_END, _CHUNK_SEPARATOR), chunks
        ),
        _CHUNK_SEPARATOR,
    )
    encoded = words.values.dictionary_encode()
    return Chunks(
        encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
    )


def _join_chunks(chunks: pa.Array, delimiter: str) -> Iterator[str]:
    return (
        delimiter.join(group) + delimiter
        for group in batched(to_python_strings(chunks), _CHUNKS_PER_CALL)
    )


def _encode_delimited(
    tokenizer: Tokenizer, texts: Iterable[str], delimiter: str
) -> pa.ListArray:
    """Encode the texts and return the token IDs of each segment terminated by the ``delimiter`` token."""
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )
    delimiter_indices = np.flatnonzero(ids == tokenizer.token_to_id(delimiter))
    offsets = np.append(
        0, delimiter_indices - np.arange(len(delimiter_indices))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.delete(ids, delimiter_indices))


class OpenBins:
    """Tracks at most ``limit`` open bins. Bit f of the bitset is set when an open bin has exactly f free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset = self._open = self._started = 0
        self._with_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin, or a new bin if none fits, and return the bin ID and offset.

        If this exceeds the open bin limit, the fullest bin is closed permanently.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self._capacity}"
            )
        if fit_mask := self._bitset >> length:
            free_slots = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_slots)
        else:
            bin_id, free_slots = self._started, self._capacity
            self._started += 1
        if free_slots > length:
            self._put(bin_id, free_slots - length)
        if self._open > self._limit:
            self._take(_lowest_set_bit(self._bitset))
        return bin_id, self._capacity - free_slots

    def _put(self, bin_id: int, free_slots: int) -> None:
        self._with_free[free_slots].append(bin_id)
        self._bitset |= 1 << free_slots
        self._open += 1

    def _take(self, free_slots: int) -> int:
        bin_id = self._with_free[free_slots].pop()
        if not self._with_free[free_slots]:
            self._bitset ^= 1 << free_slots
        self._open -= 1
        return bin_id


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_pieces(
    pieces: DataFrame,
    lanes: int,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = 1024,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``, preserving other columns.

    Pieces are hash-partitioned into ``lanes`` shards and sorted by the same hash, and each shard is packed with
    its own open bins. Assignments are therefore independent of input partitioning and task retries, and no
    single source dominates a shard.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sharded = pieces.selectExpr(
        "xxhash64(doc_id, piece, length) AS arrival", "struct(*) AS row"
    )
    sharded = sharded.withColumn("lane", F.pmod("arrival", F.lit(lanes)).cast("int"))

    def pack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in group_sorted_batches(batches, "lane"):
            bins = OpenBins(capacity, open_bins)
            for batch in shard_batches:
                rows = pa.RecordBatch.from_struct_array(batch["row"])
                bin_ids, offsets = np.array(
                    [bins.place(length) for length in rows["length"].to_pylist()]
                ).T
                with_sequence_ids = rows.append_column(
                    "sequence_id", pa.array(bin_ids * lanes + shard_id)
                )
                yield with_sequence_ids.append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        sharded.repartitionById(lanes, "lane")
        .sortWithinPartitions("lane", "arrival")
        .mapInArrow(pack_shards, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, ``ids``, and the ``doc_ids`` and ``offsets`` needed for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
