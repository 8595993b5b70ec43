"""BPE encoding and decoding, using a precomputed lexicon of frequent words to speed up encoding.

Spark counts words across the corpus. The most frequent are encoded once and compiled into a transducer
that every executor memory-maps; other words go through the exact BPE merges on demand. The lexicon
affects only performance: ids always match those of the ``tokenizers`` library for the same tokenizer file.

Token ids are serialized as little-endian unsigned 32-bit integers in a binary column.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    MEGABYTE,
    from_bytes,
    gather_lists,
    segment_ids,
    split_batches_by_size,
    to_python_strings,
    to_byte_buffer,
)
from ledgerloom.llm.chunks import ID_LIST_TYPE, split_into_chunks
from ledgerloom.llm.corpus import select_id_and_text
from ledgerloom.llm.transducer import Transducer, compile_transducer
from ledgerloom.llm.vocabulary import Vocabulary
from ledgerloom.sources.folders import Folder
from ledgerloom.workspace import new_output_path

_SLICE_BYTES = 4 * MEGABYTE
_MAX_LEXICON_WORD_BYTES = 48


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pre-tokenize the documents with ``vocabulary`` and return each ``word`` with its ``count``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _SLICE_BYTES):
            chunks = split_into_chunks(batch["text"])
            words, offsets = vocabulary.split(chunks.distinct)
            counts = np.bincount(
                words.indices.to_numpy(),
                np.bincount(chunks.codes)[segment_ids(offsets)],
            )
            yield pa.record_batch(
                {"word": words.dictionary, "count": counts.astype(np.int64)}
            )

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_partition, "word string, count long")
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 200_000
) -> str:
    """Compile the most frequent words into a shared lexicon file and return its path.

    Words must occur at least twice. Ties are broken lexicographically.
    """
    eligible = count_words(docs, vocabulary).filter(
        f"count > 1 AND octet_length(word) <= {_MAX_LEXICON_WORD_BYTES}"
    )
    words = eligible.orderBy(F.desc("count"), "word").limit(max_words).toArrow()["word"]
    folder = Folder(docs.sparkSession, new_output_path(docs.sparkSession, "lexicon"))
    filename = f"{folder.path.rpartition('/')[2]}.arrow"
    folder.write_note(
        filename,
        compile_transducer(
            {word: vocabulary.merge(word) for word in to_python_strings(words)}
        ),
    )
    return f"{folder.uri}/{filename}"


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon_path: str | None = None,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and, with ``round_trip``, ``decoded`` text.

    ``lexicon_path`` must come from ``build_lexicon`` with the same vocabulary; by default a lexicon is built
    from ``docs``. Null text is treated as empty and yields no tokens. No special tokens are added, but any that
    appear literally in the text map to their ids. Rows with a null or duplicate ``doc_id`` are encoded normally.
    """
    lexicon_path = lexicon_path or build_lexicon(docs, vocabulary)
    docs.sparkSession.sparkContext.addFile(lexicon_path)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(SparkFiles.get(lexicon_path.rpartition("/")[2]))
        for batch in split_batches_by_size(batches, _SLICE_BYTES):
            chunks = split_into_chunks(batch["text"])
            words, offsets = vocabulary.split(chunks.distinct)
            ids_per_word = _word_ids(words.dictionary, transducer, vocabulary)
            ids = chunks.expand(
                gather_lists(ids_per_word, words.indices.to_numpy(), offsets)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids": from_bytes(
                    ids.values.to_numpy().astype("<u4", copy=False),
                    ids.offsets.to_numpy(),
                ),
            }
            yield pa.record_batch(
                columns | {"decoded": vocabulary.decode(ids)} if round_trip else columns
            )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_partition, schema)


def _word_ids(
    words: pa.Array, transducer: Transducer, vocabulary: Vocabulary
) -> pa.ListArray:
    in_lexicon, lexicon_ids = transducer.lookup(words)
    fallback_ids = pa.array(
        map(vocabulary.merge, to_python_strings(words.filter(~in_lexicon))),
        ID_LIST_TYPE,
    )
    indices = (
        np.where(
            in_lexicon, np.cumsum(in_lexicon), len(lexicon_ids) + np.cumsum(~in_lexicon)
        )
        - 1
    )
    return pa.concat_arrays([lexicon_ids, fallback_ids]).take(indices)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Null ``ids`` are treated as empty; unknown ids are skipped."""

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _SLICE_BYTES, "ids"):
            data, offsets = to_byte_buffer(batch["ids"])
            ids = pa.ListArray.from_arrays(
                pa.array(offsets // 4, pa.int32()), data.view("<u4")
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": vocabulary.decode(ids)}
            )

    normalized = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return normalized.mapInArrow(decode_partition, "doc_id long, text string")
