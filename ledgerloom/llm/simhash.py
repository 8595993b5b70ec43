"""Near-duplicate detection with SimHash.

Texts are read once. Fingerprints are deduplicated before the search, so even a text that makes up a third
of the corpus contributes only one row. Similar fingerprints are found by pigeonring filtering, and groups
are the connected components of the resulting edges.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm.batches import split_batches_by_size, to_python_strings
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.corpus import document_key, sanitized_text
from ledgerloom.llm.pigeonring import FINGERPRINT_BITS, Ring, find_spanning_edges
from ledgerloom.operators.lookup import lookup
from ledgerloom.workspace import materialize, materialize_and_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 0xFFFF


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a SimHash by strict bitwise majority over the XXH64 hashes of all shingles, including duplicates.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words``
    words forms one shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` (the group's smallest id) for each row.

    Null and empty texts have fingerprint 0 and are matched like any other. ``component_id`` is null only
    if every id in the group is null.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group. If several rows share that id, keep exactly one."""
    members = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("shared")
        .groupBy("key", "first")
        .count()
    )
    duplicate_keys = members.filter("key != first OR count > 1").selectExpr(
        "key", "key = first AS is_first"
    )
    duplicate_keys, num_repeated_first_keys = materialize_and_count(
        duplicate_keys, "is_first"
    )
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    deduped = keyed.join(duplicate_keys, "key", "left_anti")
    if num_repeated_first_keys:
        deduped = deduped.unionByName(
            keyed.join(
                duplicate_keys.filter("is_first"), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, smallest group key (``first``) and has-duplicates flag (``shared``)."""

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            fingerprints = [
                simhash(text, shingle_words)
                for text in to_python_strings(batch["text"].cast(pa.binary()))
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    def min_key(key_col: str) -> Column:
        return F.min_by(
            key_col, F.struct(F.isnull(f"{key_col}.doc_id"), key_col)
        ).alias("first")

    texts = docs.select(document_key().alias("key"), sanitized_text().alias("text"))
    fingerprinted = materialize(
        texts.mapInArrow(
            compute_fingerprints,
            "key struct<doc_id:long,digest:long>, fingerprint long",
        )
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            min_key("key"), F.count("*").alias("copies")
        )
    )

    components = connected_components(
        find_spanning_edges(distinct_fingerprints, Ring(max_distance))
    )
    duplicates = materialize(
        lookup(
            distinct_fingerprints,
            components.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
        )
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    first_keys = lookup(
        duplicates.drop("first"),
        duplicates.groupBy("root").agg(min_key("first")),
        ["root"],
    )
    return lookup(fingerprinted, first_keys.drop("root"), ["fingerprint"]).selectExpr(
        "key",
        "fingerprint",
        "coalesce(first, key) AS first",
        "first IS NOT NULL AS shared",
    )
