"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Features are unigrams and bigrams of both lower-cased words and word shapes. Shape features let a few
labels in one language generalise to low-quality text in others. Labelled documents are hash-partitioned
into shards by id. In each epoch every shard makes follow-the-regularised-leader updates from the
shared state, one document at a time, and Spark averages the per-shard deltas.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerloom.llm.batches import (
    segment_ids,
    group_sorted_batches,
    split_batches_by_size,
    to_python_strings,
    to_byte_buffer,
)
from ledgerloom.llm.corpus import (
    select_id_and_text,
    resolve_quality_labels,
    sanitized_text,
)
from ledgerloom.operators.versions import first_per_key
from ledgerloom.workspace import materialize_and_count

ACCEPT_THRESHOLD = 0.5

_BIAS_INDEX = 0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are used, chosen by lowest id hash."""

    max_examples: int = 50_000
    shard_examples: int = 4_000
    epochs: int = 3
    feature_bits: int = 18
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


class Ftrl:
    """FTRL state. Weights are derived from each feature's adjusted gradient sum ``z`` and squared gradient sum ``n``."""

    def __init__(self, config: TrainingConfig, z: np.ndarray, n: np.ndarray):
        self.training = config
        self.z = z.copy()
        self.n = n.copy()

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        config, z = self.training, self.z[features]
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
        return -thresholded_z / (
            (config.beta + np.sqrt(self.n[features])) / config.alpha + config.l2
        )

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the state from one example. ``features`` must not contain duplicates."""
        weights = self.weights(features)
        old_n = self.n[features]
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = old_n + gradient**2
        self.z[features] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.training.alpha * weights
        )
        self.n[features] = new_n


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Train on the documents with a ``quality`` in ``labels`` and return one weight per hashed feature.

    The result is independent of input partitioning. Without labelled documents, all weights are zero
    and every score is 0.5. Rows are deduplicated by id, keeping the lowest text hash, so duplicates
    cannot exceed ``max_examples`` or skew a shard.
    """
    sample = (
        resolve_quality_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    sample, sample_size = materialize_and_count(sample)
    num_shards = max(math.ceil(sample_size / config.shard_examples), 1)
    labelled = (
        select_id_and_text(docs)
        .join(F.broadcast(sample), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id", "text"))
    )
    examples = (
        first_per_key(labelled, ["doc_id"], ["draw"])
        .withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "draw")
        .persist()
    )
    state = Ftrl(config, *np.zeros((2, 1 << config.feature_bits)))
    try:
        for _ in range(config.epochs):
            features, z_delta, n_delta = (
                column.to_numpy()
                for column in _compute_epoch_updates(examples, state).toArrow().columns
            )
            state.z[features] += z_delta / num_shards
            state.n[features] += n_delta / num_shards
    finally:
        examples.unpersist()
    return state.weights()


def _compute_epoch_updates(examples: DataFrame, initial_state: Ftrl) -> DataFrame:
    """Run one epoch and return the ``z`` and ``n`` deltas summed over shards, at most one row per feature."""

    def train_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in group_sorted_batches(batches, "shard"):
            state = Ftrl(initial_state.training, initial_state.z, initial_state.n)
            for batch in split_batches_by_size(shard):
                features, values, offsets = extract_sparse_features(
                    batch["text"], initial_state.training.feature_bits
                )
                for (start, end), label in zip(
                    pairwise(offsets), batch["quality"].to_numpy()
                ):
                    state.learn(features[start:end], values[start:end], label)
            updated = np.flatnonzero(state.n != initial_state.n)
            deltas = {
                "feature": updated,
                "z": (state.z - initial_state.z)[updated],
                "n": (state.n - initial_state.n)[updated],
            }
            yield pa.record_batch(deltas)

    return (
        examples.mapInArrow(train_shards, "feature long, z double, n double")
        .groupBy("feature")
        .sum("z", "n")
    )


def quality_score(weights: np.ndarray) -> Column:
    """Return the probability that a row's ``text`` is high quality. Null or empty text is scored by the bias alone."""
    feature_bits = len(weights).bit_length() - 1

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [np.zeros(0)]
        for batch in split_batches_by_size([pa.record_batch({"text": texts})]):
            features, values, offsets = extract_sparse_features(
                batch["text"], feature_bits
            )
            margins.append(np.add.reduceat(weights[features] * values, offsets[:-1]))
        return pa.array(_sigmoid(np.concatenate(margins)))

    return score(sanitized_text())


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) for each row."""
    scored = docs.select("doc_id", quality_score(weights).alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def filter_by_quality_score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Keep the rows predicted to be high quality, without a shuffle."""
    return docs.filter(quality_score(weights) >= ACCEPT_THRESHOLD)


def extract_sparse_features(
    texts: pa.Array, feature_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature indices, values and row offsets in CSR layout. Every text has at least the bias feature.

    N-gram values are sqrt(feature count / word count), so text length alone does not affect the score.
    """
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.values, "")
    words = tokens.values.filter(is_word).dictionary_encode()
    word_ids = words.indices.to_numpy()
    row_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    same_row = row_ids[1:] == row_ids[:-1]

    word_hashes = np.fromiter(
        map(
            xxh3_64_intdigest,
            to_python_strings(pc.utf8_lower(words.dictionary).cast("binary")),
        ),
        np.uint64,
    )
    shapes = _word_shapes(words.dictionary)[word_ids] << np.uint64(1)
    # The lowest bit of a shape flags a word that repeats the previous word.
    shapes[1:] |= same_row & (word_ids[1:] == word_ids[:-1])

    flat_indices = [np.arange(len(texts)) << feature_bits | _BIAS_INDEX]
    for unigrams in word_hashes[word_ids], _mix_hashes(shapes):
        bigrams = (_mix_hashes(unigrams[:-1]) + unigrams[1:])[same_row]
        for hashes, rows in (unigrams, row_ids), (bigrams, row_ids[1:][same_row]):
            buckets = (_mix_hashes(hashes) >> np.uint64(64 - feature_bits)).astype(
                np.int64
            )
            flat_indices.append(
                rows << feature_bits | np.maximum(buckets, _BIAS_INDEX + 1)
            )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    features = flat_indices & (1 << feature_bits) - 1
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) << feature_bits)
    word_counts = np.bincount(row_ids, minlength=len(texts))[segment_ids(offsets)]
    return (
        features,
        np.sqrt(counts / np.where(features == _BIAS_INDEX, 1, word_counts)),
        offsets,
    )


def _build_byte_classes() -> np.ndarray:
    """Map each byte to a class bit: symbol, lowercase or non-ASCII, uppercase, digit or prose punctuation."""
    byte_classes = np.ones(256, np.uint8)
    lowercase = bytes(range(ord("a"), ord("z") + 1))
    groups = (
        lowercase + bytes(range(128, 256)),
        lowercase.upper(),
        b"0123456789",
        b".,;:'\"()-",
    )
    for bit, members in enumerate(groups, 1):
        byte_classes[list(members)] = 1 << bit
    return byte_classes


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's character classes, the class of its last character, and its log2 length bucket."""
    data, offsets = to_byte_buffer(words)
    byte_classes = _build_byte_classes()[data]
    class_mask = np.bitwise_or.reduceat(byte_classes, offsets[:-1])
    last_class = byte_classes[offsets[1:] - 1]
    return (
        np.log2(np.diff(offsets)).astype(np.uint64) << 16
        | class_mask.astype(np.uint64) << 8
        | last_class
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
