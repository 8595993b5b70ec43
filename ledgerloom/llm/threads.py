"""Reconstruct conversation threads from messages that quote each other, and strip the quoted text.

Quoted passages are joined by hash to the latest earlier message that contains them as unquoted text. A
message's parent is the source of its outermost quote. The resulting reply tree is traversed depth first.

Quotes only match within a conversation, so one shuffle by conversation co-locates both sides of that join
and passages are never shuffled. Conversation sizes are computed first, and those too large for a single
task fall back to the distributed joins in ``long_threads``, which produce the same result.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import split_batches_by_size, to_python_strings
from ledgerloom.llm.corpus import sanitized_text
from ledgerloom.llm.long_threads import build_threads_distributed
from ledgerloom.llm.quotes import hash_passages, parse_message
from ledgerloom.operators.lookup import lookup
from ledgerloom.workspace import materialize_and_count


def thread_conversations(
    messages: DataFrame, task_messages: int = 4096, task_bytes: int = 4 << 20
) -> DataFrame:
    """Return one row per message, with quotes removed, from ``conv_id``, ``turn``, ``role`` and ``text``.

    ``position`` is the zero-based depth-first index: each message is followed by its reply subtrees, earliest
    first. ``reply_to`` is the parent's turn, and ``depth`` is the distance from the root message.
    ``quoted_turns`` lists the source matched at each quote level, outermost first: the message with the most
    matching characters, with ties going to the latest. A message with no known source replies to the previous one.

    Sources are matched within the conversation; external quotes are removed but create no link. Null texts
    are treated as empty, null ids form one conversation, and null turns sort first. Duplicate rows are dropped.
    Distinct messages with the same turn are all kept, ordered by role and text hash.

    A conversation with more than ``task_messages`` rows or ``task_bytes`` of text is distributed across tasks.
    These thresholds affect only the query plan, not the result.
    """
    sanitized_df = messages.select(
        "conv_id", "turn", "role", sanitized_text().alias("text")
    )
    keyed_df = sanitized_df.withColumn("thread", F.struct("conv_id"))
    is_long = (F.count("*") > task_messages) | (
        F.sum(F.octet_length("text")) > task_bytes
    )
    long_keys, long_count = materialize_and_count(
        keyed_df.groupBy("thread").agg(is_long.alias("is_long")).filter("is_long")
    )
    if not long_count:
        return _build_threads_per_partition(sanitized_df)
    short_df, long_df = (
        lookup(keyed_df, long_keys, ["thread"], how).drop("thread")
        for how in ("left_anti", "left_semi")
    )
    return _build_threads_per_partition(short_df).unionByName(
        build_threads_distributed(long_df)
    )


def _build_threads_per_partition(messages: DataFrame) -> DataFrame:
    order_cols = ["turn", "role", "digest"]
    dedup_key = F.struct("turn", "role", "text")
    sorted_df = (
        messages.withColumn("digest", F.xxhash64("text"))
        .withColumn(
            "previous",
            F.lag(dedup_key).over(Window.partitionBy("conv_id").orderBy(*order_cols)),
        )
        .filter(~F.col("previous").eqNullSafe(dedup_key))
        .sortWithinPartitions("conv_id", *order_cols)
        .select(*messages.columns, F.isnull("previous").alias("opens"))
    )
    template_df = messages.selectExpr(
        "conv_id",
        "0L AS position",
        "turn",
        "role",
        "text",
        "IF(false, turn, NULL) AS reply_to",
        "0L AS depth",
        "array(IF(false, turn, NULL)) AS quoted_turns",
    )
    return sorted_df.mapInArrow(
        lambda batches: map(_thread_batch, _rebatch_by_conversation(batches)),
        template_df.schema,
    )


def _rebatch_by_conversation(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that batches split only at conversation boundaries, marked by ``opens``."""
    buffered = []
    for batch in split_batches_by_size(batches):
        if buffered and len(start_indices := np.flatnonzero(batch["opens"])):
            yield pa.concat_batches([*buffered, batch.slice(0, start_indices[-1])])
            buffered = []
            batch = batch.slice(start_indices[-1])
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _thread_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = to_python_strings(batch["text"])
    records = []
    for start, end in pairwise([*np.flatnonzero(batch["opens"]).tolist(), len(batch)]):
        unquoted_texts, sources = zip(
            *_resolve_quote_sources(enumerate(texts[start:end], start))
        )
        parents = [
            None,
            *(
                quoted[0] if quoted else prev_idx
                for prev_idx, quoted in enumerate(sources[1:], start)
            ),
        ]
        records += zip(
            unquoted_texts,
            sources,
            parents,
            *_compute_dfs_order([parent - start for parent in parents[1:]]),
        )
    unquoted_texts, sources, parents, positions, depths = zip(*records)
    sources = pa.array(sources, pa.list_(pa.int64()))
    return pa.record_batch(
        {
            "conv_id": batch["conv_id"],
            "position": pa.array(positions),
            "turn": batch["turn"],
            "role": batch["role"],
            "text": pa.array(unquoted_texts),
            "reply_to": batch["turn"].take(pa.array(parents, pa.int64())),
            "depth": pa.array(depths),
            "quoted_turns": pa.ListArray.from_arrays(
                sources.offsets, batch["turn"].take(sources.values)
            ),
        }
    )


def _resolve_quote_sources(
    conversation: Iterable[tuple[int, str]],
) -> Iterator[tuple[str, list[int]]]:
    """Yield each indexed message's unquoted text and the source index of every matched quote level."""
    source_by_hash = {}
    cached_hash_passages = cache(hash_passages)
    for message_idx, text in conversation:
        unquoted_text, passages_by_level = parse_message(text, cached_hash_passages)
        unquoted_passages = passages_by_level.pop(0, ())
        sources = []
        for level in sorted(passages_by_level):
            matched_chars = Counter()
            for passage_hash in passages_by_level[level].keys() & source_by_hash.keys():
                matched_chars[source_by_hash[passage_hash]] += passages_by_level[level][
                    passage_hash
                ]
            if matched_chars:
                sources.append(
                    max(
                        matched_chars,
                        key=lambda source: (matched_chars[source], source),
                    )
                )
        source_by_hash |= dict.fromkeys(unquoted_passages, message_idx)
        yield unquoted_text, sources


def _compute_dfs_order(parents: Sequence[int]) -> tuple[list[int], list[int]]:
    """Return the preorder positions and depths of messages 0..n, given the (earlier) parents of messages 1..n."""
    edges = list(enumerate(parents, 1))
    subtree_sizes = [1] * (len(edges) + 1)
    for child, parent in reversed(edges):
        subtree_sizes[parent] += subtree_sizes[child]
    positions = [0]
    depths = [0]
    next_child_position = [1]
    for child, parent in edges:
        positions.append(next_child_position[parent])
        depths.append(depths[parent] + 1)
        next_child_position.append(positions[child] + 1)
        next_child_position[parent] += subtree_sizes[child]
    return positions, depths
