"""Distributed threading for conversations that are too large for a single task.

Quotes are matched to their source messages with an as-of join, and the reply tree is traversed by pointer
jumping. No step collects a whole conversation or self-joins the messages that share a passage, so both can
be arbitrarily large.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.batches import split_batches_by_size, to_python_strings
from ledgerloom.llm.quotes import parse_message
from ledgerloom.operators.graph import find_roots
from ledgerloom.operators.lookup import lookup
from ledgerloom.operators.ordered import with_preceding_max, with_row_number, with_lag
from ledgerloom.workspace import materialize

_PASSAGES_TYPE = pa.list_(
    pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("size", pa.int32())])
)


def build_threads_distributed(messages: DataFrame) -> DataFrame:
    """Return the same result as ``thread_conversations``. Requires exactly its four input columns and non-null text."""
    parsed = materialize(_parse_messages(_assign_message_ids(messages)))
    turns = parsed.select("message", "turn")
    quote_sources = lookup(
        _resolve_quote_sources(parsed), turns.toDF("source", "source_turn"), ["source"]
    )
    quotes_by_message = quote_sources.groupBy("message").agg(
        F.sort_array(F.collect_list(F.struct("level", "source", "source_turn"))).alias(
            "quoted"
        )
    )
    with_previous = with_lag(
        parsed.select(F.struct("conv_id").alias("thread"), "message", "turn"),
        ["thread"],
        ["message"],
        turns.columns,
    )
    replies = materialize(
        with_previous.join(quotes_by_message, "message", "left").selectExpr(
            "message",
            "IF(quoted IS NULL, previous.message, quoted[0].source) AS parent",
            "IF(quoted IS NULL, previous.turn, quoted[0].source_turn) AS reply_to",
            "coalesce(quoted.source_turn, array()) AS quoted_turns",
        )
    )
    with_positions = replies.join(
        _compute_dfs_order(replies.select("message", "parent")), "message"
    )
    return parsed.join(with_positions, "message").select(
        "conv_id",
        "position",
        "turn",
        "role",
        "text",
        "reply_to",
        "depth",
        "quoted_turns",
    )


def _assign_message_ids(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add a ``message`` ID that increases monotonically within each conversation."""
    sort_cols = ["conv_id", "turn", "role", "digest"]
    deduplicated = (
        messages.withColumn("digest", F.xxhash64("text"))
        .repartitionByRange(*sort_cols)
        .distinct()
    )
    return (
        deduplicated.sortWithinPartitions(*sort_cols)
        .drop("digest")
        .withColumn("message", F.monotonically_increasing_id())
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            unquoted_texts, level_maps = zip(
                *map(parse_message, to_python_strings(batch["text"]))
            )
            passages = [
                [
                    (level, *entry)
                    for level in by_level
                    for entry in by_level[level].items()
                ]
                for by_level in level_maps
            ]
            cleaned = batch.set_column(
                batch.schema.get_field_index("text"), "text", pa.array(unquoted_texts)
            )
            yield cleaned.append_column("passages", pa.array(passages, _PASSAGES_TYPE))

    passages_schema = StructType.fromDDL(
        "passages array<struct<level:int,hash:long,size:int>>"
    )
    return messages.mapInArrow(
        parse_batches, StructType([*messages.schema, *passages_schema])
    )


def _resolve_quote_sources(parsed: DataFrame) -> DataFrame:
    """Find the ``source`` message for each ``message`` and quote ``level`` with an as-of join of quotes to originals."""
    passages = parsed.select("conv_id", "message", F.inline("passages")).selectExpr(
        "struct(conv_id, hash) AS passage",
        "message",
        "-level AS own_last",
        "level",
        "size",
    )
    original_id = F.when(F.col("level") == 0, F.col("message"))
    with_sources = with_preceding_max(
        passages, ["passage"], ["message", "own_last"], original_id, "source"
    )
    votes = (
        with_sources.filter("level > 0 AND source IS NOT NULL")
        .groupBy("message", "level", "source")
        .sum("size")
    )
    return votes.groupBy("message", "level").agg(
        F.max_by("source", F.struct("sum(size)", "source")).alias("source")
    )


def _compute_dfs_order(tree: DataFrame) -> DataFrame:
    """Compute the preorder ``position`` and ``depth`` of each ``message`` from an Euler tour of its tree.

    The tour enters message m at node 2m and exits at node 2m + 1. Each node points to its predecessor,
    so pointer jumping ranks the nodes in log2(n) passes regardless of the tree's shape.
    """
    children = tree.filter("parent IS NOT NULL")
    roots = tree.filter("parent IS NULL")
    last_children = (
        children.groupBy("parent").agg(F.max("message")).toDF("message", "last_answer")
    )
    entry_nodes = with_lag(children, ["parent"], ["message"], ["message"]).selectExpr(
        "2 * message AS node",
        "coalesce(2 * previous.message + 1, 2 * parent) AS parent",
    )
    exit_nodes = children.join(last_children, "message", "left").selectExpr(
        "2 * message + 1 AS node",
        "coalesce(2 * last_answer + 1, 2 * message) AS parent",
    )
    euler_tour = (
        roots.selectExpr("2 * message AS node", "parent")
        .unionByName(entry_nodes)
        .unionByName(exit_nodes)
    )
    ranked_entries = find_roots(materialize(euler_tour)).filter("node % 2 = 0")
    steps = ranked_entries.selectExpr("node DIV 2 AS message", "root", "depth AS step")
    # Before reaching a message, the tour has entered `position` others and exited all of them except its ancestors.
    positions = with_row_number(steps, ["root"], ["step"], "position").selectExpr(
        "message", "position", "2 * position - step AS depth"
    )
    return positions.unionByName(
        roots.selectExpr("message", "0L AS position", "0L AS depth")
    )
