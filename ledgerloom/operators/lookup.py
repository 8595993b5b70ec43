"""Lookup joins for large tables with skewed or null join keys."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter has at most 2 ** 16 rows, each a block of four 64-bit words.
_BLOCK_NUMBER_BITS = 16
_WORDS_PER_BLOCK = 4


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on same-named keys, appending its non-key columns. Null keys never match.

    There is no broadcast hint: Spark broadcasts ``lookup_df`` if it is small enough and shuffles otherwise.
    For shuffle joins, a salt (``_lane``) is added to the join key, with two effects. First, rows with a null
    key are spread across all partitions by their first non-key column. Second, each side gets its own shuffle
    directly below the join, with no downstream operator depending on it. This is the only plan shape in which
    adaptive query execution (AQE) splits a skewed key across tasks. AQE would not split a plain join to a
    just-aggregated table, or two consecutive joins on the same key.
    """
    right_keys = {name: f"_their_{name}" for name in on}
    has_null_key = " OR ".join(f"{name} IS NULL" for name in on)
    null_salt_col = next((name for name in df.columns if name not in on), on[0])
    # One bit of salt is enough for non-null keys. A full hash would add incompressible bytes.
    salt_expr = f"IF({has_null_key}, hash(`{null_salt_col}`), hash({', '.join(on)}) & 1) AS _lane"
    join_keys = {**right_keys, "_lane": f"hash({', '.join(right_keys.values())}) & 1"}
    condition = F.expr(
        " AND ".join(f"{left} = {right}" for left, right in join_keys.items())
    )
    joined_df = df.selectExpr("*", salt_expr).join(
        lookup_df.withColumnsRenamed(right_keys), condition, how
    )
    return joined_df.drop("_lane", *right_keys.values())


def build_bloom_filter(
    batch: DataFrame, keys: Sequence[str], max_hashes: int = 8_000_000
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that prefilters a table at scan time to rows whose given column may match a batch key.

    A small batch then shuffles only the relevant part of a lookup table. The batch is counted, and executors
    aggregate the hashes of its ``keys`` into a Bloom filter, so the driver's broadcast has a fixed maximum
    size. More than ``max_hashes`` hashes would saturate the filter, so the function is then a no-op.
    False positives only let extra rows through.
    """
    if batch.count() * len(keys) > max_hashes:
        return lambda df, column: df
    hashes = batch.selectExpr(
        f"explode(array({', '.join(f'xxhash64({key})' for key in keys)})) AS _hash"
    )
    block, masks = _bloom_filter_position("_hash")
    word_aggs = (F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    blocks = hashes.groupBy(F.expr(f"{block} AS _block")).agg(*word_aggs)

    def apply_filter(df: DataFrame, column: str) -> DataFrame:
        block, masks = _bloom_filter_position(f"xxhash64({column})")
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in masks.items()
        )
        return df.join(
            F.broadcast(blocks),
            F.expr(f"{block} = _block AND {all_bits_set}"),
            "left_semi",
        )

    return apply_filter


def _bloom_filter_position(hash_expr: str) -> tuple[str, dict[str, str]]:
    """Return SQL for a hash's block index and for its bit mask in each word of that block."""
    masks = {
        f"_word_{i}": f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    }
    return f"shiftrightunsigned({hash_expr}, {64 - _BLOCK_NUMBER_BITS})", masks


def build_range_predicate(
    batch: DataFrame, column: str, max_ranges: int = 32, num_buckets: int = 4096
) -> Column:
    """Build a predicate from a few ranges that matches every integer in the batch's ``column``, plus null.

    Unlike a join, it can be pushed down to Parquet statistics. The largest gaps between values are excluded.
    """
    value = F.col(column)
    min_value, max_value = batch.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return value.isNull()
    bucket = F.shiftright(
        value.cast("long"), ((max_value - min_value) // num_buckets).bit_length()
    )
    bounds_df = (
        batch.dropna(subset=column).groupBy(bucket).agg(F.min(value), F.max(value))
    )
    bounds = sorted(row[1:] for row in bounds_df.collect())
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: max_ranges - 1]), len(bounds)]
    ranges = (
        f"`{column}` >= {bounds[start][0]} AND `{column}` <= {bounds[end - 1][1]}"
        for start, end in pairwise(splits)
    )
    return value.isNull() | F.expr(" OR ".join(ranges))


def enrich_with_lookups(
    df: DataFrame,
    key: str,
    lookup_cols: Sequence[str],
    apply_lookups: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the columns ``apply_lookups`` derives from ``lookup_cols`` to a wide DataFrame with a unique ``key``.

    Only ``key`` and ``lookup_cols`` go through the lookup shuffles. The wide rows are shuffled at most
    once, and not at all if they are already partitioned by ``key``.
    """
    return df.join(apply_lookups(df.select(key, *lookup_cols)).drop(*lookup_cols), key)
