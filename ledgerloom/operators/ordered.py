"""Window functions for keys with too many rows for a single task.

Rows are range-partitioned into blocks of roughly equal size, regardless of skew in keys or timestamps.
The window runs within each block, and a second window over one or two rows per key and block propagates
values across block boundaries. Keys must not be null, and ``order`` must be unique within a key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.workspace import materialize


def with_lag(
    df: DataFrame, key: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``carry`` columns from the key's previous row (null for the first row)."""
    block_window = Window.partitionBy(*key, "_block").orderBy(*order)
    lagged_df = _range_partition(df, key, order).select(
        "*",
        F.lag(F.struct(*carry)).over(block_window).alias("previous"),
        F.lead(F.lit(False), 1, True).over(block_window).alias("_ends_block"),
    )
    block_starts = (
        lagged_df.filter("previous IS NULL OR _ends_block")
        .withColumn(
            "_across",
            F.lag(F.struct(*carry)).over(Window.partitionBy(*key).orderBy(*order)),
        )
        .filter("previous IS NULL")
        .select(*df.columns, F.col("_across").alias("previous"))
    )
    return (
        lagged_df.filter("previous IS NOT NULL")
        .select(*df.columns, "previous")
        .unionByName(block_starts)
    )


def with_preceding_max(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the maximum ``value`` over the key's preceding rows (null for the first row)."""
    partials = _prefix_scan(_range_partition(df, key, order), key, order, value, F.max)
    return partials.select(*df.columns, F.greatest("_within", "_carried").alias(name))


def with_row_number(
    df: DataFrame, key: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per key, or a global row number if ``key`` is empty."""
    partials = _prefix_scan(
        _range_partition(df, key, order), key, order, F.lit(1), F.sum
    )
    return partials.select(
        *df.columns, F.expr("1 + ifnull(_within, 0) + ifnull(_carried, 0)").alias(name)
    )


def _range_partition(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition into blocks and materialize them, since Spark resamples range bounds on each evaluation."""
    return materialize(
        df.repartitionByRange(*key, *order).withColumn("_block", F.spark_partition_id())
    )


def _prefix_scan(
    blocks: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    """Add ``agg_fn(value)`` over the block's preceding rows and over the key's preceding blocks."""
    preceding_rows = (
        Window.partitionBy(*key, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = (
        blocks.groupBy(*key, "_block")
        .agg(agg_fn(value).alias("_total"))
        .select(
            *key, "_block", agg_fn("_total").over(preceding_blocks).alias("_carried")
        )
    )
    return blocks.select("*", agg_fn(value).over(preceding_rows).alias("_within")).join(
        prefix_df, [*key, "_block"]
    )
