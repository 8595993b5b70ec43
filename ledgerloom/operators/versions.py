"""Deduplication of records with multiple versions per key."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, as ranked by ``order_by``.

    Spark optimizes this pattern into a window group limit on both sides of the shuffle. Each map task
    emits at most one row per key, so a key with many versions does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.select("*", row_number.alias("_place")).filter("_place = 1").drop("_place")
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle. Requires a flat schema.

    Streaming ``dropDuplicates`` sends all copies of a row to one task. This adds the partial aggregation it lacks.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
