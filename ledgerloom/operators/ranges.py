"""Range partitioning for joining and clustering wide rows in a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_COLUMN = "_range"

_MIN_RANGES = 8
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 1_000_000
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class RangePartitioner:
    """Partition rows into contiguous ranges of the sort key ``order``, up to about ``rows_per_range`` rows each.

    After a join, ``repartitionByRange`` computes all rows once for sampling and adds a second shuffle.
    This class samples the bounds up front, from the sort columns only, and joins within each range.
    End ``order`` with a unique key so that heavily skewed values are also split across ranges.
    """

    def __init__(
        self, rows: DataFrame, order: Sequence[Column], rows_per_range: int = 150_000
    ):
        self._place = F.struct(
            *(column.alias(f"by_{index}") for index, column in enumerate(order))
        )
        row_count = rows.count()
        self.count = max(
            row_count // rows_per_range + 1,
            rows.sparkSession.sparkContext.defaultParallelism,
            _MIN_RANGES,
        )
        sample_size = min(self.count * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
        scale_expr = f"{self.count}L DIV size(places)"
        bounds_df = (
            rows.select(self._place.alias("place"))
            .sample(sample_size / max(row_count, sample_size), seed=0)
            .selectExpr("sort_array(collect_list(place)) AS places")
            .selectExpr(
                f"filter(places, (place, at) -> at > 0 AND at * {scale_expr} > (at - 1) * {scale_expr}) AS bounds"
            )
        )
        (bounds_json,) = bounds_df.select(
            F.to_json("bounds", _TIMESTAMP_FORMAT_OPTIONS)
        ).first()
        self._bounds = F.from_json(
            F.lit(bounds_json),
            bounds_df.schema["bounds"].dataType,
            _TIMESTAMP_FORMAT_OPTIONS,
        )

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add each row's range ID as ``RANGE_COLUMN``, using a binary search over the bounds."""

        def advance(range_id: Column, step: Column) -> Column:
            return F.when(
                F.get(self._bounds, range_id + step - 1) <= self._place, range_id + step
            ).otherwise(range_id)

        steps = F.lit(
            [1 << bit for bit in reversed(range((self.count - 1).bit_length()))]
        )
        return rows.withColumn(
            RANGE_COLUMN, F.coalesce(F.aggregate(steps, F.lit(0), advance), F.lit(0))
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition rows that already have a range ID into one partition per range."""
        return rows.repartitionById(self.count, RANGE_COLUMN)

    def join(
        self, rows: DataFrame, narrow_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Inner join two DataFrames that have range IDs, with one partition per range. Join keys are null-safe.

        Each task builds an in-memory hash table from one range of ``narrow_df``; ``rows`` is the streamed side.
        """
        return self.join_spread(rows, self.spread(narrow_df), on)

    def join_spread(
        self,
        rows: DataFrame,
        narrow_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Like ``join``, for a ``narrow_df`` already partitioned by ``spread``. Supports inner and left joins."""
        right_aliases = {name: f"_their_{name}" for name in (RANGE_COLUMN, *on)}
        conditions = (
            f"{name} {'=' if name == RANGE_COLUMN else '<=>'} {alias}"
            for name, alias in right_aliases.items()
        )
        build_df = narrow_df.withColumnsRenamed(right_aliases).hint("shuffle_hash")
        return (
            self.spread(rows)
            .join(build_df, F.expr(" AND ".join(conditions)), how)
            .drop(*right_aliases.values())
        )
