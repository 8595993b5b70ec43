"""Finding the period in force at a moment, where periods may overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import epoch_micros
from ledgerloom.operators.lookup import lookup

# Time is cut into nested cells of 1, 16, 256, ... microseconds; a cell is a time shifted right.
_BUCKET_SHIFTS = "sequence(0, 60, 4)"
_UNBOUNDED_END = 2**62


def point_in_time_join(
    rows: DataFrame,
    periods: DataFrame,
    *,
    key: str,
    at: str,
    start: str,
    end: str,
    tie_break: str,
    beside: DataFrame | None = None,
    list_limit: int = 64,
) -> DataFrame:
    """Add ``period``, a struct of the columns of ``periods``, and ``period_count`` to every row.

    A period of the row's key applies if ``start`` < ``at`` < ``end``; a null end is open. Of those
    that apply, the one with the latest start and then the greatest ``tie_break`` is given.
    The columns of ``beside``, which has one row per key, are looked up in the same step.

    A key's periods are gathered in one list if they number ``list_limit`` at most, which makes this
    a single lookup. Keys with more go through time cells, so rows are never paired with all the
    periods of their key. One small job on ``periods`` runs at once to see whether there are such keys.
    """
    others = [name for name in periods.columns if name not in (key, start, tie_break)]
    valid = periods.filter(
        f"{start} IS NOT NULL AND ({end} IS NULL OR {end} > {start})"
    ).select(key, F.struct(start, tie_break, *others).alias("period"))
    crowded = valid.groupBy(key).count().filter(f"count > {list_limit}")
    if crowded.isEmpty():
        return _join_by_array_filter(rows, valid, beside, key, at, start, end)

    sized = lookup(valid, crowded, [key])
    moments = rows.select(key, at).distinct().join(crowded, key, "left_semi")
    found = _join_by_time_buckets(
        moments, sized.filter("count IS NOT NULL"), key, at, start, end
    )
    listed = _join_by_array_filter(
        rows, sized.filter("count IS NULL"), beside, key, at, start, end
    )
    return (
        lookup(listed, found, [key, at])
        .withColumn("period", F.coalesce("_period", "period"))
        .withColumn("period_count", F.coalesce("_count", "period_count"))
        .drop("_period", "_count")
    )


def _join_by_array_filter(
    rows: DataFrame,
    periods: DataFrame,
    beside: DataFrame | None,
    key: str,
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    gathered = [F.collect_list("period").alias("_periods")]
    if beside is not None:
        periods = periods.unionByName(beside, allowMissingColumns=True)
        gathered += [
            F.first(name, ignorenulls=True).alias(name)
            for name in beside.columns
            if name != key
        ]
    lists = periods.groupBy(key).agg(*gathered)
    applies = f"p.{start} < {at} AND (p.{end} IS NULL OR p.{end} > {at})"
    return (
        lookup(rows, lists, [key])
        .selectExpr("*", f"filter(_periods, p -> {applies}) AS _in_force")
        .selectExpr(
            "*",
            "array_max(_in_force) AS period",
            "coalesce(array_size(_in_force), 0L) AS period_count",
        )
        .drop("_periods", "_in_force")
    )


def _join_by_time_buckets(
    moments: DataFrame, periods: DataFrame, key: str, at: str, start: str, end: str
) -> DataFrame:
    """Tile each period with the largest cells that fit, then probe the 16 cells around each moment.

    The tiles of a period are disjoint, so a moment meets each period that covers it exactly once.
    """
    tiles = (
        periods.select(
            key,
            "period",
            epoch_micros(f"period.{start}").alias("_start"),
            F.coalesce(epoch_micros(f"period.{end}"), F.lit(_UNBOUNDED_END)).alias(
                "_end"
            ),
            F.explode(F.expr(_BUCKET_SHIFTS)).alias("_shift"),
        )
        .selectExpr(
            "*",
            "shiftright(_start, _shift) + 1 AS _first",
            "shiftright(_end, _shift) - 1 AS _last",
        )
        .filter("_first <= _last")
        .selectExpr(
            "*",
            """explode(array_union(sequence(_first, least(_first + 14, _last)),
                                   sequence(greatest(_last - 14, _first), _last))) AS _cell""",
        )
        .filter("(_cell & ~15) < _first OR (_cell | 15) > _last")
        .groupBy(key, "_shift", "_cell")
        .agg(F.max("period").alias("_period"), F.count("*").alias("_count"))
    )
    probes = moments.select(
        key,
        at,
        epoch_micros(at).alias("_at"),
        F.explode(F.expr(_BUCKET_SHIFTS)).alias("_shift"),
    ).selectExpr(key, at, "_shift", "shiftright(_at, _shift) AS _cell")
    return (
        lookup(probes, tiles, [key, "_shift", "_cell"], "inner")
        .groupBy(key, at)
        .agg(F.max("_period").alias("_period"), F.sum("_count").alias("_count"))
    )
