"""Fuzzy joins on edit distance that avoid comparing all pairs of names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    column: str,
    max_distance: int,
) -> DataFrame:
    """Join rows with equal ``key`` whose ``column`` values are at most ``max_distance`` edits apart.

    Returns the key, both rows as structs ``left`` and ``right``, and their Levenshtein ``distance``.
    The result may contain duplicate pairs.

    Each right value is split into ``max_distance + 1`` segments, so at least one must appear unchanged
    in a matching left value, offset by at most ``max_distance``. Only values that share such a segment
    are compared (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Pass the smaller side as ``left``.
    """
    num_segments = max_distance + 1
    offsets = f"sequence({-max_distance}, {max_distance})"
    start, end = (
        f"int(_length * {index} DIV {num_segments})"
        for index in ("_piece", "(_piece + 1)")
    )

    def explode_segments(
        df: DataFrame, side: str, length_deltas: str, shifts: str
    ) -> DataFrame:
        segment_expr = f"substring({side}.{column}, greatest({start} + shift, 0) + 1, {end} - {start})"
        return (
            df.selectExpr(*key, f"struct(*) AS {side}")
            .selectExpr(
                "*",
                f"explode(transform({length_deltas}, n -> length({side}.{column}) + n)) AS _length",
            )
            .selectExpr("*", f"explode(sequence(0, {max_distance})) AS _piece")
            .selectExpr(
                "*",
                f"explode(array_distinct(transform({shifts}, shift -> {segment_expr}))) AS _text",
            )
        )

    return (
        explode_segments(left, "left", offsets, offsets)
        .join(
            explode_segments(right, "right", "array(0)", "array(0)"),
            [*key, "_length", "_piece", "_text"],
        )
        .select(
            *key,
            "left",
            "right",
            F.levenshtein(f"left.{column}", f"right.{column}").alias("distance"),
        )
        .filter(f"distance <= {max_distance}")
    )
