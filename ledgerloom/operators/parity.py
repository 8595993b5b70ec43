"""Parity checks between two builds of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerloom.functions.expressions import sql_text


def compare_tables(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    tolerance: float = 1e-7,
) -> DataFrame:
    """Count matching and mismatching values per column, and the keys present in only one table.

    ``key`` must be unique in both tables. Comparison is null-safe, and numbers within ``tolerance``
    are treated as equal. All columns are compared in a single join and aggregation.
    """

    def build_match_condition(name: str) -> str:
        is_equal = f"l.`{name}` <=> r.`{name}`"
        is_numeric = all(
            isinstance(df.schema[name].dataType, NumericType) for df in (left, right)
        )
        return (
            f"({is_equal} OR abs(try_subtract(l.`{name}`, r.`{name}`)) <= {tolerance})"
            if is_numeric
            else is_equal
        )

    in_both = "l IS NOT NULL AND r IS NOT NULL"
    match_counts = ", ".join(
        f"struct({sql_text(name)}, count_if({in_both} AND {build_match_condition(name)}))"
        for name in columns
    )
    return (
        left.select(*key, F.struct(*columns).alias("l"))
        .join(right.select(*key, F.struct(*columns).alias("r")), list(key), "full")
        .selectExpr(
            f"array({match_counts}) AS cells",
            f"count_if({in_both}) AS shared",
            "count_if(r IS NULL) AS only_left",
            "count_if(l IS NULL) AS only_right",
        )
        .selectExpr(
            "inline(cells) AS (column_name, equal_rows)",
            "shared",
            "only_left",
            "only_right",
        )
        .selectExpr(
            "column_name",
            "equal_rows",
            "shared - equal_rows AS different_rows",
            "only_left",
            "only_right",
        )
    )
