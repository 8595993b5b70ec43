"""Reduce shuffle and sort cost for rows with many string columns by packing them into one."""

from collections.abc import Callable, Sequence
from operator import itemgetter

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import sql_text

_SEPARATOR = sql_text("\x1f")
_NULL_MARK = sql_text("\x1e")


def apply_with_packed_strings(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    first: Sequence[str] = (),
) -> DataFrame:
    """Compute ``transform(df)`` with the string columns packed into one. The transform must only pass them through.

    Each string column has its own per-row offset and padding, which compress poorly. List low-cardinality columns
    in ``first`` so they form a repeating prefix. Rows whose strings contain the separator, the null marker or
    invalid UTF-8 fall back to an array. Spark cannot prune packed columns, so only pack when all columns are used.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    if len(string_cols) < 2:
        return transform(df)
    string_cols = [
        name for name in dict.fromkeys([*first, *string_cols]) if name in string_cols
    ]
    quoted_cols = ", ".join(f"`{name}`" for name in string_cols)
    null_safe_cols = ", ".join(
        f"coalesce(`{name}`, {_NULL_MARK})" for name in string_cols
    )
    concat_expr = f"concat_ws(' ', {quoted_cols})"
    can_pack = f"is_valid_utf8({concat_expr}) AND NOT contains({concat_expr}, {_SEPARATOR}) AND NOT contains({concat_expr}, {_NULL_MARK})"
    transformed_df = transform(
        df.selectExpr(
            *(
                f"`{name}`"
                for name, _ in sorted(df.dtypes, key=itemgetter(1))
                if name not in string_cols
            ),
            f"IF({can_pack}, NULL, array({quoted_cols})) AS _listed",
            f"IF({can_pack}, concat_ws({_SEPARATOR}, {null_safe_cols}), NULL) AS _packed",
        )
    )
    exprs = {
        name: f"`{name}`"
        for name in transformed_df.columns
        if name not in ("_listed", "_packed")
    }
    exprs |= {
        name: f"get(_texts, {index}) AS `{name}`"
        for index, name in enumerate(string_cols)
    }
    unpack_expr = f"transform(split(_packed, {_SEPARATOR}), text -> IF(text = {_NULL_MARK}, NULL, text))"
    unpacked_df = transformed_df.selectExpr(
        "*", f"coalesce({unpack_expr}, _listed) AS _texts"
    )
    return unpacked_df.selectExpr(
        *(exprs[name] for name in dict.fromkeys([*df.columns, *exprs]) if name in exprs)
    )
