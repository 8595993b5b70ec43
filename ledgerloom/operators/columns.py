"""Schema comparison and alignment for DataFrames."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class SchemaDiff:
    added: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()
    retyped: tuple[str, ...] = ()


def diff_schemas(
    old: StructType, new: StructType, ignore: Collection[str] = ()
) -> SchemaDiff:
    """Return the columns added, removed or changed in type from ``old`` to ``new``, ignoring name case."""
    old_types, new_types = (
        {
            field.name.lower(): field.dataType.simpleString()
            for field in schema
            if field.name not in ignore
        }
        for schema in (old, new)
    )
    return SchemaDiff(
        added=tuple(name for name in new_types if name not in old_types),
        removed=tuple(name for name in old_types if name not in new_types),
        retyped=tuple(
            name
            for name in new_types
            if old_types.get(name, new_types[name]) != new_types[name]
        ),
    )


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, casting existing columns and filling missing ones with null."""
    if rows.schema.simpleString() == schema.simpleString():
        return rows
    existing_cols = {name.lower() for name in rows.columns}
    columns = (
        F.col(f"`{name}`") if name.lower() in existing_cols else F.lit(None)
        for name in schema.names
    )
    return rows.select(
        [
            column.cast(field.dataType).alias(field.name)
            for column, field in zip(columns, schema)
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
