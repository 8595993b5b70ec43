"""Warehouse table metadata and the resolution of inventory entries to tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import ddl
from ledgerloom.functions.ddl import DEFAULT_POLICIES

_LOCATION_COLUMNS = ("database_name", "schema_name")


def parse_ddl_columns(
    tables: DataFrame,
    policies: Mapping[str, str] = DEFAULT_POLICIES,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Parse each table's ``ddl`` into one row per column, without a shuffle.

    Adds position, column_name, data_type, description, tags, tag_values and policy_tag. With
    ``keep_empty``, a table without columns produces one row in which these are null.
    """
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    passthrough_columns = [name for name in tables.columns if name != "ddl"]
    return (
        tables.select(
            *passthrough_columns,
            explode_fn(ddl.extract_column_lines("ddl")).alias("_index", "_line"),
        )
        .select(
            *passthrough_columns,
            F.expr("_index + 1 AS position"),
            ddl.column_name("_line").alias("column_name"),
            ddl.extract_column_type("_line").alias("data_type"),
            ddl.extract_comment("_line").alias("description"),
            ddl.extract_tag_list("_line").alias("_tag_list"),
        )
        .withColumns(
            {"tags": ddl.tags("_tag_list"), "tag_values": ddl.tag_values("_tag_list")}
        )
        .withColumn("policy_tag", ddl.policy("tag_values", policies))
        .drop("_tag_list")
    )


def get_information_schema_columns(tables: DataFrame) -> DataFrame:
    """Return the information schema columns of each ``table_id``, with their tag references.

    Returns position, column_name and tags. Both input arrays are unordered and may contain duplicates.
    A union followed by an aggregation joins them and numbers the columns in a single shuffle.
    """
    columns = tables.selectExpr(
        "table_id", "inline(info_columns)", "true AS is_listed"
    ).drop("data_type")
    tags = (
        tables.selectExpr("table_id", "posexplode(tag_refs) AS (place, ref)")
        .filter("ref.tag_name != '' AND ref.tag_value != ''")
        .selectExpr(
            "table_id",
            "ref.column_name",
            "struct(place, ref.tag_name || ': ' || ref.tag_value AS text) AS tag",
        )
    )
    ordinal_window = Window.partitionBy("table_id").orderBy(
        F.asc_nulls_last("ordinal"), "column_name"
    )
    return (
        columns.unionByName(tags, allowMissingColumns=True)
        .filter("column_name IS NOT NULL")
        .repartition("table_id")
        .groupBy("table_id", "column_name")
        .agg(
            F.bool_or("is_listed").alias("is_listed"),
            F.min("ordinal_position").alias("ordinal"),
            F.expr("sort_array(collect_list(tag)).text AS tags"),
        )
        .filter("is_listed")
        .select(
            "table_id",
            F.row_number().over(ordinal_window).alias("position"),
            "column_name",
            "tags",
        )
    )


def resolve_inventory(sheet_rows: DataFrame, warehouse_tables: DataFrame) -> DataFrame:
    """Resolve the last inventory sheet row for each ``table_key`` to its warehouse table.

    The status is ok, or indicates what is missing: no_location, no_table or no_ddl.
    """
    location_exprs = (
        f"upper(nullif(nullif(trim(entry.{name}), ''), 'nan')) AS {name}"
        for name in _LOCATION_COLUMNS
    )
    latest_entries = (
        sheet_rows.filter("sheet = 'inventory' AND trim(table_name) != ''")
        .groupBy(F.expr("lower(trim(table_name)) AS table_key"))
        .agg(F.max(F.struct("row_id", *_LOCATION_COLUMNS)).alias("entry"))
        .selectExpr("table_key", "entry.row_id", *location_exprs)
    )
    tables = warehouse_tables.groupBy(
        F.lower("table_name").alias("table_key"),
        *(F.upper(name).alias(name) for name in _LOCATION_COLUMNS),
    ).agg(
        F.min("table_id").alias("table_id"),
        F.expr("min_by(ddl IS NULL, table_id) AS lacks_ddl"),
    )
    return latest_entries.join(
        tables, ["table_key", *_LOCATION_COLUMNS], "left"
    ).selectExpr(
        "table_key",
        "row_id",
        *_LOCATION_COLUMNS,
        "table_id",
        """CASE WHEN database_name IS NULL OR schema_name IS NULL THEN 'no_location'
                WHEN table_id IS NULL THEN 'no_table'
                WHEN lacks_ddl THEN 'no_ddl'
                ELSE 'ok' END AS status""",
    )


def get_inventory_definitions(
    inventory: DataFrame, warehouse_tables: DataFrame
) -> DataFrame:
    """Return the ``ddl`` for each successfully resolved ``table_key``."""
    resolved_df = inventory.filter("status = 'ok'").select("table_key", "table_id")
    return resolved_df.join(
        warehouse_tables.select("table_id", "ddl"), "table_id"
    ).drop("table_id")
