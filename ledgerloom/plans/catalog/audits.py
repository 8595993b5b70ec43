"""Audits for schema drift between the catalog and the warehouse, and for unprotected sensitive columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph import find_nearest_origins
from ledgerloom.operators.lookup import lookup
from ledgerloom.operators.spelling import fuzzy_join
from ledgerloom.plans.catalog.definitions import parse_ddl_columns
from ledgerloom.plans.catalog.documents import MODEL_KEY
from ledgerloom.plans.catalog.merge import union_documented_and_defined
from ledgerloom.workspace import materialize


def detect_schema_drift(
    models: DataFrame, definitions: DataFrame, policies: Mapping[str, str]
) -> DataFrame:
    """Find undocumented columns, stale columns and policy mismatches for each model with a table definition."""
    finding = """CASE WHEN NOT is_documented THEN 'undocumented' WHEN NOT is_defined THEN 'stale'
                      WHEN catalog_policy IS DISTINCT FROM ddl_policy THEN 'policy_differs' END AS finding"""
    return (
        union_documented_and_defined(
            _filter_defined_models(models, definitions), definitions, policies
        )
        .groupBy(*MODEL_KEY, "model", "column_key")
        .agg(
            F.expr("bool_or(is_documented) AS is_documented"),
            F.expr("bool_or(NOT is_documented) AS is_defined"),
            F.expr(
                "min_by(policy_tag, position) FILTER (WHERE is_documented) AS catalog_policy"
            ),
            F.expr(
                "min_by(policy_tag, position) FILTER (WHERE NOT is_documented) AS ddl_policy"
            ),
        )
        .selectExpr(
            *MODEL_KEY, "model", "column_key", finding, "catalog_policy", "ddl_policy"
        )
        .filter("finding IS NOT NULL")
    )


def find_misspelled_columns(
    models: DataFrame,
    definitions: DataFrame,
    policies: Mapping[str, str],
    max_distance: int,
) -> DataFrame:
    """Suggest the closest undocumented column name for documented columns that are missing from their table."""
    window = f"OVER (PARTITION BY {', '.join(MODEL_KEY)}, column_key)"
    unmatched = materialize(
        union_documented_and_defined(
            _filter_defined_models(models, definitions), definitions, policies
        )
        .selectExpr(
            "*",
            f"min(is_documented) {window} = max(is_documented) {window} AS is_one_sided",
        )
        .filter("is_one_sided")
        .select(*MODEL_KEY, "is_documented", "position", "column_name", "column_key")
    )
    candidates = fuzzy_join(
        unmatched.filter("is_documented"),
        unmatched.filter("NOT is_documented"),
        MODEL_KEY,
        "column_key",
        max_distance,
    )
    return (
        candidates.groupBy(*MODEL_KEY, "left.position", "left.column_name")
        .agg(
            F.expr(
                "min(struct(distance, right.position, right.column_name)) AS nearest"
            )
        )
        .selectExpr(
            "* EXCEPT (nearest)",
            "nearest.column_name AS suggested_name",
            "nearest.distance",
        )
    )


def compute_policy_coverage(warehouse_tables: DataFrame) -> DataFrame:
    """Count described and protected columns per schema, and red-tagged columns that only have the amber policy."""
    is_first_table_row = "coalesce(position, 1) = 1"
    metric_conditions = {
        "table_count": is_first_table_row,
        "tables_without_ddl": "lacks_ddl",
        "column_count": "position IS NOT NULL",
        "described_columns": "description != ''",
        "amber_columns": "policy_tag = 'amber'",
        "red_columns": "policy_tag = 'red'",
        "unprotected_columns": "position IS NOT NULL AND policy_tag IS NULL",
        "red_as_amber_columns": "policy_tag = 'amber' AND array_contains(tag_values, 'red')",
    }
    tables = warehouse_tables.selectExpr(
        "database_name", "schema_name", "ddl", "ddl IS NULL AS lacks_ddl"
    )
    return (
        parse_ddl_columns(tables, {"amber": "amber", "red": "red"}, keep_empty=True)
        .groupBy("database_name", "schema_name")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
    )


def find_untagged_downstream(
    model_index: DataFrame, definitions: DataFrame, tag_value: str
) -> DataFrame:
    """Find columns that lack ``tag_value`` but are downstream of a column that has it, tracing lineage by name.

    Returns the hop count to the nearest tagged column and its model, breaking ties by the smallest model name.
    """
    tables = model_index.select("model", "upstream_models").join(
        definitions.withColumnRenamed("table_key", "model"), "model"
    )
    columns = materialize(
        parse_ddl_columns(tables)
        .groupBy("model", "upstream_models", F.lower("column_name").alias("column_key"))
        .agg(F.bool_or(F.array_contains("tag_values", tag_value)).alias("is_tagged"))
    )
    edges = columns.filter("NOT is_tagged").selectExpr(
        "model", "column_key", "explode(upstream_models) AS upstream"
    )
    untagged_nodes = (
        lookup(
            edges,
            columns.selectExpr("model AS upstream", "column_key"),
            ["upstream", "column_key"],
            "inner",
        )
        .groupBy(F.struct("model", "column_key").alias("node"))
        .agg(F.expr("collect_list(struct(upstream AS model, column_key)) AS inputs"))
    )
    tagged_nodes = columns.filter("is_tagged").selectExpr(
        "struct(model, column_key) AS node", "model AS origin"
    )
    reachable_nodes = find_nearest_origins(
        untagged_nodes.unionByName(tagged_nodes, allowMissingColumns=True)
    )
    return reachable_nodes.filter("distance > 0").selectExpr(
        "node.*", "distance", "origin AS origin_model"
    )


def _filter_defined_models(models: DataFrame, definitions: DataFrame) -> DataFrame:
    return lookup(models, definitions.select("table_key"), ["table_key"], "left_semi")
