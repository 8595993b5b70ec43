"""Three strategies for merging table definitions into catalog models. All tables are merged in one batch.

Each window partition covers at most one model. Its rows come from one document and one definition,
each a single input row, so a partition is never larger than what a task has already read.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.lookup import lookup
from ledgerloom.plans.catalog.definitions import parse_ddl_columns
from ledgerloom.plans.catalog.documents import (
    MODEL_KEY,
    explode_documented_columns,
    first_models,
)


def union_documented_and_defined(
    models: DataFrame, definitions: DataFrame, policies: Mapping[str, str]
) -> DataFrame:
    """Union each model's documented columns with its DDL columns, distinguished by ``is_documented``."""
    tables = lookup(
        models.select(*MODEL_KEY, "model", "table_key"),
        definitions,
        ["table_key"],
        "inner",
    )
    ddl_columns = parse_ddl_columns(tables, policies).selectExpr(
        *MODEL_KEY,
        "model",
        "position",
        "column_name",
        "description",
        "policy_tag",
        "false AS is_documented",
    )
    documented_columns = explode_documented_columns(models).selectExpr(
        "*", "true AS is_documented"
    )
    all_columns = documented_columns.unionByName(ddl_columns, allowMissingColumns=True)
    return all_columns.withColumn("column_key", F.lower("column_name"))


def sync_columns(
    models: DataFrame, definitions: DataFrame, policies: Mapping[str, str]
) -> DataFrame:
    """Fill in missing column metadata and append missing columns to each model, without overwriting values.

    Names match case-insensitively; if a name is duplicated, only the last entry is updated. ``action`` is
    added, updated or null, and ``changed_fields`` lists the fields that an update populated.
    """
    over_column_key = f"OVER (PARTITION BY {', '.join(MODEL_KEY)}, column_key)"

    def first_ddl_value_sql(field: str) -> str:
        return f"min_by({field}, IF(NOT is_documented AND {field} != '', position, NULL)) {over_column_key}"

    is_update_target = "is_documented AND position = last_entry"
    position_window = Window.partitionBy(*MODEL_KEY).orderBy(
        F.desc("is_documented"), "position"
    )
    return (
        union_documented_and_defined(models, definitions, policies)
        .repartition(*MODEL_KEY)
        .selectExpr(
            "*",
            f"max(IF(is_documented, position, NULL)) {over_column_key} AS last_entry",
            f"{first_ddl_value_sql('description')} AS defined_description",
            f"{first_ddl_value_sql('policy_tag')} AS defined_policy",
        )
        .filter("is_documented OR last_entry IS NULL")
        .selectExpr(
            "*",
            f"IF({is_update_target} AND description = '', defined_description, NULL) AS new_description",
            f"IF({is_update_target} AND NOT has_meta, defined_policy, NULL) AS new_policy",
        )
        .withColumn("position", F.row_number().over(position_window))
        .selectExpr(
            *MODEL_KEY,
            "model",
            "position",
            "column_name",
            "coalesce(new_description, description) AS description",
            "coalesce(new_policy, policy_tag) AS policy_tag",
            "IF(is_documented, nvl2(coalesce(new_description, new_policy), 'updated', NULL), 'added') AS action",
            """array_compact(array(nvl2(new_description, 'description', NULL), nvl2(new_policy, 'meta', NULL)))
               AS changed_fields""",
        )
    )


def find_missing_columns(models: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return DDL columns missing from each table's first model (case-sensitive), numbered after existing columns."""
    targets = first_models(models).selectExpr(
        *MODEL_KEY, "model", "table_key", "columns.column_name AS names"
    )
    return (
        parse_ddl_columns(targets.join(definitions, "table_key"))
        .filter("NOT array_contains(names, column_name)")
        .selectExpr("*", "size(names) AS documented")
        .selectExpr(
            *MODEL_KEY,
            "model",
            "documented + row_number() OVER (PARTITION BY table_key ORDER BY position) AS position",
            "column_name",
            "tag_values",
        )
    )


def sync_or_create_model_columns(
    models: DataFrame,
    definitions: DataFrame,
    policies: Mapping[str, str],
    default_document_path: str,
) -> DataFrame:
    """Upsert one model per table definition and return its columns: sync the table's first model or create one.

    Case-insensitive duplicates of an earlier column are skipped, or marked as removed if already
    documented. ``position`` is the ordinal before removals and ``final_position`` the ordinal after.
    A new model without columns has one row with a null ``column_name``.
    """
    targets = first_models(models).join(definitions, "table_key", "left_semi")
    synced = sync_columns(targets, definitions, policies).withColumn(
        "model", F.lower("model")
    )
    created = parse_ddl_columns(
        definitions.join(targets, "table_key", "left_anti"), policies, keep_empty=True
    ).select(
        F.lit(default_document_path).alias("file_path"),
        F.col("table_key").alias("model"),
        "position",
        "column_name",
        "description",
        "policy_tag",
        F.expr("'added' AS action"),
        F.expr("CAST(array() AS array<string>) AS changed_fields"),
    )
    return (
        synced.unionByName(created, allowMissingColumns=True)
        .repartition("model")
        .selectExpr(
            "*",
            "position > min(position) OVER (PARTITION BY model, lower(column_name)) AS is_repeat",
        )
        .filter("(is_repeat AND action = 'added') IS NOT TRUE")
        .withColumn("action", F.expr("IF(is_repeat, 'removed', action)"))
        .selectExpr(
            "* EXCEPT (is_repeat)",
            "model_position IS NULL AS is_new_model",
            "int(count_if(NOT is_repeat) OVER (PARTITION BY model ORDER BY position)) AS final_position",
        )
    )


def build_change_log(merged_columns: DataFrame) -> DataFrame:
    changed = merged_columns.filter("action IS NOT NULL")
    return changed.select(
        *MODEL_KEY, "model", "position", "column_name", "action", "changed_fields"
    )


def count_changes_per_document(changes: DataFrame) -> DataFrame:
    return _count_changes(changes, "file_path")


def summarize_model_outcomes(
    models: DataFrame, inventory: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each model's sync outcome or skip reason, with counts of added and updated columns."""
    return (
        lookup(
            models.drop("columns", "tests"),
            inventory.select("table_key", "status"),
            ["table_key"],
        )
        .join(_count_changes(changes, *MODEL_KEY), list(MODEL_KEY), "left")
        .selectExpr(
            *MODEL_KEY,
            "model",
            "IF(status = 'ok', 'synced', coalesce(status, 'not_in_inventory')) AS outcome",
            "coalesce(columns_added, 0) AS columns_added",
            "coalesce(columns_updated, 0) AS columns_updated",
        )
    )


def _count_changes(changes: DataFrame, *group_keys: str) -> DataFrame:
    counts = (
        F.expr(f"count_if(action = '{action}') AS columns_{action}")
        for action in ("added", "updated")
    )
    return changes.groupBy(*group_keys).agg(*counts)
