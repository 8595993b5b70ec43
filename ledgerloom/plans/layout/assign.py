"""Select a layout for every catalog model and apply it to the model's SQL and data."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import model_text
from ledgerloom.functions.expressions import sql_case_when
from ledgerloom.operators.columns import union_all
from ledgerloom.plans.catalog.documents import (
    parse_catalog_documents,
    find_unreadable_documents,
)
from ledgerloom.plans.layout.models import model_index
from ledgerloom.plans.layout.requests import select_best_requests, parse_requests
from ledgerloom.sources.files import write_tree
from ledgerloom.sources.stored import Layout, StoredTable
from ledgerloom.workspace import materialize, run_concurrently, store

log = logging.getLogger(__name__)


def build_layout_plan(
    models: DataFrame, index: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each ``model`` with its unique best-matching request, a ``status`` and, if updated, its ``new_text``."""
    best_requests = (
        select_best_requests(requests, index)
        .alias("best")
        .join(
            requests.alias("request"),
            F.expr("best.row_id = request.row_id AND rivals = 1"),
            "left",
        )
        .select("model", "rivals", "request.*")
    )
    missing_config = model_text.missing_layout_config(
        "settings", "partition_column", "partition_type", "cluster_columns"
    )
    status_sql = sql_case_when(
        ("sql_path IS NULL", "'no-sql'"),
        ("rivals IS NULL", "'no-match'"),
        ("rivals > 1", "'ambiguous'"),
        ("settings IS NULL", "'no-config'"),
        (model_text.is_view("settings"), "'is-view'"),
        ("size(added_settings) = 0", "'no-op'"),
        otherwise="'updated'",
    )
    is_updated = F.expr("status = 'updated'")
    new_text = model_text.append_config("sql_text", "settings", "added_settings")
    return (
        models.join(index, "model", "left")
        .join(best_requests, "model", "left")
        .withColumn("settings", model_text.extract_config("sql_text"))
        .withColumn("added_settings", missing_config)
        .withColumn("status", F.expr(status_sql))
        .select(
            "model",
            "sql_path",
            "status",
            "row_id",
            "partition_column",
            "partition_type",
            "cluster_columns",
            F.when(is_updated, F.col("added_settings")).alias("added_settings"),
            F.when(is_updated, new_text).alias("new_text"),
        )
    )


def get_catalog_model_names(catalog_entries: DataFrame) -> DataFrame:
    """Return the distinct ``model`` names in the catalog, normalized to match SQL file names."""
    return (
        catalog_entries.selectExpr("lower(trim(model)) AS model")
        .filter("model != ''")
        .distinct()
    )


def summarize_plan(plan: DataFrame) -> DataFrame:
    return plan.selectExpr(
        "count(*) AS models",
        "count(row_id) AS models_with_request",
        "count(new_text) AS models_updated",
    )


def assign_layouts(
    project_files: DataFrame, sheet_rows: DataFrame, output_dir: str
) -> DataFrame:
    """Write a project's layout plan, summary counts and list of unreadable documents to ``output_dir``."""
    parsed_documents = parse_catalog_documents(project_files).selectExpr(
        "file_path", "status", "models.name AS names"
    )
    documents, index = run_concurrently(
        lambda: materialize(parsed_documents),
        lambda: materialize(
            model_index(project_files).select("model", "sql_path", "sql_text")
        ),
    )
    models = get_catalog_model_names(documents.selectExpr("explode(names) AS model"))
    plan = store(
        build_layout_plan(models, index, parse_requests(sheet_rows)),
        f"{output_dir}/plan",
    )
    run_concurrently(
        lambda: store(summarize_plan(plan), f"{output_dir}/summary"),
        lambda: store(
            find_unreadable_documents(documents), f"{output_dir}/unreadable_documents"
        ),
    )
    return plan


def write_updated_models(plan: DataFrame, output_dir: str) -> DataFrame:
    """Write the new SQL of the plan's updated models to ``output_dir/models``, preserving their project paths."""
    updated = plan.filter("status = 'updated'").select(
        "model", "sql_path", "added_settings", "new_text"
    )
    file_count = write_tree(
        updated.selectExpr("sql_path AS file_path", "new_text AS text"),
        f"{output_dir}/models",
    )
    log.info("wrote %d models to %s", file_count, output_dir)
    return updated


def write_tables_with_layout(
    plan: DataFrame,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    grain: str = "day",
) -> DataFrame:
    """Overwrite each table at ``output_dir/<model>`` using the layout planned for its model.

    A table with no selected request is written without a layout. Returns per-partition statistics read back
    from the output. Null timestamps form one partition, as does an entire unpartitioned table.
    """
    tables = {name.lower(): df for name, df in tables.items()}
    table_plans = plan.filter(F.col("model").isin(list(tables))).select(
        "model", "status", "partition_column", "cluster_columns"
    )
    partition_key = f"partition_{grain}"
    layouts = {
        model: Layout(cluster_by or (), column, grain, partition_key)
        for model, _, column, cluster_by in table_plans.collect()
    }

    def write_table(model: str, layout: Layout) -> DataFrame:
        table = StoredTable(plan.sparkSession, f"{output_dir}/{model}", layout)
        table.replace(tables[model])
        partition_date, timestamp = (
            (F.col(partition_key), F.col(layout.partition_by))
            if layout.partition_by
            else (F.lit(None), F.lit(None))
        )
        return table.read().select(
            F.lit(model), partition_date.cast("date"), timestamp.cast("timestamp_ntz")
        )

    written_dfs = run_concurrently(
        *(partial(write_table, model, layouts.get(model, Layout())) for model in tables)
    )
    aggregations = (
        F.count("*").alias("row_count"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )
    partitions = union_all(
        df.toDF("model", partition_key, "at") for df in written_dfs
    ).groupBy("model", partition_key)
    return table_plans.join(partitions.agg(*aggregations), "model", "right")
