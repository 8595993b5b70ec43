"""Migrate a modelling project end to end: sync its catalog, apply layouts and report each model's readiness."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph import find_min_origins
from ledgerloom.plans.catalog import merge
from ledgerloom.plans.catalog.documents import (
    extract_source_tables,
    find_unreadable_documents,
)
from ledgerloom.plans.catalog.jobs import render_synced_documents
from ledgerloom.plans.catalog.project import Project
from ledgerloom.plans.layout.assign import get_catalog_model_names, build_layout_plan
from ledgerloom.plans.layout.models import (
    migration_waves,
    model_index,
    resolve_source_usage,
)
from ledgerloom.plans.layout.requests import parse_requests
from ledgerloom.sources.files import write_tree
from ledgerloom.workspace import materialize, run_concurrently, store

# Conditions that block a model's migration, in the order they are reported.
_PROBLEM_CONDITIONS = {
    "undocumented": "is_synced IS NULL",
    "not_synced": "NOT is_synced",
    "ambiguous_layout": "layout_status = 'ambiguous'",
    "missing_input": "missing_inputs > 0",
    "unresolved_source": "NOT has_its_sources",
    "loop": "wave IS NULL",
}


def migrate_project(project: Project, environment: str, output_dir: str) -> DataFrame:
    """Write the migrated project to ``output_dir/project`` and return a readiness report. The input is not modified.

    Synced documents and rewritten SQL replace their originals regardless of model status, and all
    other files with text are copied as is. Also writes ``changes``, ``layout_plan``,
    ``unreadable_files`` and ``report`` to ``output_dir``.
    """
    catalog, index = run_concurrently(
        project.load, lambda: materialize(model_index(project.files))
    )
    layouts = build_layout_plan(
        get_catalog_model_names(catalog.models),
        index,
        parse_requests(project.sheet_rows),
    )
    columns, plan, waves = run_concurrently(
        partial(
            materialize,
            merge.sync_columns(catalog.models, catalog.definitions, project.policies),
        ),
        partial(store, layouts, f"{output_dir}/layout_plan"),
        partial(migration_waves, index),
    )
    changes = merge.build_change_log(columns)
    new_sql = plan.filter("new_text IS NOT NULL").selectExpr(
        "sql_path AS file_path", "new_text AS text"
    )
    new_texts = (
        render_synced_documents(project, columns)
        .select(new_sql.columns)
        .unionByName(new_sql)
    )
    output_files = project.files.join(new_texts, "file_path", "left").withColumn(
        "text", F.coalesce("text", "file_text")
    )
    unreadable_files = (
        project.files.filter("file_text IS NULL")
        .select("file_path")
        .union(find_unreadable_documents(catalog.documents))
        .distinct()
    )

    def write_report() -> DataFrame:
        sync_outcomes = merge.summarize_model_outcomes(
            catalog.models, catalog.inventory, changes
        )
        sources = resolve_source_usage(
            index, extract_source_tables(catalog.documents, environment)
        )
        return store(
            assess_readiness(index, sync_outcomes, plan, waves, sources),
            f"{output_dir}/report",
        )

    return run_concurrently(
        write_report,
        partial(
            write_tree, output_files.filter("text IS NOT NULL"), f"{output_dir}/project"
        ),
        partial(store, changes, f"{output_dir}/changes"),
        partial(store, unreadable_files, f"{output_dir}/unreadable_files"),
    )[0]


def assess_readiness(
    index: DataFrame,
    sync_outcomes: DataFrame,
    plan: DataFrame,
    waves: DataFrame,
    sources: DataFrame,
) -> DataFrame:
    """Return each model's ``problems`` and ``status``: blocked (any problem), waiting (blocked upstream) or ready.

    For a waiting model, ``waits_for`` is the alphabetically first blocked model among its transitive dependencies.
    """
    sync_summary = sync_outcomes.groupBy(F.lower("model").alias("model")).agg(
        F.expr("sum(columns_added + columns_updated) AS catalog_changes"),
        F.expr("every(outcome = 'synced') AS is_synced"),
    )
    problems = F.array_compact(
        F.array(
            *(
                F.when(F.expr(condition), name)
                for name, condition in _PROBLEM_CONDITIONS.items()
            )
        )
    )
    assessed_models = materialize(
        index.select("model", "upstream_models")
        .join(waves, "model")
        .join(sync_summary, "model", "left")
        .join(plan.selectExpr("model", "status AS layout_status"), "model", "left")
        .join(
            sources.groupBy("model").agg(
                F.expr("every(status = 'ok') AS has_its_sources")
            ),
            "model",
            "left",
        )
        .withColumn("problems", problems)
    )
    nodes = assessed_models.selectExpr(
        "model AS node",
        "upstream_models AS inputs",
        "IF(size(problems) > 0, model, NULL) AS origin",
    )
    return assessed_models.join(
        find_min_origins(nodes).toDF("model", "blocker"), "model", "left"
    ).selectExpr(
        "model",
        "wave",
        "coalesce(catalog_changes, 0) AS catalog_changes",
        "layout_status",
        "problems",
        "CASE WHEN size(problems) > 0 THEN 'blocked' WHEN blocker IS NULL THEN 'ready' ELSE 'waiting' END AS status",
        "IF(size(problems) = 0, blocker, NULL) AS waits_for",
    )
