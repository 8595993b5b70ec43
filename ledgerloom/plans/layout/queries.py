"""Model and layout queries over a directory of source tables. Writes go to ``out``, or a new directory by default."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.catalog.documents import (
    parse_catalog_documents,
    extract_source_tables,
)
from ledgerloom.plans.catalog.project import Project
from ledgerloom.plans.layout.assign import assign_layouts, write_updated_models
from ledgerloom.plans.layout.migration import migrate_project
from ledgerloom.plans.layout.models import (
    migration_waves,
    model_index,
    resolve_source_usage,
)
from ledgerloom.plans.layout.requests import match_requests, parse_requests
from ledgerloom.sources.tables import Sources
from ledgerloom.workspace import new_output_path


def model_sql_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's SQL file path, number of copies and upstream models."""
    return model_index(Sources(spark, data_dir)["project_files"]).drop("sql_text")


def model_migration_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign models to migration waves in dependency order. Dependency cycles result in a null wave."""
    return migration_waves(model_index(Sources(spark, data_dir)["project_files"]))


def model_source_usage(
    spark: SparkSession, data_dir: str, environment: str = "prod"
) -> DataFrame:
    """Resolve each model's source table locations in ``environment``, flagging missing or conflicting declarations."""
    files = Sources(spark, data_dir)["project_files"]
    return resolve_source_usage(
        model_index(files),
        extract_source_tables(parse_catalog_documents(files), environment),
    )


def layout_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the layout sheet into requests: partition column and type, cluster columns and a specificity score."""
    return parse_requests(Sources(spark, data_dir)["sheet_rows"])


def layout_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's matching requests: those whose columns all occur in its SQL as whole identifiers."""
    sources = Sources(spark, data_dir)
    return match_requests(
        parse_requests(sources["sheet_rows"]), model_index(sources["project_files"])
    )


def layout_assign(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Select a layout for every catalog model, and report whether its SQL needs updating or why it is skipped."""
    sources = Sources(spark, data_dir)
    plan = assign_layouts(
        sources["project_files"],
        sources["sheet_rows"],
        out or new_output_path(spark, "layout"),
    )
    return plan.drop("added_settings", "new_text")


def layout_rewrite_sql(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Add missing partition and cluster config to each model's SQL, then write and return the updated models."""
    sources = Sources(spark, data_dir)
    out = out or new_output_path(spark, "layout")
    return write_updated_models(
        assign_layouts(sources["project_files"], sources["sheet_rows"], out), out
    )


def project_migration_run(
    spark: SparkSession,
    data_dir: str,
    environment: str = "prod",
    out: str | None = None,
) -> DataFrame:
    """Write the project with its catalog synced and layouts applied, and report which models are ready to migrate."""
    return migrate_project(
        Project.from_tables(spark, data_dir),
        environment,
        out or new_output_path(spark, "migration"),
    )
