"""Catalog queries over a directory of source tables. Queries that write use ``out``, or a new directory by default."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.ddl import DEFAULT_POLICIES
from ledgerloom.plans.catalog import audits, documents, jobs, merge
from ledgerloom.plans.catalog.definitions import (
    parse_ddl_columns,
    get_inventory_definitions,
)
from ledgerloom.plans.catalog.project import Project
from ledgerloom.plans.layout.models import model_index
from ledgerloom.sources.tables import Sources
from ledgerloom.workspace import new_output_path, store


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.parse_catalog_documents(Sources(spark, data_dir)["project_files"])


def ddl_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns, comments and tags of every table definition in the warehouse."""
    columns = parse_ddl_columns(Sources(spark, data_dir)["warehouse_tables"])
    return columns.select("table_id", "position", "column_name", "description", "tags")


def column_policies(
    spark: SparkSession, data_dir: str, policies: Mapping[str, str] = DEFAULT_POLICIES
) -> DataFrame:
    """Derive each column's access policy from its sensitivity tags. By default amber takes precedence over red."""
    columns = parse_ddl_columns(Sources(spark, data_dir)["warehouse_tables"], policies)
    return columns.select(
        "table_id", "position", "column_name", "tag_values", "policy_tag"
    )


def inventory_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned table inventory, with each entry's warehouse table or the reason it is unmatched."""
    return Project.from_tables(spark, data_dir).inventory()


def catalog_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all catalog documents in a deterministic order, with their status and model names."""
    return documents.scan_catalog(Sources(spark, data_dir)["project_files"])


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every documented column with its description and policy."""
    return documents.explode_documented_columns(
        documents.models(_load_documents(spark, data_dir))
    )


def source_declarations(
    spark: SparkSession, data_dir: str, environment: str = "prod"
) -> DataFrame:
    """Return every declared source table with its location in ``environment`` and its freshness thresholds."""
    return documents.extract_source_tables(
        _load_documents(spark, data_dir), environment
    )


def declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every data test declared in the catalog, with its row filter, for a test runner to execute."""
    return documents.tests(documents.models(_load_documents(spark, data_dir))).drop(
        "timestamp_column"
    )


def catalog_from_ddl(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Generate a catalog document per schema from table DDL, and return the columns written."""
    return jobs.generate_from_ddl(
        Project.from_tables(spark, data_dir), out or new_output_path(spark, "catalog")
    )


def catalog_from_information_schema(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Generate a catalog document per schema from the information schema, and return the columns written."""
    project = Project.from_tables(spark, data_dir)
    return jobs.generate_from_information_schema(
        project, out or new_output_path(spark, "catalog")
    ).drop("model_position")


def catalog_append_columns(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append missing columns to existing models, matching by exact name, and return the added columns."""
    return jobs.append_columns(
        Project.from_tables(spark, data_dir), out or new_output_path(spark, "catalog")
    )


def catalog_upsert_from_inventory(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert a catalog model for every inventory table, and return the columns of those models."""
    return jobs.cover_inventory(
        Project.from_tables(spark, data_dir), out or new_output_path(spark, "catalog")
    )


def catalog_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fill in missing descriptions and policies, append missing columns, and return the full updated catalog."""
    columns, _ = jobs.sync(
        Project.from_tables(spark, data_dir), out or new_output_path(spark, "catalog")
    )
    return columns.drop("action", "changed_fields")


def catalog_rewrite_keeping_format(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync the catalog and return each changed document's new text, with blank lines normalized.

    Comments, quotes, indentation and line endings are preserved to keep diffs minimal.
    ``kept_format`` is false in the rare case that a document had to be regenerated from scratch.
    """
    project = Project.from_tables(spark, data_dir)
    columns, texts = jobs.sync(
        project, out or new_output_path(spark, "catalog"), tidy=True
    )
    change_counts = merge.count_changes_per_document(merge.build_change_log(columns))
    return change_counts.join(
        texts.selectExpr("file_path", "kept_format", "text AS new_text"), "file_path"
    )


def catalog_change_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Dry-run a sync: write the change log and per-document counts without writing any documents."""
    project = Project.from_tables(spark, data_dir)
    out = out or new_output_path(spark, "catalog")
    catalog = project.load()
    changes = merge.build_change_log(
        merge.sync_columns(catalog.models, catalog.definitions, project.policies)
    )
    changes = store(changes, f"{out}/changes")
    store(merge.count_changes_per_document(changes), f"{out}/changes_per_document")
    return changes


def catalog_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's sync outcome or skip reason, and how many columns a sync would add or update."""
    project = Project.from_tables(spark, data_dir)
    catalog = project.load()
    changes = merge.build_change_log(
        merge.sync_columns(catalog.models, catalog.definitions, project.policies)
    )
    return merge.summarize_model_outcomes(catalog.models, catalog.inventory, changes)


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: undocumented columns, documented columns that no longer exist, and policy mismatches."""
    project = Project.from_tables(spark, data_dir)
    catalog = project.load()
    return audits.detect_schema_drift(
        catalog.models, catalog.definitions, project.policies
    )


def misspelt_catalog_columns(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find documented columns that look misspelled, which a sync would add again under the correct name."""
    project = Project.from_tables(spark, data_dir)
    catalog = project.load()
    return audits.find_misspelled_columns(
        catalog.models, catalog.definitions, project.policies, max_distance
    )


def policy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column description and access policy coverage per warehouse schema."""
    return audits.compute_policy_coverage(Sources(spark, data_dir)["warehouse_tables"])


def red_column_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that lack the red tag but are downstream of a red-tagged column with the same name."""
    project = Project.from_tables(spark, data_dir)
    definitions = get_inventory_definitions(
        project.inventory(), project.warehouse_tables
    )
    return audits.find_untagged_downstream(
        model_index(project.files), definitions, "red"
    )
