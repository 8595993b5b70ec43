"""Parsing of a project's catalog documents into DataFrames of models, columns, sources and tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import sql_text
from ledgerloom.operators.ordered import with_row_number
from ledgerloom.operators.versions import first_per_key
from ledgerloom.sources.catalog_yaml import read_documents
from ledgerloom.sources.files import (
    FILE_NAME_EXPR,
    create_project_files_df,
    exclude_build_folders,
)
from ledgerloom.sources.tables import SourceError
from ledgerloom.workspace import materialize, materialize_and_count

MODEL_KEY = ("file_path", "model_position")

_ENV_VAR_PATTERN = r"""\{\{ *env_var *\( *(['"])profile\1 *\) *\}\}"""
_PERIOD_SECONDS = "map('minute', 60, 'hour', 3600, 'day', 86400)"


def select_catalog_files(project_files: DataFrame) -> DataFrame:
    """Select the catalog files and partition them across all cores, as parsing YAML costs far more than a shuffle."""
    files = exclude_build_folders(project_files).filter(
        f"lower({FILE_NAME_EXPR}) IN ('schema.yml', 'schema.yaml')"
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if files.rdd.getNumPartitions() >= parallelism
        else files.repartition(parallelism, "file_path")
    )


def parse_catalog_documents(project_files: DataFrame) -> DataFrame:
    """Return one row per catalog file with its status, models and sources."""
    return read_documents(select_catalog_files(project_files))


def parse_single_document(spark: SparkSession, text: str) -> DataFrame:
    """Parse one document into the ``parse_catalog_documents`` schema. Raise if unreadable, to stop dependent jobs."""
    document, error_count = materialize_and_count(
        read_documents(create_project_files_df(spark, {"": text})),
        "status = 'unreadable'",
    )
    if error_count:
        raise SourceError("the catalog document is not valid YAML")
    return document


def scan_catalog(project_files: DataFrame) -> DataFrame:
    """Return each catalog file's status, model names and ``file_order`` (by lowercase path, then original path).

    As with the other steps in this module, the files can come from a table or from a directory via ``read_tree``.
    """
    scanned_df = parse_catalog_documents(project_files).selectExpr(
        "file_path",
        "lower(file_path) AS lowered",
        "status",
        "models.name AS model_names",
    )
    ranked_df = with_row_number(
        materialize(scanned_df), [], ["lowered", "file_path"], "file_order"
    )
    return ranked_df.select("file_path", "file_order", "status", "model_names")


def find_unreadable_documents(documents: DataFrame) -> DataFrame:
    return documents.filter("status = 'unreadable'").select("file_path")


def models(documents: DataFrame) -> DataFrame:
    """Return one row per model entry, with its ``columns``, ``tests`` and ``table_key``."""
    return documents.selectExpr(
        "file_path", "posexplode(models) AS (index, entry)"
    ).selectExpr(
        "file_path",
        "index + 1 AS model_position",
        "entry.name AS model",
        "lower(entry.name) AS table_key",
        "entry.columns",
        "entry.tests",
    )


def first_models(models_df: DataFrame) -> DataFrame:
    """Deduplicate models by ``table_key``, keeping the first in file order."""
    return first_per_key(models_df, ["table_key"], [F.lower("file_path"), *MODEL_KEY])


def explode_documented_columns(models_df: DataFrame) -> DataFrame:
    """Return one row per column entry of each model."""
    return models_df.selectExpr(
        *MODEL_KEY, "model", "posexplode(columns) AS (index, entry)"
    ).selectExpr(
        *MODEL_KEY,
        "model",
        "index + 1 AS position",
        *(
            f"entry.{field}"
            for field in ("column_name", "description", "has_meta", "policy_tag")
        ),
    )


def tests(models_df: DataFrame) -> DataFrame:
    """Return one row per declared test; ``column_name`` is null for model-level tests."""
    tests_by_column = """array_prepend(transform(columns, c -> struct(c.column_name, c.tests)),
                              struct(string(NULL) AS column_name, tests))"""
    return models_df.selectExpr(
        "file_path", "model", f"inline({tests_by_column})"
    ).selectExpr("file_path", "model", "column_name", "inline(tests)")


def extract_source_tables(documents: DataFrame, environment: str) -> DataFrame:
    """Return one row per declared source table, with its location in ``environment`` and freshness thresholds."""
    database_expr = f"array_join(split(source.database, {sql_text(_ENV_VAR_PATTERN)}), {sql_text(environment)})"
    threshold_exprs = (
        f"""try_multiply(try_cast(source.{threshold}.count AS bigint), {_PERIOD_SECONDS}[source.{threshold}.period])
            AS {threshold}_seconds"""
        for threshold in ("warn_after", "error_after")
    )
    return documents.selectExpr("file_path", "explode(sources) AS source").selectExpr(
        "file_path",
        "source.name AS source_name",
        "explode(source.tables) AS table_name",
        f"{database_expr} AS database_name",
        "source.schema AS schema_name",
        "source.loaded_at_field",
        *threshold_exprs,
    )
