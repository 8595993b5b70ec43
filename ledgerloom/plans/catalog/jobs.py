"""Jobs that write catalog documents.

Each job takes a new output directory and never modifies the project. New or changed documents are
written to ``documents/`` under their project-relative paths, ready to be copied into the project.
The job's result and reports are written alongside them as Parquet tables.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import yaml_text
from ledgerloom.functions.expressions import sql_text
from ledgerloom.operators.ordered import with_row_number
from ledgerloom.plans.catalog import merge
from ledgerloom.plans.catalog.definitions import (
    parse_ddl_columns,
    get_information_schema_columns,
)
from ledgerloom.plans.catalog.documents import (
    select_catalog_files,
    find_unreadable_documents,
)
from ledgerloom.plans.catalog.project import Project
from ledgerloom.sources.catalog_yaml import NEW_MODELS_PLACEHOLDER, edit_documents
from ledgerloom.sources.files import write_tree
from ledgerloom.workspace import (
    materialize,
    materialize_and_count,
    run_concurrently,
    store,
)

log = logging.getLogger(__name__)

DEFAULT_DOCUMENT = "models/schema.yml"
DOCUMENT_VERSION = 2


def generate_from_ddl(project: Project, out: str) -> DataFrame:
    """Write one new document per schema from the DDL of the inventoried tables."""

    def get_columns(models: DataFrame) -> DataFrame:
        tables = models.join(
            project.warehouse_tables.select("table_id", "ddl"), "table_id"
        )
        return parse_ddl_columns(tables, keep_empty=True)

    return _generate_models(project, out, "status = 'ok'", get_columns)


def generate_from_information_schema(project: Project, out: str) -> DataFrame:
    """Write one new document per schema from the information schema columns and tags of the inventoried tables."""

    def get_columns(models: DataFrame) -> DataFrame:
        return models.join(
            get_information_schema_columns(project.warehouse_tables), "table_id", "left"
        )

    return _generate_models(project, out, "table_id IS NOT NULL", get_columns)


def append_columns(project: Project, out: str) -> DataFrame:
    """Append missing columns and their tag values to each table's first model, and return the added columns."""
    catalog = project.load()
    added_columns = store(
        merge.find_missing_columns(catalog.models, catalog.definitions),
        f"{out}/columns",
    )
    edits = added_columns.selectExpr(
        "*",
        "'added' AS action",
        "'' AS description",
        "string(NULL) AS policy_tag",
        "tag_values AS tags",
    )
    _write_outputs(
        out,
        edit_documents(_with_edits(project, edits)),
        unreadable_documents=find_unreadable_documents(catalog.documents),
    )
    return added_columns


def sync(
    project: Project, out: str, *, tidy: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Add missing metadata and columns to each model from its DDL; return all columns and the updated documents.

    With ``tidy``, blank lines in changed documents are also normalized.
    """
    catalog = project.load()
    columns = store(
        merge.sync_columns(catalog.models, catalog.definitions, project.policies),
        f"{out}/columns",
    )
    changes = merge.build_change_log(columns)
    documents = store(
        render_synced_documents(project, columns, tidy=tidy), f"{out}/texts"
    )
    _write_outputs(
        out,
        documents,
        changes=changes,
        models=merge.summarize_model_outcomes(
            catalog.models, catalog.inventory, changes
        ),
        unreadable_documents=find_unreadable_documents(catalog.documents),
    )
    return columns, documents


def render_synced_documents(
    project: Project, columns: DataFrame, *, tidy: bool = False
) -> DataFrame:
    """Return the updated ``text`` of each document changed by the synced ``columns``."""
    return edit_documents(_with_edits(project, _to_edits(columns)), tidy=tidy).drop(
        "is_conflict"
    )


def cover_inventory(
    project: Project, out: str, default_document: str = DEFAULT_DOCUMENT
) -> DataFrame:
    """Ensure each inventoried table has one complete model without duplicate columns; return the models' columns.

    Missing models are added to ``default_document``. If that file exists but cannot be edited, it is left
    unchanged and listed in the ``conflicts`` report, and the new models are written to ``set_aside/`` instead.
    """
    catalog = project.load()
    merged = merge.sync_or_create_model_columns(
        catalog.models, catalog.definitions, project.policies, default_document
    )
    merged = store(merged, f"{out}/columns")
    new_models = merged.filter("is_new_model").withColumn(
        "position", F.col("final_position")
    )
    target_path = None if new_models.isEmpty() else default_document
    edited = edit_documents(
        _with_edits(project, _to_edits(merged)),
        version=DOCUMENT_VERSION,
        extend=target_path,
    )
    documents, conflict_count = materialize_and_count(edited, "is_conflict")
    fragments, order_by = documents, ()
    if target_path:
        fragments = _insert_models(documents, target_path, new_models)
        order_by = ("part", "model", "position")
    if conflict_count:
        is_default = F.col("file_path") == default_document
        write_tree(fragments.filter(is_default), f"{out}/set_aside", order_by)
        log.warning(
            "%s cannot be edited; its new models are in %s/set_aside",
            default_document,
            out,
        )
        fragments = fragments.filter(~is_default)
    _write_outputs(
        out,
        fragments,
        order_by,
        conflicts=documents.filter("is_conflict").select("file_path"),
        changes=merge.build_change_log(merged.filter("column_name IS NOT NULL")),
        added_models=new_models.filter("position <= 1").select("file_path", "model"),
        unreadable_documents=find_unreadable_documents(catalog.documents),
    )
    return merged.filter(
        "column_name IS NOT NULL AND action IS DISTINCT FROM 'removed'"
    ).selectExpr(
        "file_path",
        "model",
        "is_new_model",
        "final_position AS position",
        "column_name",
        "description",
        "policy_tag",
    )


def _generate_models(
    project: Project,
    out: str,
    table_filter: str,
    get_columns: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    inventory = materialize(project.inventory())
    schema_key = ["database_name", "schema_name"]
    models = with_row_number(
        inventory.filter(table_filter), schema_key, ["row_id"], "place"
    ).selectExpr(
        *schema_key, "int(place) AS model_position", "table_key AS model", "table_id"
    )
    columns = get_columns(models).select(
        *schema_key, "model_position", "model", "position", "column_name", "tags"
    )
    columns = store(columns, f"{out}/columns")
    header = sql_text(f"version: {DOCUMENT_VERSION}\nmodels:\n")
    entry_expr = yaml_text.column_entry("''", yaml_text.tags_meta("tags"))
    fragments = columns.selectExpr(
        "concat_ws('/', url_encode(database_name), url_encode(schema_name), 'schema.yml') AS file_path",
        "model_position",
        "position",
        f"IF(model_position > 1 OR position > 1, '', {header}) || {entry_expr} AS text",
    )
    _write_outputs(
        out,
        fragments,
        ("model_position", "position"),
        skipped_tables=inventory.filter(f"NOT ({table_filter})"),
    )
    return columns.filter("column_name IS NOT NULL")


def _to_edits(merged: DataFrame) -> DataFrame:
    """Return the changed columns, with values that do not need to be written set to null."""
    return merged.filter("action IS NOT NULL").withColumns(
        {
            column: F.expr(
                f"IF(action = 'added' OR array_contains(changed_fields, '{field}'), {column}, NULL)"
            )
            for field, column in (
                ("description", "description"),
                ("meta", "policy_tag"),
            )
        }
        | {"tags": F.expr("CAST(NULL AS array<string>)")}
    )


def _with_edits(project: Project, edits: DataFrame) -> DataFrame:
    """Return each changed file with its text and the edits to its existing models."""
    edit_struct = "struct(model_position, position, action, column_name, description, policy_tag, tags)"
    edits_by_file = edits.groupBy("file_path").agg(
        F.expr(
            f"sort_array(collect_list({edit_struct}) FILTER (WHERE model_position IS NOT NULL)) AS edits"
        )
    )
    existing_files = select_catalog_files(project.files).withColumn(
        "is_new", F.lit(False)
    )
    return edits_by_file.join(
        existing_files.hint("shuffle_hash"), "file_path", "left"
    ).fillna({"is_new": True})


def _insert_models(
    documents: DataFrame, target_path: str, columns: DataFrame
) -> DataFrame:
    """Split the target document at its placeholder and insert new models, matching the list's indentation.

    The number of new models is unbounded, so they are kept as rows and streamed into the file.
    """
    placeholder = sql_text(rf"(?m)^( *)- {NEW_MODELS_PLACEHOLDER}(\r?\n)")
    is_target = f"file_path = {sql_text(target_path)}"
    target_df = documents.filter(is_target)
    indent, newline = target_df.selectExpr(
        *(f"regexp_extract(text, {placeholder}, {group})" for group in (1, 2))
    ).first()
    entry_expr = yaml_text.column_entry(
        "description", yaml_text.policy_meta("policy_tag")
    )
    entries = columns.select(
        "file_path",
        F.lit(1).alias("part"),
        "model",
        "position",
        F.regexp_replace(F.expr(entry_expr), r"(.*)\n", f"{indent}$1{newline}").alias(
            "text"
        ),
    )
    split_df = target_df.selectExpr(
        "file_path", f"posexplode(split(text, {placeholder}, 2)) AS (half, text)"
    )
    return entries.unionByName(
        split_df.selectExpr("file_path", "half * 2 AS part", "text"),
        allowMissingColumns=True,
    ).unionByName(
        documents.filter(f"NOT ({is_target})").select("file_path", "text"),
        allowMissingColumns=True,
    )


def _write_outputs(
    out: str, fragments: DataFrame, order_by: tuple[str, ...] = (), **reports: DataFrame
) -> None:
    document_count, *_ = run_concurrently(
        partial(write_tree, fragments, f"{out}/documents", order_by),
        *(partial(store, df, f"{out}/{name}") for name, df in reports.items()),
    )
    log.info(
        "wrote %d documents and the reports %s to %s",
        document_count,
        ", ".join(reports),
        out,
    )
