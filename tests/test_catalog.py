"""Check the catalog and layout jobs against a brute-force reference, and their output files against their results."""

from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
import yaml

from ledgerloom.plans.catalog import jobs
from ledgerloom.plans.catalog import queries as catalog
from ledgerloom.plans.catalog.documents import scan_catalog
from ledgerloom.plans.catalog.project import Project
from ledgerloom.plans.layout import queries as layout
from ledgerloom.plans.layout.assign import assign_layouts
from ledgerloom.plans.layout.models import model_index
from ledgerloom.sources.files import read_tree, write_tree
from tests.brute_force import (
    BruteForceReference,
    get_column_metadata,
    get_named_entries,
)
from tests.support import (
    assert_same_rows,
    read_text_files,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="session")
def expected(data_dir):
    return BruteForceReference(data_dir)


def load_written_documents(output_dir: Path) -> dict:
    return {
        path: yaml.safe_load(text)
        for path, text in read_text_files(output_dir / "documents").items()
    }


def overlay_project_files(
    spark, data_dir: str, texts: dict[str, str], overlay_dir: Path
) -> Project:
    files_df = spark.createDataFrame(
        list((texts | read_text_files(overlay_dir)).items()),
        "file_path string, file_text string",
    )
    return replace(Project.from_tables(spark, data_dir), files=files_df)


def strip_columns(document: dict) -> dict:
    models = [
        model | {"columns": None} if isinstance(model, dict) else model
        for model in document["models"]
    ]
    return document | {"models": models}


@pytest.mark.parametrize(
    "query",
    [
        catalog.catalog_files_scan,
        catalog.catalog_columns,
        catalog.source_declarations,
        catalog.declared_tests,
        catalog.catalog_change_log,
        catalog.catalog_skip_report,
        catalog.catalog_drift,
        catalog.misspelt_catalog_columns,
        layout.layout_assign,
        layout.model_source_usage,
    ],
)
def test_query_matches_brute_force(spark, data_dir, expected, query):
    expected_rows = list(getattr(expected, query.__name__)())
    assert expected_rows
    assert_same_rows(query(spark, data_dir), expected_rows)


def test_sync_writes_expected_output_and_rerun_appends_nothing(
    spark, data_dir, expected, tmp_path
):
    expected_rows = list(expected.catalog_sync())
    assert_same_rows(
        catalog.catalog_sync(spark, data_dir, str(tmp_path)), expected_rows
    )

    written_docs = load_written_documents(tmp_path)
    assert set(written_docs) == {change[0] for change in expected.catalog_change_log()}
    for path, document in written_docs.items():
        column_metadata = [
            metadata
            for model in get_named_entries(document, "models")
            for metadata in get_column_metadata(model)
        ]
        assert column_metadata == [row[4:] for row in expected_rows if row[0] == path]
        assert strip_columns(document) == strip_columns(expected.documents[path])
    unreadable_paths = [
        (path,) for path in expected.paths if path not in expected.documents
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "unreadable_documents")), unreadable_paths
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "changes")),
        list(expected.catalog_change_log()),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "models")),
        list(expected.catalog_skip_report()),
    )

    jobs.sync(
        overlay_project_files(spark, data_dir, expected.texts, tmp_path / "documents"),
        str(tmp_path / "again"),
    )
    # A rerun only changes columns duplicated in the table definition: the later one is filled from the earlier one.
    for change in spark.read.parquet(str(tmp_path / "again" / "changes")).collect():
        defined_names = [
            column["column_name"].lower()
            for column in expected.defined[change.model.lower()]
        ]
        assert (
            change.action == "updated"
            and defined_names.count(change.column_name.lower()) > 1
        )


def test_rewrite_preserves_unrelated_lines(spark, data_dir, expected, tmp_path):
    rewritten_rows = catalog.catalog_rewrite_keeping_format(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert {row.file_path: row.new_text for row in rewritten_rows} == read_text_files(
        tmp_path / "documents"
    )
    synced_rows = list(expected.catalog_sync())
    for row in rewritten_rows:
        old_text = expected.texts[row.file_path].removeprefix("\ufeff")
        models = get_named_entries(yaml.safe_load(row.new_text), "models")
        assert [
            metadata for model in models for metadata in get_column_metadata(model)
        ] == [column[4:] for column in synced_rows if column[0] == row.file_path]
        assert row.kept_format == ("*columns" not in old_text)
        if row.kept_format:
            editable_prefixes = ("description:", "meta:", "columns:", "models: [")
            old_lines = [line for line in old_text.split("\n") if line.strip()]
            new_lines = iter(row.new_text.split("\n"))
            assert all(
                line in new_lines
                for line in old_lines
                if not line.strip().startswith(editable_prefixes)
            )
            assert row.new_text.count("# ") == old_text.count("# ")


def test_appends_new_columns_after_existing_columns(
    spark, data_dir, expected, tmp_path
):
    expected_rows = list(expected.catalog_append_columns())
    assert_same_rows(
        catalog.catalog_append_columns(spark, data_dir, str(tmp_path)), expected_rows
    )
    added_columns = defaultdict(list)
    for path, position, _, _, name, tags in expected_rows:
        added_columns[path, position].append(
            {"name": name, "description": "", "meta": {"tags": tags} if tags else {}}
        )
    written_docs = load_written_documents(tmp_path)
    assert set(written_docs) == {path for path, _ in added_columns}
    for path, position, model in expected.models:
        if path in written_docs:
            updated_model = get_named_entries(written_docs[path], "models")[
                position - 1
            ]
            assert (
                get_named_entries(updated_model, "columns")
                == get_named_entries(model, "columns") + added_columns[path, position]
            )


def test_upsert_writes_one_complete_model_per_table(
    spark, data_dir, expected, tmp_path
):
    expected_rows = list(expected.catalog_upsert_from_inventory())
    assert_same_rows(
        catalog.catalog_upsert_from_inventory(spark, data_dir, str(tmp_path)),
        expected_rows,
    )
    written_docs = load_written_documents(tmp_path)
    assert {document["version"] for document in written_docs.values()} == {2}

    merged_docs = expected.documents | written_docs
    models = [
        model
        for path in sorted(merged_docs, key=str.lower)
        for model in get_named_entries(merged_docs[path], "models")
    ]
    assert len(models) == len(expected.models) + len(
        expected.defined.keys() - expected.first_models.keys()
    )
    first_models = {model["name"].lower(): model for model in models[::-1]}
    for key in expected.defined:
        assert get_column_metadata(first_models[key]) == [
            row[4:] for row in expected_rows if row[1] == key
        ]


NEW_MODEL = {
    "name": "t",
    "description": "",
    "columns": [{"name": "A", "description": "", "meta": {}}],
}


def write_single_table_project(
    base_dir, default_document: str | None, columns: str = "A DATE"
) -> str:
    table = {"database_name": "D", "schema_name": "S", "table_name": "T"}
    return write_tables(
        base_dir / "in",
        warehouse_tables=[
            table | {"table_id": 1, "ddl": f"create table T (\n {columns}\n)"}
        ],
        sheet_rows=[table | {"row_id": 1, "sheet": "inventory"}],
        project_files=[
            {"file_path": "models/schema.yml", "file_text": default_document}
        ],
    )


@pytest.mark.parametrize("text", ["models: []\n", "# only a remark"])
def test_upsert_adds_new_models_to_empty_default_document(spark, tmp_path, text):
    catalog.catalog_upsert_from_inventory(
        spark, write_single_table_project(tmp_path, text), str(tmp_path)
    )
    assert load_written_documents(tmp_path) == {
        "models/schema.yml": {"version": 2, "models": [NEW_MODEL]}
    }


@pytest.mark.parametrize(
    "text", ["models: [\n", None, "- a list", "models: {orders: {}}"]
)
def test_upsert_does_not_overwrite_invalid_default_document(spark, tmp_path, text):
    result_df = catalog.catalog_upsert_from_inventory(
        spark, write_single_table_project(tmp_path, text), str(tmp_path)
    )
    assert result_df.count() == 1 and load_written_documents(tmp_path) == {}
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "conflicts"))) == [
        ("models/schema.yml",)
    ]
    assert yaml.safe_load((tmp_path / "set_aside/models/schema.yml").read_text())[
        "models"
    ] == [NEW_MODEL]


def test_sync_preserves_yaml_1_1_boolean_literals_as_strings(spark, tmp_path):
    text = "models:\n- name: t\n  columns:\n  - name: no\n    description: Yes\n  - name: ON\n"
    data_dir = write_single_table_project(
        tmp_path, text, "NO DATE COMMENT 'other',\n \"ON\" DATE COMMENT 'off'"
    )
    synced_df = catalog.catalog_sync(spark, data_dir, str(tmp_path))
    assert to_sorted_tuples(synced_df.select("column_name", "description")) == [
        ("ON", "off"),
        ("no", "Yes"),
    ]
    assert read_text_files(tmp_path / "documents") == {
        "models/schema.yml": text + "    description: 'off'\n"
    }


@pytest.mark.parametrize(
    "query, statuses",
    [
        (catalog.catalog_from_ddl, {"ok"}),
        (catalog.catalog_from_information_schema, {"ok", "no_ddl"}),
    ],
)
def test_generated_documents_match_query_result(
    spark, data_dir, expected, tmp_path, query, statuses
):
    columns_by_model = defaultdict(list)
    models_by_schema = defaultdict(list)
    for row in query(spark, data_dir, str(tmp_path)).orderBy("position").collect():
        meta = {"tags": row.tags} if row.tags else {}
        columns_by_model[row.model].append(
            {"name": row.column_name, "description": "", "meta": meta}
        )
    tables = sorted(expected.inventory.values(), key=lambda table: table["row_id"])
    for table in tables:
        if table["status"] in statuses:
            model = {
                "name": table["table_key"],
                "description": "",
                "columns": columns_by_model[table["table_key"]],
            }
            models_by_schema[table["database_name"], table["schema_name"]].append(model)

    written_docs = list(load_written_documents(tmp_path).values())
    assert len(written_docs) == len(models_by_schema)
    assert all(
        {"version": 2, "models": models} in written_docs
        for models in models_by_schema.values()
    )
    skipped_tables = [
        tuple(table.values()) for table in tables if table["status"] not in statuses
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "skipped_tables")), skipped_tables
    )


def test_layout_rewrite_is_idempotent(spark, data_dir, expected, tmp_path):
    expected_rows = list(expected.layout_rewrite_sql())
    assignments = list(expected.layout_assign())
    assert expected_rows
    assert_same_rows(
        layout.layout_rewrite_sql(spark, data_dir, str(tmp_path)), expected_rows
    )
    assert read_text_files(tmp_path / "models") == {
        path: text for _, path, _, text in expected_rows
    }
    expected_counts = (
        len(assignments),
        sum(row[3] is not None for row in assignments),
        len(expected_rows),
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "summary"))) == [
        expected_counts
    ]

    project = overlay_project_files(
        spark, data_dir, expected.texts, tmp_path / "models"
    )
    rerun_df = assign_layouts(
        project.files, project.sheet_rows, str(tmp_path / "again")
    )
    updated_on_rerun = set(
        to_sorted_tuples(
            rerun_df.filter("status = 'updated'").select("model", "row_id")
        )
    )
    assert not updated_on_rerun & {(row[0], row[3]) for row in assignments}


def test_migration_reports_every_model_and_writes_full_project(
    spark, data_dir, expected, tmp_path
):
    assert_same_rows(
        layout.project_migration_run(spark, data_dir, out=str(tmp_path)),
        expected.project_migration_run(),
    )
    written_texts = read_text_files(tmp_path / "project")
    synced_rows = list(expected.catalog_sync())
    original_texts = {
        path: text for path, text in expected.texts.items() if text is not None
    }
    for path in {change[0] for change in expected.catalog_change_log()}:
        models = get_named_entries(yaml.safe_load(written_texts.pop(path)), "models")
        assert [
            metadata for model in models for metadata in get_column_metadata(model)
        ] == [r[4:] for r in synced_rows if r[0] == path]
        del original_texts[path]
    assert written_texts == original_texts | {
        path: text for _, path, _, text in expected.layout_rewrite_sql()
    }
    unreadable_paths = (
        expected.texts.keys() - original_texts.keys()
        | set(expected.paths) - expected.documents.keys()
    )
    unreadable_paths -= {change[0] for change in expected.catalog_change_log()}
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "unreadable_files"))) == [
        (path,) for path in sorted(unreadable_paths)
    ]


def test_directory_tree_and_files_table_give_same_results(spark, awkward, tmp_path):
    files_df = Project.from_tables(spark, awkward).files.filter("file_text IS NOT NULL")
    write_tree(files_df.withColumnRenamed("file_text", "text"), tmp_path)
    for transform in (scan_catalog, model_index):
        assert_same_rows(
            transform(read_tree(spark, tmp_path)), to_sorted_tuples(transform(files_df))
        )


def test_policy_ids_and_precedence_are_configurable(spark, tmp_path):
    ddl = "create table T (\n A DATE WITH TAG (X='AMBER', Y='red'),\n B DATE WITH TAG (X='Amber')\n)"
    data_dir = write_tables(tmp_path, warehouse_tables=[{"table_id": 1, "ddl": ddl}])
    policies_df = catalog.column_policies(
        spark, data_dir, {"RED": "it's ${red}", "amber": "a"}
    )
    assert to_sorted_tuples(policies_df.select("column_name", "policy_tag")) == [
        ("A", "it's ${red}"),
        ("B", "a"),
    ]
