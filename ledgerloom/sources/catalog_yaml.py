"""Parse catalog YAML documents into rows and apply edits back to the YAML text.

Spark has no YAML reader, so this is the only place where rows are processed in Python: one document
at a time, in Arrow batches. The edits themselves are computed by joins elsewhere.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.yaml_format import REMOVED, YamlParseError, YamlDocument, load

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TESTS_TYPE = (
    "array<struct<test_name:string, row_filter:string, timestamp_column:string>>"
)
_FRESHNESS_LIMIT_TYPE = "struct<count:string, period:string>"
_DOCUMENT_SCHEMA = f"""
    file_path string,
    status string,
    models array<struct<name:string, tests:{_TESTS_TYPE}, columns:array<struct<
        column_name:string, description:string, has_meta:boolean, policy_tag:string, tests:{_TESTS_TYPE}>>>>,
    sources array<struct<name:string, database:string, schema:string, loaded_at_field:string,
        warn_after:{_FRESHNESS_LIMIT_TYPE}, error_after:{_FRESHNESS_LIMIT_TYPE}, tables:array<string>>>"""

# Placeholder in a document's model list that marks where new models will be streamed in.
NEW_MODELS_PLACEHOLDER = "__more_models__"

# Keep batches small: as Python objects, a document and its edits use many times the memory of their text.
_DOCUMENT_BATCH_SIZE = 32


def read_documents(files_df: DataFrame) -> DataFrame:
    """Parse each file into its ``status`` (ok, no_models or unreadable), ``models`` and ``sources``.

    List entries are included only if they are mappings whose name is a non-empty string.
    """
    return _map_rows(
        files_df.select("file_path", "file_text"), _parse_document, _DOCUMENT_SCHEMA
    )


def edit_documents(
    files_df: DataFrame,
    *,
    version: int | None = None,
    extend: str | None = None,
    tidy: bool = False,
) -> DataFrame:
    """Apply each file's ``edits`` and return its new ``text`` and whether formatting was preserved.

    An edit has a model_position, position, action (added, updated or removed), column_name,
    description, policy_tag and tags; a null leaves the field unchanged. ``NEW_MODELS_PLACEHOLDER`` is
    appended to the models of the document at path ``extend``. Files flagged ``is_new`` start empty.

    A file that is unreadable or cannot hold a model list is flagged ``is_conflict``. Its new text
    is also built from an empty document and must not overwrite the original.
    """
    edit_fn = partial(_edit_document, version=version, extend=extend, tidy=tidy)
    schema = "file_path string, text string, kept_format boolean, is_conflict boolean"
    return _map_rows(
        files_df.select("file_path", "file_text", "is_new", "edits"), edit_fn, schema
    )


def _map_rows(df: DataFrame, row_fn: Callable[..., dict], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                documents = batch.slice(start, _DOCUMENT_BATCH_SIZE).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [row_fn(**row) for row in documents], arrow_schema
                )

    return df.mapInArrow(convert_batches, schema)


def _get_typed_field(parent: Any, key: str, expected_type: type) -> Any:
    value = parent.get(key) if isinstance(parent, dict) else None
    return value if type(value) is expected_type else None


def _get_named_entries(parent: Any, key: str) -> dict[int, dict]:
    """Return the list entries that have a name, keyed by list index."""
    return {
        index: entry
        for index, entry in enumerate(_get_typed_field(parent, key, list) or ())
        if _get_typed_field(entry, "name", str)
    }


def _parse_document(file_path: str, file_text: str | None) -> dict:
    unreadable_row = {
        "file_path": file_path,
        "status": "unreadable",
        "models": [],
        "sources": [],
    }
    if file_text is None:
        return unreadable_row
    try:
        document = load(file_text)
    except YamlParseError:
        return unreadable_row
    return {
        "file_path": file_path,
        "status": "ok" if _get_typed_field(document, "models", list) else "no_models",
        "models": [
            _model(model) for model in _get_named_entries(document, "models").values()
        ],
        "sources": [
            _parse_source(source)
            for source in _get_named_entries(document, "sources").values()
        ],
    }


def _model(model: dict) -> dict:
    columns = [
        {
            "column_name": column["name"],
            "description": _get_typed_field(column, "description", str) or "",
            "has_meta": bool(_get_typed_field(column, "meta", dict)),
            "policy_tag": _get_typed_field(column.get("meta"), "policy_tags", str),
            "tests": _parse_tests(column),
        }
        for column in _get_named_entries(model, "columns").values()
    ]
    return {"name": model["name"], "tests": _parse_tests(model), "columns": columns}


def _parse_tests(parent: dict) -> list[dict]:
    """Parse tests, each declared as a bare name or as a mapping from its name to its config."""
    entries = (
        {entry: None} if isinstance(entry, str) else entry
        for entry in _get_typed_field(parent, "tests", list) or ()
    )
    return [
        {
            "test_name": name,
            "row_filter": _get_typed_field(config, "where", str),
            "timestamp_column": _get_typed_field(config, "timestamp_column", str),
        }
        for entry in entries
        if isinstance(entry, dict) and len(entry) == 1
        for name, config in entry.items()
        if isinstance(name, str)
    ]


def _parse_source(source: dict) -> dict:
    row = {
        key: _get_typed_field(source, key, str)
        for key in ("name", "database", "schema", "loaded_at_field")
    }
    for key in ("warn_after", "error_after"):
        threshold = _get_typed_field(source.get("freshness"), key, dict)
        if (count := _get_typed_field(threshold, "count", int)) is not None:
            row[key] = {
                "count": str(count),
                "period": _get_typed_field(threshold, "period", str),
            }
    return row | {
        "tables": [
            table["name"] for table in _get_named_entries(source, "tables").values()
        ]
    }


def _edit_document(
    file_path: str,
    file_text: str | None,
    is_new: bool,
    edits: list[dict],
    *,
    version: int | None,
    extend: str | None,
    tidy: bool,
) -> dict:
    parsed_doc = _parse_if_editable("" if is_new else file_text)
    yaml_doc = parsed_doc or YamlDocument("")
    document = yaml_doc.data or {}
    models = list(_get_typed_field(document, "models", list) or ())
    edits_by_model: dict[int, list[dict]] = {}
    for edit in edits:
        edits_by_model.setdefault(edit["model_position"], []).append(edit)
    for position, (index, model) in enumerate(
        _get_named_entries(document, "models").items(), 1
    ):
        if position in edits_by_model:
            models[index] = model | {
                "columns": _apply_column_edits(model, edits_by_model[position])
            }
    if version is not None:
        document = {"version": version} | document | {"version": version}
    if file_path == extend:
        models.append(NEW_MODELS_PLACEHOLDER)
    new_text, format_preserved = yaml_doc.restate(
        document | {"models": models}, tidy=tidy
    )
    return {
        "file_path": file_path,
        "text": new_text,
        "kept_format": format_preserved,
        "is_conflict": parsed_doc is None,
    }


def _parse_if_editable(file_text: str | None) -> YamlDocument | None:
    """Return the parsed document if models can be written to it without losing content, else None."""
    if file_text is None:
        return None
    try:
        yaml_doc = YamlDocument(file_text)
    except YamlParseError:
        return None
    is_editable = (
        yaml_doc.data is None
        or isinstance(yaml_doc.data, dict)
        and isinstance(yaml_doc.data.get("models") or [], list)
    )
    return yaml_doc if is_editable else None


def _apply_column_edits(model: dict, edits: list[dict]) -> list:
    columns = list(_get_typed_field(model, "columns", list) or ())
    named_indices = list(_get_named_entries(model, "columns"))
    for edit in edits:
        meta = {
            key: edit[field]
            for key, field in (("policy_tags", "policy_tag"), ("tags", "tags"))
            if edit[field]
        }
        if edit["action"] == "added":
            columns.append(
                {
                    "name": edit["column_name"],
                    "description": edit["description"] or "",
                    "meta": meta,
                }
            )
            continue
        index = named_indices[edit["position"] - 1]
        updates = {
            key: value
            for key, value in (("description", edit["description"]), ("meta", meta))
            if value
        }
        columns[index] = (
            REMOVED if edit["action"] == "removed" else columns[index] | updates
        )
    return columns
