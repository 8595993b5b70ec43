"""Locate, validate and read the source tables."""

from collections.abc import Iterable, Iterator, Mapping
from copy import copy
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import sql_list, sql_timestamp
from ledgerloom.session import apply_conf_defaults
from ledgerloom.sources.schemas import TABLE_SCHEMAS, get_schema_ddl
from ledgerloom.workspace import run_concurrently


class SourceError(ValueError):
    """Raised when a source table does not exist or is missing declared columns."""


class Sources(Mapping[str, DataFrame]):
    """Source tables by name, read from ``<root>/<name>.parquet`` unless ``locations`` overrides the path.

    Tables are read with their declared schemas, which would silently fill a missing column with nulls,
    so each table is validated on first access.
    """

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ):
        self.spark = apply_conf_defaults(spark)
        self._root = str(root).rstrip("/")
        self._locations = dict(locations or {})
        self._given: dict[str, DataFrame] = {}
        self._verified: set[str] = set()

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> "Sources":
        """Return a copy with some tables overridden by DataFrames, e.g. from a metastore or another format."""
        new_sources = copy(self)
        new_sources._given = self._given | dict(overrides)
        return new_sources

    def path(self, table: str) -> str:
        return self._locations.get(table, f"{self._root}/{table}.parquet")

    def __getitem__(self, table: str) -> DataFrame:
        if table in self._given:
            return self._given[table]
        self.verify([table])
        return self.spark.read.schema(get_schema_ddl(table)).parquet(self.path(table))

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)

    def verify(self, tables: Iterable[str]) -> None:
        """Validate the stored sources, raising a single ``SourceError`` that lists all missing tables and columns."""
        unverified_tables = [
            table
            for table in tables
            if table not in self._verified and table not in self._given
        ]
        results = run_concurrently(
            *(partial(self._problem, table) for table in unverified_tables)
        )
        if errors := [error for error in results if error]:
            raise SourceError("; ".join(errors))
        self._verified.update(unverified_tables)

    def _problem(self, table: str) -> str | None:
        try:
            actual_cols = {
                name.lower()
                for name in self.spark.read.parquet(self.path(table)).columns
            }
        except AnalysisException:
            return f"source {table} not found at {self.path(table)}"
        missing_cols = [
            name for name in TABLE_SCHEMAS[table] if name not in actual_cols
        ]
        return (
            f"source {table} lacks columns: {', '.join(missing_cols)}"
            if missing_cols
            else None
        )


def read_rows_after(
    df: DataFrame, timestamp_col: str, since: datetime, max_files: int = 10_000
) -> DataFrame:
    """Return rows with ``timestamp_col`` strictly after ``since``, reading only the files that contain them.

    Spark cannot skip Parquet data on timestamp_ntz, so a single-column scan finds the matching files first.
    Falls back to a full scan if more than ``max_files`` match or the source is not file-based.
    """
    filtered_df = df.filter(f"{timestamp_col} > {sql_timestamp(since)}")
    try:
        paths_df = filtered_df.select("_metadata.file_path")
    except AnalysisException:
        return filtered_df
    file_paths = [
        path for (path,) in paths_df.distinct().limit(max_files + 1).collect()
    ]
    if len(file_paths) > max_files:
        return filtered_df
    return filtered_df.filter(
        f"_metadata.file_path IN {sql_list(file_paths)}" if file_paths else "false"
    )


@dataclass(frozen=True)
class Environment:
    """Source and warehouse paths for a deployment. ``{env}`` in any path is replaced with ``name``."""

    name: str
    source_root: str
    warehouse_root: str
    source_locations: Mapping[str, str] = field(default_factory=dict)

    def sources(self, spark: SparkSession) -> Sources:
        locations = {
            table: self._resolve(path) for table, path in self.source_locations.items()
        }
        return Sources(spark, self._resolve(self.source_root), locations)

    @property
    def warehouse(self) -> str:
        return self._resolve(self.warehouse_root)

    def _resolve(self, path: str) -> str:
        return path.replace("{env}", self.name)
