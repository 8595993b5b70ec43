"""Shared test helpers for creating a Spark session, writing small tables and comparing results with DuckDB."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.session import build_session
from ledgerloom.sources.schemas import TABLE_SCHEMAS, get_schema_ddl

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def create_local_session() -> SparkSession:
    """Create a local session in a time zone with daylight saving, to catch time-zone-dependent results."""
    spark = build_session(
        "ledgerloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet from the given rows. Omitted columns are null and omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        schema = to_arrow_schema(StructType.fromDDL(get_schema_ddl(table)))
        pq.write_table(
            pa.Table.from_pylist(tables.pop(table, []), schema),
            folder / f"{table}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def read_text_files(folder: Path) -> dict[str, str]:
    """Recursively read the exact text of every file under ``folder``, keyed by relative path."""
    paths = filter(Path.is_file, folder.rglob("*"))
    return {
        path.relative_to(folder).as_posix(): path.read_bytes().decode()
        for path in paths
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def fetch_sql_records(sql: str, data_dir: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.collect()))


def assert_same_rows(actual_df: DataFrame, expected: list[tuple]) -> None:
    actual_rows = to_sorted_tuples(actual_df)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _rows_approx_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{actual_df.dtypes} != {expected_types}"
        assert_same_rows(actual_df, expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Capture row counts for the jobs run in the block. ``read``, ``shuffled`` and ``written`` are set on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.written = sum(stage.outputRecords() for stage in stages)


def _sort_rows(rows) -> list[tuple]:
    def nulls_last_key(row: tuple) -> list:
        return [(value is None, value) for value in row]

    return sorted(rows, key=nulls_last_key)


def _rows_approx_equal(row: tuple, other: tuple) -> bool:
    return len(row) == len(other) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(row, other)
    )
