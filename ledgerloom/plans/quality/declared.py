"""Run the data tests and freshness checks declared in catalog documents.

Only distinct declarations for the supplied tables are collected to the driver.
"""

import re
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import sql_timestamp
from ledgerloom.operators import checks
from ledgerloom.operators.checks import (
    QUERY_ERRORS,
    FreshnessThresholds,
    NotNull,
    Outcome,
    VolumeAnomalyCheck,
    Unique,
)
from ledgerloom.plans.catalog.documents import models, extract_source_tables, tests
from ledgerloom.sources.tables import SourceError
from ledgerloom.workspace import run_concurrently

_COLUMN_TESTS = {check_cls.name: check_cls for check_cls in (NotNull, Unique)}

# Compatibility shim: row filters are often written for warehouses that provide TIMESTAMP_SUB.
_TIMESTAMP_SUB_DDL = """CREATE OR REPLACE TEMPORARY FUNCTION timestamp_sub(at TIMESTAMP_NTZ, span INTERVAL DAY TO SECOND)
                    RETURNS TIMESTAMP_NTZ RETURN at - span"""

_QUOTED_PATTERN = r"""(?P<quote>['"`])(?:\\.|[^\\])*?(?P=quote)"""
_QUOTED_OR_NOW_PATTERN = re.compile(
    rf"(?is){_QUOTED_PATTERN}|\bcurrent_(?:timestamp|(?P<day>date))\b(?:\s*\(\s*\))?|\bnow\s*\(\s*\)"
)


def run_declared_checks(
    documents: DataFrame,
    tables: Mapping[str, DataFrame],
    run_time: datetime,
    loaded_at: str,
) -> DataFrame:
    """Run the tests and freshness checks declared for ``tables``, matching table names case-insensitively.

    Row filters are Spark SQL, with ``TIMESTAMP_SUB`` support and the current time fixed at ``run_time``.
    Volume checks use the test's ``timestamp_column``, falling back to ``loaded_at``. Checks that cannot
    run, including unknown check types and checks on unreadable tables, are reported as errors.
    """
    spark = documents.sparkSession
    table_names = {name.lower(): name for name in tables}
    spark.sql(_TIMESTAMP_SUB_DDL)
    freshness_df = (
        extract_source_tables(documents, environment="")
        .filter("loaded_at_field IS NOT NULL")
        .selectExpr(
            "table_name AS model",
            "loaded_at_field AS column_name",
            "'freshness' AS test_name",
            "array(warn_after_seconds, error_after_seconds) AS limits",
        )
    )
    checks_df = (
        tests(models(documents))
        .drop("file_path")
        .unionByName(freshness_df, allowMissingColumns=True)
    )
    check_struct = F.struct(
        "column_name", "test_name", "row_filter", "timestamp_column", "limits"
    )
    checks_by_table = checks_df.groupBy(F.lower("model").alias("name")).agg(
        F.sort_array(F.collect_set(check_struct))
    )
    tasks = (
        partial(
            _check_table, tables, table_names[name], declarations, run_time, loaded_at
        )
        for name, declarations in checks_by_table.filter(
            F.col("name").isin(list(table_names))
        ).collect()
    )
    return checks.build_check_report(
        spark, chain(*run_concurrently(*tasks))
    ).withColumnRenamed("model", "table_name")


def substitute_run_time(row_filter: str, run_time: datetime) -> str:
    """Replace unquoted ``current_timestamp``, ``current_date`` and ``now()`` with ``run_time`` or its date."""

    def replace_match(match: re.Match) -> str:
        if match["quote"]:
            return match[0]
        return (
            f"date({sql_timestamp(run_time)})"
            if match["day"]
            else sql_timestamp(run_time)
        )

    return _QUOTED_OR_NOW_PATTERN.sub(replace_match, row_filter)


def _check_table(
    tables: Mapping[str, DataFrame],
    name: str,
    declarations: list[Row],
    run_time: datetime,
    loaded_at: str,
) -> list[Outcome]:
    def build_error_outcome(declaration: Row, cause: Exception | str) -> Outcome:
        return Outcome.error(
            name,
            declaration.column_name or "",
            declaration.test_name.rpartition(".")[2],
            cause,
        )

    try:
        df = tables[name]
    except SourceError as exc:
        return [build_error_outcome(declaration, exc) for declaration in declarations]
    outcomes, runnable_checks = [], []
    for declaration in declarations:
        row_filter = substitute_run_time(declaration.row_filter or "true", run_time)
        if declaration.limits:
            outcomes.append(_check_freshness(name, df, declaration, run_time))
        elif declaration.column_name and declaration.test_name in _COLUMN_TESTS:
            runnable_checks.append(
                _COLUMN_TESTS[declaration.test_name](
                    declaration.column_name, row_filter
                )
            )
        elif (
            not declaration.column_name
            and declaration.test_name.rpartition(".")[2] == VolumeAnomalyCheck.name
        ):
            runnable_checks.append(
                VolumeAnomalyCheck(
                    declaration.timestamp_column or loaded_at, row_filter
                )
            )
        else:
            outcomes.append(build_error_outcome(declaration, "unknown kind of test"))
    return outcomes + checks.run_checks(name, df, runnable_checks)


def _check_freshness(
    name: str, df: DataFrame, declaration: Row, run_time: datetime
) -> Outcome:
    thresholds = (
        timedelta.max if seconds is None else timedelta(seconds=seconds)
        for seconds in declaration.limits
    )
    try:
        status = (
            FreshnessThresholds(declaration.column_name, *thresholds)
            .report(name, df, run_time)
            .first()
            .status
        )
    except (*QUERY_ERRORS, OverflowError) as exc:
        return Outcome.error(name, declaration.column_name, declaration.test_name, exc)
    return Outcome(name, declaration.column_name, declaration.test_name, None, status)
