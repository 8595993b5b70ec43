"""Declarative data quality checks that run together and produce a single report."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from typing import ClassVar, NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import sql_text, sql_timestamp
from ledgerloom.workspace import run_concurrently

log = logging.getLogger(__name__)

# Exceptions Spark raises when a query fails analysis or fails on a row at runtime.
QUERY_ERRORS = (PySparkException, Py4JJavaError)


def find_duplicates(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value, cast to string, with its number of ``occurrences``."""
    counts = (
        rows.filter(f"`{column}` IS NOT NULL")
        .groupBy(F.col(f"`{column}`").alias("key_value"))
        .count()
    )
    return counts.filter("count > 1").selectExpr(
        "string(key_value) AS key_value", "count AS occurrences"
    )


def count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``checked_rows`` and ``null_rows``, computed in a single pass."""
    agg_exprs = ", ".join(
        f"struct({sql_text(name)}, count(*), count_if(`{name}` IS NULL))"
        for name in columns
    )
    totals = rows.selectExpr(f"array({agg_exprs}) AS cells")
    return totals.selectExpr("inline(cells) AS (column_name, checked_rows, null_rows)")


def daily_volumes(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert a ``count`` per ``day`` to a ``row_count`` per ``load_day``, zero-filling gaps within each group.

    The window has one row per day, so its size is bounded by the date range regardless of table size.
    """
    return (
        counts.filter("day IS NOT NULL")
        .withColumn(
            "next_day", F.lead("day").over(Window.partitionBy(*by).orderBy("day"))
        )
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(next_day, day) - 1, 0))) AS later",
        )
        .selectExpr(
            *by, "day + later AS load_day", "IF(later = 0, count, 0) AS row_count"
        )
    )


@dataclass(frozen=True)
class NotNull:
    """Counts one failure for each row where ``column`` is null."""

    name: ClassVar[str] = "not_null"
    column: str
    where: str = "true"

    def counted_on(self) -> Column:
        """Return the date to group by: an arbitrary constant for failing rows, otherwise null."""
        return F.when(
            F.expr(self.where) & F.col(f"`{self.column}`").isNull(),
            F.lit(date(1970, 1, 1)),
        )

    def failures_of_day(self, by: Sequence[str]) -> Column:
        return F.col("row_count")


@dataclass(frozen=True)
class Unique:
    """Counts one failure for each duplicated non-null value."""

    name: ClassVar[str] = "unique"
    column: str
    where: str = "true"


@dataclass(frozen=True)
class VolumeAnomalyCheck:
    """Counts one failure per day whose row count is over ``threshold`` standard deviations from the trailing mean."""

    name: ClassVar[str] = "volume_anomalies"
    column: ClassVar[str] = ""
    loaded_at: str
    where: str = "true"
    baseline_days: int = 14
    least_baseline_days: int = 7
    threshold: float = 3.0

    def scores(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return each day's volume, baseline and z-score. The score is null for a short or zero-variance baseline."""
        counts = rows.groupBy(*by, self.counted_on().alias("day")).count()
        return daily_volumes(counts, by).withColumns(self._scored(by))

    def counted_on(self) -> Column:
        return F.when(F.expr(self.where), F.to_date(self.loaded_at))

    def failures_of_day(self, by: Sequence[str]) -> Column:
        return self._scored(by)["is_anomaly"].cast("long")

    def _scored(self, by: Sequence[str]) -> dict[str, Column]:
        baseline_window = (
            Window.partitionBy(*by)
            .orderBy("load_day")
            .rowsBetween(-self.baseline_days, -1)
        )
        has_baseline = F.count("*").over(baseline_window) >= self.least_baseline_days
        mean = F.when(has_baseline, F.avg("row_count").over(baseline_window))
        stddev = F.when(has_baseline, F.stddev_samp("row_count").over(baseline_window))
        z_score = F.try_divide(F.col("row_count") - mean, stddev)
        is_anomaly = (F.round(F.abs(z_score), 9) > self.threshold).eqNullSafe(True)
        return {
            "baseline_mean": mean,
            "baseline_stddev": stddev,
            "z_score": z_score,
            "is_anomaly": is_anomaly,
        }


Check = NotNull | Unique | VolumeAnomalyCheck


class Outcome(NamedTuple):
    """One row of a check report. ``reason`` is set only if the check could not run."""

    model: str
    column_name: str
    test: str
    failures: int | None
    status: str
    reason: str | None = None

    @classmethod
    def error(
        cls, model: str, column_name: str, test: str, cause: Exception | str
    ) -> "Outcome":
        reason = str(getattr(cause, "java_exception", cause)).strip().partition("\n")[
            0
        ] or repr(cause)
        log.warning("%s of %s %s could not run: %s", test, model, column_name, reason)
        return cls(model, column_name, test, None, "error", reason)


def build_check_report(spark: SparkSession, outcomes: Iterable[Outcome]) -> DataFrame:
    schema = pa.schema(
        [
            (name, pa.int64() if name == "failures" else pa.string())
            for name in Outcome._fields
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([outcome._asdict() for outcome in outcomes], schema)
    )


def run_checks(model: str, rows: DataFrame, checks: Sequence[Check]) -> list[Outcome]:
    """Run each check on the rows matching its ``where`` filter. All null and volume checks share one pass.

    A check that cannot run, due to a missing column or a bad row, gets the status ``error``. This does not
    block other checks: those that shared its pass are retried individually.
    """
    aggregate_checks = [check for check in checks if not isinstance(check, Unique)]
    passes = [
        (_count_duplicate_values, [check])
        for check in checks
        if isinstance(check, Unique)
    ]
    passes += (
        [(_count_aggregate_failures, aggregate_checks)] if aggregate_checks else []
    )
    outcomes = run_concurrently(
        *(
            partial(_try_run_checks, model, rows, count, group)
            for count, group in passes
        )
    )
    return [outcome for group in outcomes for outcome in group]


def _try_run_checks(
    model: str,
    rows: DataFrame,
    count: Callable[..., list[int]],
    checks: Sequence[Check],
) -> list[Outcome]:
    try:
        counts = count(rows, checks)
    except QUERY_ERRORS as error:
        if len(checks) == 1:
            return [Outcome.error(model, checks[0].column, checks[0].name, error)]
        return [
            outcome
            for check in checks
            for outcome in _try_run_checks(model, rows, count, [check])
        ]
    return [
        Outcome(model, check.column, check.name, n, "fail" if n else "pass")
        for check, n in zip(checks, counts)
    ]


def _count_duplicate_values(rows: DataFrame, checks: Sequence[Unique]) -> list[int]:
    return [
        find_duplicates(rows.filter(check.where), check.column).count()
        for check in checks
    ]


def _count_aggregate_failures(
    rows: DataFrame, checks: Sequence[NotNull | VolumeAnomalyCheck]
) -> list[int]:
    """Count rows by check and day in one aggregation, then sum each check's daily failures."""
    days = rows.select(F.array(*(check.counted_on() for check in checks)).alias("days"))
    counts = (
        days.select(F.posexplode("days").alias("number", "day"))
        .dropna()
        .groupBy("number", "day")
        .count()
    )
    check_failures = F.array(*(check.failures_of_day(["number"]) for check in checks))[
        F.col("number")
    ]
    daily_failures = daily_volumes(counts, ["number"]).withColumn(
        "failures", check_failures
    )
    totals = dict(daily_failures.groupBy("number").sum("failures").collect())
    return [totals.get(check_idx, 0) for check_idx in range(len(checks))]


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and error thresholds for the time since a source was last loaded."""

    loaded_at: str
    warn_after: timedelta = timedelta(days=1)
    error_after: timedelta = timedelta(days=2)

    def report(
        self, source_name: str, rows: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Return one row with the last load time, its age in whole seconds, and a status (``error`` if empty)."""
        age = f"bigint(floor(CAST({sql_timestamp(run_time)} - max_loaded_at AS decimal(19,6))))"
        status = f"""CASE WHEN age_seconds IS NULL OR age_seconds > {self.error_after.total_seconds()} THEN 'error'
                          WHEN age_seconds > {self.warn_after.total_seconds()} THEN 'warn' ELSE 'pass' END"""
        return (
            rows.agg(F.max(self.loaded_at).alias("max_loaded_at"))
            .selectExpr(
                f"{sql_text(source_name)} AS source_name",
                "max_loaded_at",
                f"{age} AS age_seconds",
            )
            .selectExpr("*", f"{status} AS status")
        )
