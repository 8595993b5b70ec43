"""Day-ahead load volume forecasting with trend and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TRAILING_WINDOW_DAYS = 14


def forecast_volumes(
    loads: DataFrame, first_day: date, last_day: date, lookback_weeks: int = 6
) -> DataFrame:
    """Return the actual row count, ``expected_rows`` and ``trailing_mean`` for each ``load_day`` in the range.

    Each day is forecast on a log scale using only the preceding ``lookback_weeks``. The trend is the
    median week-over-week change. After detrending, each weekday's median is its seasonal baseline,
    and the last week's median residual is added to it. Medians keep outliers such as an outage or a
    backfill from skewing the forecasts for later weeks.

    The initial aggregation reduces the data to one row per day, regardless of the size of ``loads``.
    """
    lookback_days = 7 * lookback_weeks
    history_start = first_day - timedelta(days=lookback_days)
    calendar = loads.sparkSession.sql(
        f"SELECT explode(sequence(0, {(last_day - history_start).days})) AS days"
    )
    daily_volumes = (
        loads.filter(F.col("load_day").between(history_start, last_day))
        .selectExpr("load_day", "1 AS rows")
        .unionByName(
            calendar.selectExpr(
                f"DATE '{history_start}' + days AS load_day", "0 AS rows"
            )
        )
        .groupBy("load_day")
        .agg(F.sum("rows").alias("rows"))
    )
    lagged_volumes = (
        daily_volumes.selectExpr("*", f"explode(sequence(0, {lookback_days})) AS age")
        .selectExpr(
            "load_day + age AS load_day",
            "age",
            "rows",
            "IF(age > 0, log1p(rows), NULL) AS level",
        )
        .filter(F.col("load_day").between(first_day, last_day))
        .repartition("load_day")
    )
    weekday_window = "PARTITION BY load_day, age % 7"
    log_forecast_sql = "max(usual) FILTER (WHERE age = 0) + median(grown - usual) FILTER (WHERE age <= 7)"
    return (
        lagged_volumes.selectExpr(
            "*",
            f"level - lead(level) OVER ({weekday_window} ORDER BY age) AS weekly_change",
        )
        .selectExpr(
            "*",
            "level + age / 7 * median(weekly_change) OVER (PARTITION BY load_day) AS grown",
        )
        .selectExpr("*", f"median(grown) OVER ({weekday_window}) AS usual")
        .groupBy("load_day")
        .agg(
            F.expr("max(rows) FILTER (WHERE age = 0) AS row_count"),
            F.expr(f"greatest(expm1({log_forecast_sql}), 0) AS expected_rows"),
            F.expr(
                f"avg(rows) FILTER (WHERE age BETWEEN 1 AND {_TRAILING_WINDOW_DAYS}) AS trailing_mean"
            ),
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of the trailing-mean baseline."""
    return forecast.selectExpr(
        "avg(abs(expected_rows - row_count)) AS forecast_error",
        "avg(abs(trailing_mean - row_count)) AS trailing_mean_error",
    )
