"""Machine learning queries over a directory of source tables.

Each query writes its ``evaluation``, and its ``model`` if it has one, to ``out`` (a new directory by default).
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.classifier import train_and_predict, train_test_split_sql
from ledgerloom.plans.catalog.definitions import parse_ddl_columns
from ledgerloom.plans.learning.features import column_tokens, transaction_tokens
from ledgerloom.plans.learning.forecast import compute_forecast_errors, forecast_volumes
from ledgerloom.plans.ledger.current import get_cleared_transactions
from ledgerloom.plans.ledger.lookups import with_category
from ledgerloom.sources.tables import Sources
from ledgerloom.workspace import new_output_path, store


def category_prediction(
    spark: SparkSession, data_dir: str, out: str | None = None, **settings: int
) -> DataFrame:
    """Train a classifier on customer-assigned bookkeeping categories and predict one for every cleared transaction.

    ``settings`` accepts the hyperparameters that control model size: ``features`` and ``max_weights``.
    """
    sources = Sources(spark, data_dir)
    examples = (
        with_category(
            get_cleared_transactions(sources["ledger_transactions"]),
            sources["transaction_categories"],
        )
        .withColumns({"label": F.lower("category"), "tokens": transaction_tokens()})
        .selectExpr(
            "ledger_id",
            f"{train_test_split_sql('transaction_id')} AS split",
            "label",
            "tokens",
        )
    )
    predictions = train_and_predict(
        examples, out or new_output_path(spark, "categories"), **settings
    )
    return predictions.withColumnRenamed("predicted", "predicted_category")


def column_policy_prediction(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a classifier on columns tagged amber or red and predict a policy for every column."""
    examples = (
        parse_ddl_columns(Sources(spark, data_dir)["warehouse_tables"])
        .withColumns({"label": F.col("policy_tag"), "tokens": column_tokens()})
        .selectExpr(
            "table_id",
            "position",
            "column_name",
            f"{train_test_split_sql('table_id')} AS split",
            "label",
            "tokens",
        )
    )
    predictions = train_and_predict(
        examples, out or new_output_path(spark, "policies"), balanced=True
    )
    return predictions.withColumnRenamed("predicted", "predicted_policy")


def load_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 4, 1),
    last_day: date = date(2025, 6, 30),
    out: str | None = None,
) -> DataFrame:
    """Return actual and forecast daily transaction counts, counting each transaction on its latest load date."""
    ledger = Sources(spark, data_dir)["ledger_transactions"]
    out = out or new_output_path(spark, "forecast")
    latest_loads = ledger.groupBy("ledger_id").agg(
        F.expr("date(max(transaction_loaded_at)) AS load_day")
    )
    forecast = store(
        forecast_volumes(latest_loads, first_day, last_day), f"{out}/predictions"
    )
    store(compute_forecast_errors(forecast), f"{out}/evaluation")
    return forecast.drop("trailing_mean")
