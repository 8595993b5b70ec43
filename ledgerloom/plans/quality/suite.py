"""Data quality check definitions and reports for the ledger's sources and models."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import sql_timestamp
from ledgerloom.operators.checks import (
    Check,
    FreshnessThresholds,
    NotNull,
    VolumeAnomalyCheck,
    Unique,
    build_check_report,
    run_checks,
)
from ledgerloom.operators.columns import union_all
from ledgerloom.sources.tables import Sources
from ledgerloom.workspace import run_concurrently

# Null checks cover only recent rows, so known historical nulls do not fail every run.
RECENT_WINDOW = timedelta(days=3)

FRESHNESS_RULES = {
    "ledger_transactions": FreshnessThresholds("synced_at"),
    "exchange_rates": FreshnessThresholds("synced_at"),
    "service_transactions": FreshnessThresholds("transaction_loaded_at"),
    "card_clearings": FreshnessThresholds("loaded_at"),
}

KEY_COLUMNS = {
    "ledger_transactions": (
        "transaction_reference",
        "transaction_id",
        "account_id",
        "company_id",
    ),
    "service_transactions": ("transaction_id",),
}


def build_recency_filter(column: str, run_time: datetime) -> str:
    return f"{column} > {sql_timestamp(run_time - RECENT_WINDOW)}"


def build_model_checks(run_time: datetime) -> dict[str, list[Check]]:
    """Return the data quality checks for each model."""
    recent_insert_filter = build_recency_filter("inserted_at", run_time)
    return {
        "enriched": [
            NotNull("ledger_id", recent_insert_filter),
            Unique("ledger_id"),
            VolumeAnomalyCheck("transaction_loaded_at"),
        ],
        "classified": [
            NotNull(
                "cleared_transaction_id", build_recency_filter("loaded_at", run_time)
            ),
            VolumeAnomalyCheck("loaded_at"),
        ],
        "published": [
            NotNull("cleared_transaction_id", recent_insert_filter),
            NotNull("txn_ref", recent_insert_filter),
            VolumeAnomalyCheck("loaded_at"),
        ],
        "service_transactions": [
            NotNull(
                "transaction_id",
                build_recency_filter("transaction_loaded_at", run_time),
            ),
            Unique("transaction_id"),
            VolumeAnomalyCheck("transaction_loaded_at"),
        ],
    }


def build_suite_report(
    models: Mapping[str, DataFrame], run_time: datetime
) -> DataFrame:
    """Run all declared checks for the given models and return their outcomes."""
    checks = build_model_checks(run_time)
    outcomes = run_concurrently(
        *(partial(run_checks, model, df, checks[model]) for model, df in models.items())
    )
    return build_check_report(SparkSession.active(), chain(*outcomes))


def build_freshness_report(sources: Sources, run_time: datetime) -> DataFrame:
    return union_all(
        rule.report(table, sources[table], run_time)
        for table, rule in FRESHNESS_RULES.items()
    )
