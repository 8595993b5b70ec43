"""Scheduled refresh: validate the sources, update the three ledger tables in order, and run data quality tests."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.pricing import Tariff
from ledgerloom.operators.columns import union_all
from ledgerloom.plans.ledger.lookups import SOURCE_TABLES
from ledgerloom.plans.ledger.warehouse import Warehouse
from ledgerloom.plans.quality.suite import build_freshness_report, build_suite_report
from ledgerloom.sources.stored import StoredTable
from ledgerloom.sources.tables import Environment

log = logging.getLogger(__name__)

# The models in build order, each with its load time and payment reference columns.
MODELS = {
    "enriched": ("transaction_loaded_at", "transaction_reference"),
    "classified": ("loaded_at", "txn_ref"),
    "published": ("loaded_at", "txn_ref"),
}


def refresh(
    spark: SparkSession,
    environment: Environment,
    run_time: datetime,
    *,
    stop_after: str | None = None,
    backfill: bool = False,
    rebuild: bool = False,
    tariff: Tariff = Tariff(),
) -> Warehouse:
    """Refresh an environment's tables up to ``run_time``, optionally stopping after the model ``stop_after``.

    A missing source or column raises ``SourceError`` before anything is written. Stale sources and
    failed tests are logged and written to ``source_freshness`` and ``test_results`` in the warehouse
    root, and do not fail the run. A stopped refresh is safe to rerun. ``backfill`` also loads
    late-arriving rows that earlier runs missed. ``rebuild`` overwrites the tables from the full
    history, which is required after a rule or tariff change.
    """
    if stop_after is not None and stop_after not in MODELS:
        raise ValueError(f"stop_after must be one of {', '.join(MODELS)}")
    sources = environment.sources(spark)
    sources.verify(SOURCE_TABLES)
    warehouse = Warehouse(sources, environment.warehouse, tariff)
    _write_report(
        build_freshness_report(sources, run_time), f"{warehouse.root}/source_freshness"
    )

    updates = {
        "enriched": partial(
            warehouse.rebuild_enriched if rebuild else warehouse.update_enriched,
            run_time,
        ),
        "classified": partial(
            warehouse.rebuild_classified if rebuild else warehouse.update_classified,
            run_time,
        ),
        "published": (
            warehouse.rebuild_published if rebuild else warehouse.update_published
        ),
    }
    for model, update in updates.items():
        update()
        log.info("%s is up to date", model)
        if model == stop_after:
            return warehouse
    if backfill:
        warehouse.backfill(run_time)

    tables_to_test = {
        **_read_models(warehouse),
        "service_transactions": sources["service_transactions"],
    }
    _write_report(
        build_suite_report(tables_to_test, run_time), f"{warehouse.root}/test_results"
    )
    return warehouse


def summarize_models(warehouse: Warehouse) -> DataFrame:
    """Return each persisted model's row and column counts, latest load time and null payment reference count."""
    return union_all(
        df.selectExpr(
            f"'{model}' AS model",
            f"{build_order} AS build_order",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"max({MODELS[model][0]}) AS max_loaded_at",
            f"count_if({MODELS[model][1]} IS NULL) AS null_references",
        )
        for build_order, (model, df) in enumerate(_read_models(warehouse).items(), 1)
    )


def _read_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {model: getattr(warehouse, model).read() for model in MODELS}


def _write_report(report: DataFrame, path: str) -> None:
    """Write a report with one row per declared check, and log any checks that did not pass."""
    table = StoredTable(report.sparkSession, path)
    table.replace(report)
    for check_result in table.read().filter("status != 'pass'").collect():
        log.warning("%s", check_result.asDict())
