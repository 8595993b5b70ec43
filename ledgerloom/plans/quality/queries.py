"""Data quality queries over a source directory. Saved reports go to ``out``, or a new directory by default."""

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.expressions import sql_timestamp
from ledgerloom.functions.kinds import CLEARED
from ledgerloom.operators.checks import VolumeAnomalyCheck, find_duplicates, count_nulls
from ledgerloom.operators.columns import union_all
from ledgerloom.operators.graph import find_roots
from ledgerloom.operators.parity import compare_tables
from ledgerloom.plans.catalog.documents import parse_single_document
from ledgerloom.plans.ledger.current import get_cleared_transactions, latest
from ledgerloom.plans.ledger.queries import (
    classify_cleared_full,
    classify_cleared_incremental,
)
from ledgerloom.plans.quality import audits, suite
from ledgerloom.plans.quality.declared import run_declared_checks
from ledgerloom.plans.run_times import INCREMENTAL_RUN_TIMES, RUN_TIME
from ledgerloom.sources.files import read_text
from ledgerloom.sources.tables import Sources
from ledgerloom.workspace import materialize, new_output_path, store

EXAMPLE_CHECKS = Path(__file__).with_name("example_checks.yml")

PARITY_COLUMNS = (
    "loaded_at",
    "amount",
    "description",
    "direction",
    "plan_name",
    "merchant_country",
    "card_activation_date",
    "house_revenue",
    "is_turnover",
    "actual_cashback",
)


def recent_null_keys(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Check key columns for nulls in rows loaded during the last three days."""
    sources = Sources(spark, data_dir)
    return union_all(
        count_nulls(
            sources[table].filter(
                suite.build_recency_filter("transaction_loaded_at", run_time)
            ),
            keys,
        ).selectExpr(
            f"'{table}' AS table_name",
            "column_name",
            "checked_rows AS recent_rows",
            "null_rows",
            "IF(null_rows > 0, 'fail', 'pass') AS status",
        )
        for table, keys in suite.KEY_COLUMNS.items()
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in join key columns."""
    sources = Sources(spark, data_dir)
    duplicates_by_check = {
        "service_transaction_id": find_duplicates(
            sources["service_transactions"], "transaction_id"
        ),
        "clearing_txn_id": find_duplicates(sources["card_clearings"], "txn_id"),
        "cleared_txn_ref": find_duplicates(
            get_cleared_transactions(sources["ledger_transactions"]),
            "transaction_reference",
        ),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS check_name", "*")
        for name, df in duplicates_by_check.items()
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model's row count per load date against the previous two weeks and flag anomalies."""
    sources = Sources(spark, data_dir)
    models_sql = f"IF({CLEARED}, array('enriched', 'classified'), array('enriched'))"
    model_loads = latest(sources["ledger_transactions"]).selectExpr(
        f"explode({models_sql}) AS model", "transaction_loaded_at"
    )
    service_loads = sources["service_transactions"].selectExpr(
        "'service_transactions' AS model", "transaction_loaded_at"
    )
    return VolumeAnomalyCheck("transaction_loaded_at").scores(
        model_loads.unionByName(service_loads), by=["model"]
    )


def source_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Check source freshness, reporting a warning after one day without a load and an error after two."""
    return suite.build_freshness_report(Sources(spark, data_dir), run_time)


def declared_test_suite(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    out: str | None = None,
) -> DataFrame:
    """Run all declared tests on the rows a full build would produce, and write the report.

    All tested columns come directly from the ledger, so the models' lookup joins are skipped.
    """
    sources = Sources(spark, data_dir)
    enriched_df = materialize(
        latest(sources["ledger_transactions"]).selectExpr(
            "ledger_id",
            "transaction_reference",
            "transaction_loaded_at",
            f"{sql_timestamp(run_time)} AS inserted_at",
            f"{CLEARED} AS is_cleared",
        )
    )
    classified_df = enriched_df.filter("is_cleared").selectExpr(
        "ledger_id AS cleared_transaction_id",
        "transaction_reference AS txn_ref",
        "transaction_loaded_at AS loaded_at",
        "inserted_at",
    )
    models = {
        "enriched": enriched_df,
        "classified": classified_df,
        "published": classified_df,
        "service_transactions": sources["service_transactions"],
    }
    return store(
        suite.build_suite_report(models, run_time),
        out or new_output_path(spark, "test-results"),
    ).drop("reason")


def declared_checks_run(
    spark: SparkSession,
    data_dir: str,
    document: str | Path = EXAMPLE_CHECKS,
    run_time: datetime = RUN_TIME,
    out: str | None = None,
) -> DataFrame:
    """Run the source table tests and freshness checks declared in a YAML file, and write the report."""
    documents = parse_single_document(spark, read_text(spark, document))
    report = run_declared_checks(
        documents, Sources(spark, data_dir), run_time, "transaction_loaded_at"
    )
    return store(report, out or new_output_path(spark, "test-results"))


def build_parity(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = PARITY_COLUMNS
) -> DataFrame:
    """Measure per-column drift between incremental and full builds of the classified table."""
    full_df = classify_cleared_full(spark, data_dir)
    incremental_df = classify_cleared_incremental(spark, data_dir)
    report = compare_tables(
        full_df, incremental_df, ["cleared_transaction_id"], columns
    )
    return report.withColumnsRenamed(
        {"only_left": "only_full", "only_right": "only_incremental"}
    )


def watermark_missed_rows(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = INCREMENTAL_RUN_TIMES,
) -> DataFrame:
    """Find transactions that incremental runs miss or leave stale because of late-arriving rows."""
    return audits.find_missed_rows(
        Sources(spark, data_dir)["ledger_transactions"], run_times
    )


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match counts and join fan-out for cleared transactions against each lookup table."""
    sources = Sources(spark, data_dir)
    return audits.measure_lookup_fanout(
        get_cleared_transactions(sources["ledger_transactions"]), sources
    )


def plan_period_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscription periods that cause multiple or missing matches in the plan lookup."""
    return audits.find_period_conflicts(Sources(spark, data_dir)["company_plans"])


def clearing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile cleared card debits with the card network's records by transaction reference."""
    sources = Sources(spark, data_dir)
    return audits.reconcile_clearings(
        get_cleared_transactions(sources["ledger_transactions"]),
        sources["card_clearings"],
    )


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleared transactions whose balance differs from the previous balance plus their signed amount."""
    return audits.find_balance_breaks(
        get_cleared_transactions(Sources(spark, data_dir)["ledger_transactions"])
    )


def refund_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each refund, reversal and charge to its original transaction, flagging dangling references and cycles."""
    latest_df = latest(Sources(spark, data_dir)["ledger_transactions"])
    roots = find_roots(
        latest_df.selectExpr("ledger_id AS node", "reference_transaction_id AS parent")
    )
    return roots.selectExpr("node AS ledger_id", "outcome", "root AS root_id", "depth")
