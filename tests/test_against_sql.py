"""Check that every query expressible in SQL matches its DuckDB reference in column names, types and rows."""

import pytest

from ledgerloom.plain_sql import build_statement
from ledgerloom.plans.catalog import queries as catalog
from ledgerloom.plans.layout import queries as layout
from ledgerloom.plans.ledger import queries as ledger
from ledgerloom.plans.quality import queries as quality
from ledgerloom.plans.reports import queries as reports
from ledgerloom.streaming import queries as streams
from tests.support import assert_matches_sql

QUERIES = [
    ledger.enrich_ledger_full,
    ledger.classify_cleared_full,
    ledger.publish_cleared_transactions,
    ledger.transaction_description,
    ledger.cleared_balance,
    ledger.balance_entries,
    ledger.direction_and_amount,
    ledger.exchange_and_category_lookup,
    ledger.card_network_lookup,
    ledger.plan_at_transaction,
    ledger.card_activation,
    ledger.transaction_category,
    ledger.transaction_revenue,
    ledger.cashback,
    ledger.tax_and_credit_flags,
    ledger.member_name_flag,
    ledger.turnover_flags,
    ledger.card_takings_flags,
    ledger.invoice_flag,
    ledger.online_revenue_flag,
    ledger.energy_and_software_flags,
    ledger.insurance_flag,
    ledger.telephone_flag,
    ledger.custom_rule_pack,
    quality.recent_null_keys,
    quality.duplicate_keys,
    quality.volume_anomalies,
    quality.source_freshness,
    quality.declared_test_suite,
    quality.watermark_missed_rows,
    quality.lookup_fanout_audit,
    quality.plan_period_conflicts,
    quality.clearing_reconciliation,
    quality.balance_continuity_breaks,
    quality.refund_chain_roots,
    reports.company_monthly_turnover,
    reports.company_spend_profile,
    reports.cashback_upgrade_candidates,
    reports.frequent_turnover_payers,
    reports.account_month_end_balances,
    reports.card_activation_cohorts,
    reports.revenue_by_plan_month,
    catalog.ddl_columns,
    catalog.column_policies,
    catalog.inventory_resolve,
    catalog.catalog_from_ddl,
    catalog.catalog_from_information_schema,
    catalog.policy_coverage,
    catalog.red_column_propagation,
    layout.model_sql_index,
    layout.model_migration_waves,
    layout.layout_requests,
    layout.layout_candidates,
]

MULTI_RUN_JOBS = [
    ledger.enrich_ledger_incremental,
    ledger.classify_cleared_incremental,
    ledger.enrich_ledger_backfill,
    ledger.ledger_refresh_run,
    ledger.ledger_full_rebuild,
    quality.build_parity,
    streams.stream_enrich_upsert,
    streams.stream_classify_cleared,
    streams.stream_account_balances,
    streams.stream_hourly_load_checks,
    streams.stream_daily_net_amounts,
    streams.stream_clearing_match,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), build_statement(query.__name__), data_dir
    )


@pytest.mark.parametrize("job", MULTI_RUN_JOBS)
def test_job_final_table_matches_reference_sql(spark, awkward, job):
    assert_matches_sql(job(spark, awkward), build_statement(job.__name__), awkward)


def test_example_checks_match_reference_sql(spark, data_dir):
    report_df = quality.declared_checks_run(spark, data_dir)
    assert_matches_sql(
        report_df.drop("reason"), build_statement("example_check_outcomes"), data_dir
    )
    assert [
        row.column_name for row in report_df.filter("reason IS NOT NULL").collect()
    ] == ["legacy_id"]
