"""Row-level data quality audits for the ledger and its lookup tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.balances import cleared_balance
from ledgerloom.functions.expressions import sql_timestamp
from ledgerloom.functions.kinds import CARD_DEBIT, signed_amount
from ledgerloom.functions.money import add_to_balance, sum_or_zero
from ledgerloom.operators.lookup import lookup
from ledgerloom.operators.ordered import with_preceding_max, with_lag
from ledgerloom.plans.ledger.lookups import with_plan
from ledgerloom.sources.tables import Sources

# Equi-join keys for each lookup table, as (ledger column, lookup column).
_JOIN_KEYS = {
    "service_transactions": ("transaction_id", "transaction_id"),
    "transaction_categories": ("transaction_id", "transaction_id"),
    "accounts": ("account_id", "account_id"),
    "exchange_rates": ("exchange_id", "exchange_id"),
    "companies": ("company_id", "company_id"),
    "card_clearings": ("transaction_reference", "txn_id"),
}


def find_missed_rows(ledger: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Return transactions whose latest version is not ingested by any incremental run at ``run_times``.

    A transaction is missing if no version was ingested, and stale if only an older one was. Only
    the per-run watermarks are computed sequentially; the rest is a single aggregation.
    """
    run_filters: list[str] = []
    for run_time in run_times:
        run_filter = f"synced_at <= {sql_timestamp(run_time)}"
        if run_filters and (
            watermark := ledger.filter(" OR ".join(run_filters))
            .agg(F.max("transaction_loaded_at"))
            .first()[0]
        ):
            run_filter += f" AND transaction_loaded_at > {sql_timestamp(watermark)}"
        run_filters.append(run_filter)
    is_ingested = " OR ".join(run_filters) or "false"
    return (
        ledger.groupBy("ledger_id")
        .agg(
            F.expr("max(transaction_loaded_at) AS transaction_loaded_at"),
            F.expr("max_by(synced_at, transaction_loaded_at) AS synced_at"),
            F.expr(
                f"max(transaction_loaded_at) FILTER (WHERE {is_ingested}) AS stored_loaded_at"
            ),
        )
        .filter("stored_loaded_at IS DISTINCT FROM transaction_loaded_at")
        .selectExpr(
            "ledger_id",
            "nvl2(stored_loaded_at, 'stale', 'missing') AS problem",
            "transaction_loaded_at",
            "synced_at",
            "stored_loaded_at",
        )
    )


def measure_lookup_fanout(transactions: DataFrame, sources: Sources) -> DataFrame:
    """Count transactions with zero, one or multiple matches per lookup table, and the rows a left join would return.

    Lookup tables are pre-aggregated to match counts, so the audit itself never fans out.
    """
    ledger_keys = {table: keys[0] for table, keys in _JOIN_KEYS.items()} | {
        "company_plans": "company_id"
    }
    df = transactions.select(
        "ledger_id", "value_date_time", *dict.fromkeys(ledger_keys.values())
    )
    for table, (ledger_key, lookup_key) in _JOIN_KEYS.items():
        key_counts = (
            sources[table]
            .groupBy(F.col(lookup_key).alias(ledger_key))
            .agg(F.count("*").alias(table))
        )
        df = lookup(df, key_counts, [ledger_key])
    df = with_plan(df, sources["company_plans"]).withColumnRenamed(
        "matching_plans", "company_plans"
    )
    metrics_sql = ", ".join(
        f"""struct('{table}' AS lookup_table,
                   count_if({key} IS NULL) AS null_key,
                   count_if({key} IS NOT NULL) - count_if({table} > 0) AS unmatched,
                   count_if({table} = 1) AS matched_once,
                   count_if({table} > 1) AS matched_many,
                   coalesce(sum(greatest({table}, 1)), 0) AS joined_rows)"""
        for table, key in ledger_keys.items()
    )
    return df.selectExpr(f"array({metrics_sql}) AS tallies").selectExpr(
        "inline(tallies)"
    )


def find_period_conflicts(company_plans: DataFrame) -> DataFrame:
    """Return subscription periods that are invalid, overlap the company's earlier periods or follow a gap.

    ``covered_until`` is the latest end time of the earlier periods, or null if any is open-ended.
    """
    is_invalid = "(plan_start_at IS NULL OR plan_end_at <= plan_start_at) IS TRUE"
    invalid_df = company_plans.filter(is_invalid).selectExpr(
        "subscription_id", "company_id", "'invalid' AS issue"
    )
    checked_df = with_preceding_max(
        company_plans.filter(f"NOT {is_invalid}"),
        key=["company_id"],
        order=["plan_start_at", "subscription_id"],
        value=F.expr("struct(plan_end_at IS NULL AS is_open, plan_end_at AS end_at)"),
        name="reach",
    ).selectExpr(
        "subscription_id",
        "company_id",
        """CASE WHEN reach.is_open OR reach.end_at > plan_start_at THEN 'overlap'
                WHEN reach.end_at < plan_start_at THEN 'gap' END AS issue""",
        "reach.end_at AS covered_until",
    )
    return checked_df.filter("issue IS NOT NULL").unionByName(
        invalid_df, allowMissingColumns=True
    )


def reconcile_clearings(
    transactions: DataFrame, card_clearings: DataFrame
) -> DataFrame:
    """Reconcile card debits with the card network's clearing records by transaction reference.

    Both sides are unioned and aggregated once, avoiding a many-to-many join on duplicate references.
    """
    debits = transactions.filter(CARD_DEBIT).selectExpr(
        "transaction_reference AS txn_ref", "true AS in_ledger", "amount_amount"
    )
    clearings = card_clearings.selectExpr(
        "txn_id AS txn_ref", "false AS in_ledger", "amt_interchange_val"
    )
    outcome_sql = """CASE WHEN clearing_rows = 0 THEN 'ledger_only' WHEN ledger_rows = 0 THEN 'clearing_only'
                      WHEN ledger_rows + clearing_rows = 2 THEN 'matched' ELSE 'multiple' END"""
    return (
        debits.unionByName(clearings, allowMissingColumns=True)
        .filter("txn_ref IS NOT NULL")
        .groupBy("txn_ref")
        .agg(
            F.expr("count_if(in_ledger) AS ledger_rows"),
            F.expr("count_if(NOT in_ledger) AS clearing_rows"),
            sum_or_zero("amount_amount").alias("ledger_amount"),
            sum_or_zero("amt_interchange_val", places=4).alias("interchange_amount"),
        )
        .withColumn("outcome", F.expr(outcome_sql))
    )


def find_balance_breaks(transactions: DataFrame) -> DataFrame:
    """Return transactions whose balance differs from the account's previous balance plus their signed amount.

    High-volume accounts are split across parallel tasks to avoid skew.
    """
    balance_changes = transactions.dropna(
        subset=["account_id", "value_date_time", "amount_amount"]
    ).select(
        "ledger_id",
        "account_id",
        "value_date_time",
        signed_amount().alias("amount"),
        cleared_balance().alias("new_balance_amount"),
    )
    lagged_df = with_lag(
        balance_changes,
        key=["account_id"],
        order=["value_date_time", "ledger_id"],
        carry=["ledger_id", "new_balance_amount"],
    )
    return (
        lagged_df.filter("previous IS NOT NULL")
        .select(
            "ledger_id",
            "account_id",
            F.col("previous.ledger_id").alias("previous_ledger_id"),
            add_to_balance("previous.new_balance_amount", "amount").alias(
                "expected_balance"
            ),
            "new_balance_amount",
        )
        .filter("expected_balance IS DISTINCT FROM new_balance_amount")
    )
