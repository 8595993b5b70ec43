"""Business reports over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.ledger.current import get_cleared_transactions, latest
from ledgerloom.plans.reports import accounts, bank, companies
from ledgerloom.sources.tables import Sources


def company_monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly turnover per company, with card, online and invoice subtotals, for lending decisions."""
    sources = Sources(spark, data_dir)
    return companies.compute_monthly_turnover(
        get_cleared_transactions(sources["ledger_transactions"]), sources
    )


def company_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's energy, insurance, telephone, tax and credit spending, and its accounting software."""
    sources = Sources(spark, data_dir)
    return companies.compute_spend_profile(
        get_cleared_transactions(sources["ledger_transactions"]),
        sources["transaction_categories"],
    )


def cashback_upgrade_candidates(
    spark: SparkSession, data_dir: str, places: int = 100
) -> DataFrame:
    """Return the top ``places`` companies by cashback-eligible spend made while not on the cashback plan."""
    sources = Sources(spark, data_dir)
    transactions = get_cleared_transactions(sources["ledger_transactions"])
    return companies.find_upgrade_candidates(
        transactions, sources["company_plans"], places
    )


def frequent_turnover_payers(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find the most frequent payer names in turnover receipts, as candidates for new keyword rules."""
    sources = Sources(spark, data_dir)
    return companies.find_frequent_payers(
        get_cleared_transactions(sources["ledger_transactions"]), sources, one_in
    )


def account_month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's month-end cleared balance, forward-filling months without transactions."""
    return accounts.compute_month_end_balances(
        get_cleared_transactions(Sources(spark, data_dir)["ledger_transactions"])
    )


def card_activation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of cards used and the time from recorded activation to first use, by activation month."""
    sources = Sources(spark, data_dir)
    return accounts.compute_activation_cohorts(
        latest(sources["ledger_transactions"]), sources["accounts"]
    )


def revenue_by_plan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bank's revenue and cashback cost by month, subscription plan, revenue category and currency."""
    return bank.compute_revenue_by_plan(Sources(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active accounts and companies by month and direction, with overall totals, for dashboards."""
    return bank.estimate_active_accounts(
        get_cleared_transactions(Sources(spark, data_dir)["ledger_transactions"])
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles by transaction category and currency, for setting fee thresholds."""
    return bank.estimate_amount_percentiles(
        get_cleared_transactions(Sources(spark, data_dir)["ledger_transactions"])
    )
