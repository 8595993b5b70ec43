"""Company income and spending reports. Each expects cleared ledger transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import keywords, kinds, pricing
from ledgerloom.functions.money import sum_or_zero
from ledgerloom.functions.times import truncate_to_month
from ledgerloom.plans.ledger.classify import with_flags, with_turnover
from ledgerloom.plans.ledger.lookups import with_category, with_plan
from ledgerloom.sources.tables import Sources
from ledgerloom.workspace import materialize

# Maps each income category to its flag column.
_INCOME_FLAGS = {
    "turnover": "is_turnover",
    "card_takings": "pos",
    "online": "valid_psp_revenue_terms",
    "invoice": "invoice",
}
_SPEND_FLAGS = ("energy", "insurance", "telephone", "tax", "credit")


def compute_monthly_turnover(transactions: DataFrame, sources: Sources) -> DataFrame:
    """Sum inbound payments by company, month and currency, with income category subtotals that may overlap."""
    subtotals = (
        sum_or_zero("amount_amount", f"{flag} = 1").alias(f"{category}_amount")
        for category, flag in _INCOME_FLAGS.items()
    )
    return (
        with_turnover(
            transactions.filter(kinds.INBOUND),
            sources,
            "pos",
            "valid_psp_revenue_terms",
            "invoice",
        )
        .groupBy(
            "company_id",
            truncate_to_month("value_date_time").alias("cleared_month"),
            "amount_currency",
        )
        .agg(
            F.count("*").alias("inbound_count"),
            sum_or_zero("amount_amount").alias("inbound_amount"),
            *subtotals,
        )
    )


def compute_spend_profile(
    transactions: DataFrame, transaction_categories: DataFrame
) -> DataFrame:
    """Sum each company's outbound GBP spending by category and list the accounting software it pays for."""
    spending_df = transactions.withColumn("direction", kinds.direction()).filter(
        """company_id IS NOT NULL AND credit_debit_indicator = 'DEBIT'
           AND amount_currency = 'GBP' AND direction = 'Outbound'"""
    )
    software_sql = ", ".join(
        f"IF(max({name}) = 1, '{name}', NULL)" for name in sorted(keywords.SOFTWARE)
    )
    return (
        with_flags(
            with_category(spending_df, transaction_categories),
            *_SPEND_FLAGS,
            *keywords.SOFTWARE,
        )
        .groupBy("company_id")
        .agg(
            sum_or_zero("amount_amount").alias("total_spend"),
            *(
                sum_or_zero("amount_amount", f"{flag} = 1").alias(f"{flag}_spend")
                for flag in _SPEND_FLAGS
            ),
            F.expr(f"array_compact(array({software_sql})) AS software"),
        )
    )


def find_upgrade_candidates(
    transactions: DataFrame, company_plans: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` companies by cashback-eligible GBP spend made while not on the cashback plan."""
    purchases = (
        transactions.filter(
            f"{kinds.PURCHASE} AND company_id IS NOT NULL AND amount_currency = 'GBP'"
        )
        .withColumn("potential", pricing.potential_cashback())
        .filter("potential > 0")
    )
    sort_order = [F.desc("purchase_amount"), F.asc("company_id")]
    top_companies = (
        with_plan(purchases, company_plans)
        .filter(f"NOT {pricing.ON_CASHBACK_PLAN}")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("purchase_count"),
            sum_or_zero("abs(amount_amount)").alias("purchase_amount"),
            F.expr("double(sum(potential)) AS missed_cashback"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_companies.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def find_frequent_payers(
    transactions: DataFrame, sources: Sources, one_in: int
) -> DataFrame:
    """Return payers that account for at least ``1 / one_in`` of the turnover receipts with a payer name.

    Counts are exact: partial aggregation already reduces a frequent name to one row per task,
    so a sketch would save little and require a second pass over the ledger.
    """
    receipts = transactions.filter(kinds.INBOUND).selectExpr(
        "*", "lower(trim(debtor_name)) AS payer"
    )
    payer_counts = materialize(
        with_turnover(receipts.filter("payer != ''"), sources)
        .groupBy("payer")
        .agg(F.sum("is_turnover").alias("estimated_count"))
        .filter("estimated_count > 0")
    )
    total_count = payer_counts.agg(F.sum("estimated_count")).scalar()
    return payer_counts.withColumn("total_count", total_count).filter(
        f"estimated_count * {one_in} >= total_count"
    )
