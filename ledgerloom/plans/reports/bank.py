"""Bank-wide reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import kinds, pricing
from ledgerloom.functions.times import truncate_to_month
from ledgerloom.plans.ledger.lookups import get_cleared_with_clearing, with_plan
from ledgerloom.sources.tables import Sources

# 2^15 HyperLogLog registers give a standard error of 0.6% using at most 32 KB per sketch.
_SKETCH_BITS = 15

# The rank error of an approximate percentile is at most the group's row count divided by this value.
_PERCENTILE_ACCURACY = 5000


def compute_revenue_by_plan(sources: Sources) -> DataFrame:
    """Aggregate revenue and cashback by month, plan, revenue category and currency.

    Only cleared transactions are included, but any card debit can contribute an interchange fee.
    Sums are exact until the final cast to double.
    """
    cleared_df = get_cleared_with_clearing(
        sources,
        *pricing.CHANNEL_COLUMNS,
        "mcc",
        "company_id",
        "value_date_time",
        "amount_currency"
    )
    return (
        with_plan(cleared_df, sources["company_plans"])
        .withColumns(
            {
                "cleared_month": truncate_to_month("value_date_time"),
                "revenue_category": pricing.revenue_category(),
                "earned": pricing.house_revenue(),
                "paid": pricing.actual_cashback(),
            }
        )
        .groupBy("cleared_month", "plan_name", "revenue_category", "amount_currency")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_distinct("company_id").alias("company_count"),
            F.expr("double(coalesce(sum(earned), 0)) AS revenue"),
            F.expr("double(coalesce(sum(paid), 0)) AS cashback_paid"),
        )
    )


def estimate_active_accounts(transactions: DataFrame) -> DataFrame:
    """Estimate active accounts and companies by month and direction, with 'all' totals for both dimensions.

    HyperLogLog sketches are built in a single pass. The totals merge sketches instead of rescanning rows.
    """
    return (
        transactions.filter("value_date_time IS NOT NULL")
        .groupBy(
            truncate_to_month("value_date_time").alias("month"),
            kinds.direction().alias("direction"),
        )
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg("account_id", _SKETCH_BITS).alias("accounts"),
            F.hll_sketch_agg("company_id", _SKETCH_BITS).alias("companies"),
        )
        .cube(F.expr("left(string(month), 7) AS period"), "direction")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
            F.hll_sketch_estimate(F.hll_union_agg("companies")).alias(
                "active_companies"
            ),
        )
        .fillna("all", ["period", "direction"])
    )


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of absolute amounts by category and currency."""
    percentiles = F.percentile_approx(
        F.abs("amount_amount"), [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        transactions.filter("amount_amount IS NOT NULL")
        .groupBy(
            kinds.transaction_category().alias("transaction_category"),
            "amount_currency",
        )
        .agg(F.count("*").alias("transaction_count"), percentiles.alias("p"))
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )
