"""Reports on accounts and their cards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.balances import cleared_balance
from ledgerloom.functions.times import truncate_to_month
from ledgerloom.plans.ledger.lookups import get_latest_card_records, get_first_purchases


def compute_month_end_balances(transactions: DataFrame) -> DataFrame:
    """Compute each account's closing and lowest balance for every month from its first transaction to its last.

    Transactions are aggregated by account and month before windowing, so high-volume accounts do not
    skew the window partitions. Closing balances are forward-filled into months without transactions.
    """
    active_months = (
        transactions.dropna(subset=["account_id", "value_date_time"])
        .withColumns(
            {"month": truncate_to_month("value_date_time"), "amount": cleared_balance()}
        )
        .groupBy("account_id", "month")
        .agg(
            F.count("*").alias("transactions"),
            F.expr(
                "max_by(amount, struct(value_date_time, ledger_id)) AS closing_balance"
            ),
            F.min("amount").alias("lowest"),
        )
    )
    return (
        active_months.withColumn(
            "next",
            F.lead("month").over(Window.partitionBy("account_id").orderBy("month")),
        )
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(int(months_between(next, month)) - 1, 0))) AS later",
        )
        .selectExpr(
            "account_id",
            "add_months(month, later) AS balance_month",
            "IF(later = 0, transactions, 0) AS transaction_count",
            "closing_balance",
            "IF(later = 0, lowest, NULL) AS lowest_balance",
        )
    )


def compute_activation_cohorts(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count cards with at least one purchase and summarize days to first purchase, by activation month.

    The median is exact. Spark stores one counter per distinct day count rather than one value per card.
    """
    first_purchases = get_first_purchases(transactions, "card_serial_no", "first_use")
    return (
        get_latest_card_records(accounts)
        .join(first_purchases, ["account_id", "card_serial_no"], "left")
        .withColumn(
            "lag_days",
            F.expr("datediff(date(first_use), date(actual_card_activation_date))"),
        )
        .groupBy(
            truncate_to_month("actual_card_activation_date").alias("activation_month")
        )
        .agg(
            F.count("*").alias("card_count"),
            F.count("first_use").alias("used_cards"),
            F.expr("count_if(lag_days < 0) AS used_early"),
            F.expr("count_if(lag_days BETWEEN 0 AND 30) AS used_in_30_days"),
            F.median("lag_days").alias("median_lag_days"),
        )
    )
