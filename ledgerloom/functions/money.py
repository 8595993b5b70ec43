"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(amount: str, condition: str = "true", places: int = 2) -> Column:
    """Sum ``amount`` over the rows matching ``condition``. Nulls are skipped; an empty sum is 0."""
    return F.expr(
        f"CAST(coalesce(sum({amount}) FILTER (WHERE {condition}), 0) AS decimal(38,{places}))"
    )


def add_to_balance(balance: str, amount: str) -> Column:
    """Add an amount to a decimal(38,9) balance, preserving all nine decimal places.

    Spark reduces the scale by one when a sum could need 39 digits, so the balance is first cast to
    decimal(37,9). Only balances of 10^28 or more fall back to addition with rounding.
    """
    exact_sum = f"try_cast({balance} AS decimal(37,9)) + {amount}"
    return F.expr(
        f"coalesce({exact_sum}, try_cast({balance} + {amount} AS decimal(38,9)))"
    )
