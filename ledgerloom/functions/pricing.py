"""Transaction revenue and cashback calculations. Amounts are exact decimals."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import sql_case_when, sql_text
from ledgerloom.functions.kinds import (
    AT_POST_OFFICE,
    NAMED_CHANNEL,
    PURCHASE,
    SCHEME_TYPES,
    TOP_UP,
    has_txn_type,
)


@dataclass(frozen=True)
class CashbackExclusion:
    """Merchant category codes excluded from cashback on or after ``first_day``."""

    codes: tuple[int, ...]
    first_day: date

    def spares(self) -> str:
        """Return a SQL predicate for rows that are not excluded. An unparseable MCC or null timestamp always passes."""
        mcc_matches = f"try_cast(mcc AS int) IN ({', '.join(map(str, self.codes))})"
        return f"({mcc_matches} AND value_date_time >= TIMESTAMP_NTZ '{self.first_day}') IS NOT TRUE"


@dataclass(frozen=True)
class Tariff:
    """Pricing terms, defaulting to the current tariff. Rates are fractions of the amount; fees are per transaction.

    ``payout_exclusions`` apply to actual cashback, but not to potential cashback.
    """

    assumed_interchange_rate: Decimal = Decimal("0.0158")
    paypoint_rate: Decimal = Decimal("0.03")
    post_office_fee: Decimal = Decimal("1")
    withdrawal_fee: Decimal = Decimal("1")
    transfer_fee: Decimal = Decimal("0.2")
    top_up_rate: Decimal = Decimal("0.005")
    top_up_minimum_fee: Decimal = Decimal("2.5")
    cashback_rate: Decimal = Decimal("0.005")
    general_exclusions: tuple[CashbackExclusion, ...] = (
        CashbackExclusion((6012, 9311, 9399), date(2023, 10, 24)),
    )
    payout_exclusions: tuple[CashbackExclusion, ...] = (
        CashbackExclusion((6211,), date(2025, 3, 12)),
    )


CASHBACK_PLAN = "Plus_with_cashback"
ON_CASHBACK_PLAN = f"(plan_name <=> {sql_text(CASHBACK_PLAN)})"

# Ledger columns required to compute revenue, in addition to the transaction type and amount.
CHANNEL_COLUMNS = ("local_instrument", "card_auth_type")

_IS_WITHDRAWAL = has_txn_type("CASH_WITHDRAWAL")
_IS_TRANSFER = has_txn_type(
    *SCHEME_TYPES, "DIRECT_DEBIT", "DIRECT_DEBIT_REFUND", "DIRECT_DEBIT_REFUND_REVERSAL"
)


def house_revenue(tariff: Tariff = Tariff()) -> Column:
    """Return revenue from the first matching tariff rule, or null if none matches. Requires ``amt_interchange_val``."""
    top_up_fee = (
        f"greatest({tariff.top_up_rate} * amount_amount, {tariff.top_up_minimum_fee})"
    )
    return F.expr(
        sql_case_when(
            (
                PURCHASE,
                f"coalesce(amt_interchange_val, {tariff.assumed_interchange_rate} * amount_amount)",
            ),
            (
                "local_instrument = 'PAYPOINT'",
                f"{tariff.paypoint_rate} * abs(amount_amount)",
            ),
            (
                f"{AT_POST_OFFICE} AND card_auth_type != 'CHIP'",
                str(tariff.post_office_fee),
            ),
            (_IS_WITHDRAWAL, str(tariff.withdrawal_fee)),
            (_IS_TRANSFER, str(tariff.transfer_fee)),
            (
                f"{TOP_UP} AND {NAMED_CHANNEL} IS NOT TRUE",
                f"nvl2(amount_amount, {top_up_fee}, NULL)",
            ),
        )
    )


def revenue_category() -> Column:
    return F.expr(
        sql_case_when(
            (PURCHASE, "'CardInterchange'"),
            (TOP_UP, "'CashTopUp'"),
            (_IS_WITHDRAWAL, "'CashWithdrawal'"),
            (_IS_TRANSFER, "'BankTransferFee'"),
        )
    )


def potential_cashback(tariff: Tariff = Tariff()) -> Column:
    """Return the cashback a card purchase would earn on the cashback plan, or 0 for other transactions."""
    return _cashback(tariff)


def actual_cashback(tariff: Tariff = Tariff()) -> Column:
    """Return the cashback a card purchase earns on the company's plan. Requires ``plan_name``."""
    return _cashback(
        tariff,
        ON_CASHBACK_PLAN,
        *map(CashbackExclusion.spares, tariff.payout_exclusions),
    )


def _cashback(tariff: Tariff, *conditions: str) -> Column:
    is_eligible = " AND ".join(
        [
            PURCHASE,
            *conditions,
            *map(CashbackExclusion.spares, tariff.general_exclusions),
        ]
    )
    return F.expr(f"IF({is_eligible}, {tariff.cashback_rate} * abs(amount_amount), 0)")
