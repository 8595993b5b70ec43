"""Ledger transaction classification: shared SQL conditions, direction and reporting category."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import sql_case_when, sql_list, sql_text

# The bank's own name, used as the issuer (in uppercase) and in statement descriptions.
BANK_NAME = "House"


def has_txn_type(*txn_types: str, side: str | None = None) -> str:
    """Build a SQL condition matching any of ``txn_types`` and, if given, ``side`` (CREDIT or DEBIT)."""
    condition = f"txn_type IN {sql_list(txn_types)}"
    return (
        f"({condition} AND credit_debit_indicator = {sql_text(side)})"
        if side
        else condition
    )


# Types that bring in external funds when credited, and types that move a customer's own funds.
RECEIPT_TYPES = (
    "ACQUIRER_SETTLEMENT",
    "DOMESTIC_TRANSFER",
    "CARD_TO_CARD_TRANSFER",
    "INTERNAL_BOOK_TRANSFER",
    "CROSSBORDER_TRANSFER",
    "CASH_DEPOSIT",
)
INTERNAL_TYPES = ("OWN_ACCOUNT_TRANSFER", "INTERNAL_BOOK_TRANSFER", "FX_TRANSFER")

# Types routed through a domestic payment scheme.
SCHEME_TYPES = ("DOMESTIC_TRANSFER", "CARD_TO_CARD_TRANSFER", "ACQUIRER_SETTLEMENT")

CLEARED = f"(status = 'CLEARED' AND issuer = {sql_text(BANK_NAME.upper())})"
INBOUND = has_txn_type(*RECEIPT_TYPES, side="CREDIT")
PURCHASE = has_txn_type("CARD_TRANSACTION", side="DEBIT")
TOP_UP = has_txn_type("ADJUSTMENT", "CASH_DEPOSIT", side="CREDIT")
AT_POST_OFFICE = "local_instrument IN ('POSTOFFICE', 'POST_OFFICE')"

# Rows for which the card network is expected to send a clearing record.
CARD_TYPES = (
    "CARD_TRANSACTION",
    "CARD_TRANSACTION_REFUND",
    "CARD_TRANSACTION_REFUND_REVERSAL",
)
CARD_DEBIT = f"({has_txn_type(*CARD_TYPES, side='DEBIT')} AND amount_amount > 0)"

# Cash channels that are reported under their own name.
NAMED_CHANNEL = f"""(local_instrument IN ('PAYPOINT', 'LEDGER')
                     OR {AT_POST_OFFICE} AND card_auth_type IS DISTINCT FROM 'CHIP')"""


def signed_amount() -> Column:
    """Return the exact amount, negated for debits."""
    return F.expr("IF(credit_debit_indicator = 'DEBIT', -amount_amount, amount_amount)")


def direction() -> Column:
    """Classify the transaction as Inbound or Internal, defaulting to Outbound."""
    rules = (INBOUND, "'Inbound'"), (has_txn_type(*INTERNAL_TYPES), "'Internal'")
    return F.expr(sql_case_when(*rules, otherwise="'Outbound'"))


def is_contactless() -> Column:
    return F.expr("IF(startswith(card_auth_type, 'CONTACTLESS'), 1, 0)")


def transaction_category() -> Column:
    """Derive the reporting category from the transaction type, side, payment scheme and cash channel."""
    is_scheme_credit = has_txn_type(*SCHEME_TYPES, side="CREDIT")
    return F.expr(
        sql_case_when(
            (PURCHASE, "'Card Purchase'"),
            (has_txn_type(*SCHEME_TYPES, side="DEBIT"), "'Faster Payment (OUT)'"),
            (
                f"{is_scheme_credit} AND upper(local_instrument) = 'UK.OBIE.FPS'",
                "'Faster Payment (IN)'",
            ),
            (
                f"{is_scheme_credit} AND local_instrument = 'UK.OBIE.BACS'",
                "'BACS (IN)'",
            ),
            (
                f"{is_scheme_credit} AND local_instrument = 'UK.OBIE.CHAPS'",
                "'CHAPS (IN)'",
            ),
            (is_scheme_credit, "'OTHER FasterPayment In'"),
            (has_txn_type("DIRECT_DEBIT", side="DEBIT"), "'Direct Debit (OUT)'"),
            (has_txn_type("CASH_WITHDRAWAL", side="DEBIT"), "'Cash Withdrawal'"),
            (f"{TOP_UP} AND {NAMED_CHANNEL}", "local_instrument"),
            (TOP_UP, "'Other Cash Top Up'"),
            otherwise="'Other'",
        )
    )
