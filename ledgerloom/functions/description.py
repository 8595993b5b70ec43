"""Build a transaction's statement description, the input to all keyword rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import sql_text
from ledgerloom.functions.kinds import BANK_NAME, has_txn_type

# Types described by counterparty name: transfers in both directions, receipts on credits only.
_TRANSFER_TYPES = (
    "DOMESTIC_TRANSFER",
    "OWN_ACCOUNT_TRANSFER",
    "DIRECT_DEBIT",
    "CROSSBORDER_TRANSFER",
)
_RECEIPT_TYPES = ("DOMESTIC_TRANSFER_REFUND", "INTERNAL_BOOK_TRANSFER", "REWARD")

# Types described by merchant name, with and without the payment reference respectively.
_CARD_RETURN_TYPES = (
    "CASH_WITHDRAWAL_REVERSAL",
    "CARD_TRANSACTION_REVERSAL",
    "CARD_TRANSACTION_REFUND",
)
_MERCHANT_ONLY_TYPES = (
    "DOMESTIC_TRANSFER_REVERSAL",
    "DIRECT_DEBIT_REFUND",
    "DIRECT_DEBIT_REFUND_REVERSAL",
    "CARD_TO_CARD_TRANSFER",
    "CARD_TRANSACTION",
    "CARD_TRANSACTION_REFUND_REVERSAL",
    "CASH_DEPOSIT_REVERSAL",
    "CASH_WITHDRAWAL",
    "CASH_ADVANCE",
    "DIRECT_DEBIT_REVERSAL",
    "BRANCH_DEPOSIT",
    "BRANCH_WITHDRAWAL",
    "CHEQUE_DEPOSIT",
    "CHEQUE_REVERSAL",
    "SEPA_DIRECT_DEBIT",
    "SEPA_TRANSFER",
    "CROSSBORDER_DIRECT_DEBIT",
    "FEE_REVERSAL",
)

# Fixed descriptions, and the payment reference markers that trigger special cases.
_REFUND_TEXT = "Faster payment refund"
_FEE_TEXT = "Fees: Bank transfer AND Direct Debit for last month (20p per transaction)"
_FEE_MARKER = f"{BANK_NAME.lower()} fees"
_HELD_PAYMENT_MARKER = "MIGRATION_CHAPS_HELD_ADJUSTMENT"
_HELD_PAYMENT_TEXTS = {
    "DEBIT": "CHAPS payment held",
    "CREDIT": "CHAPS payment released",
}


def description() -> Column:
    """Return the first non-null description from the rules that match the row; null if there is none."""
    rules = (
        (has_txn_type(*_MERCHANT_ONLY_TYPES), "merchant_name"),
        (
            has_txn_type(*_TRANSFER_TYPES, side="DEBIT"),
            _with_reference("creditor_name"),
        ),
        (
            has_txn_type(*_TRANSFER_TYPES, *_RECEIPT_TYPES, side="CREDIT"),
            _with_reference("debtor_name"),
        ),
        (
            has_txn_type("ACQUIRER_SETTLEMENT", side="CREDIT")
            + " AND debtor_name IS NULL",
            _with_reference("NULL"),
        ),
        (has_txn_type("DOMESTIC_TRANSFER_REFUND"), sql_text(_REFUND_TEXT)),
        (has_txn_type("INTERNAL_BOOK_TRANSFER", side="DEBIT"), _describe_book_debit()),
        (has_txn_type("FEE"), sql_text(_FEE_TEXT)),
        *(
            (has_txn_type("ADJUSTMENT", side=side), _describe_adjustment(side))
            for side in _HELD_PAYMENT_TEXTS
        ),
        (
            has_txn_type(*_CARD_RETURN_TYPES),
            _with_reference("merchant_name", alone=" ref: "),
        ),
        (
            has_txn_type("CARD_TRANSACTION_CHARGE", side="DEBIT"),
            _with_reference("merchant_name", alone=" ref: "),
        ),
        (
            has_txn_type("CASH_DEPOSIT", side="CREDIT"),
            _title_case("translate(local_instrument, '_', ' ')"),
        ),
        (has_txn_type("INTEREST", "INTEREST_REVERSAL"), "transaction_information"),
    )
    return F.expr(
        f"coalesce({', '.join(f'IF({condition}, {text}, NULL)' for condition, text in rules)})"
    )


def _title_case(text: str) -> str:
    """Build SQL that title-cases text, treating punctuation as a word boundary.

    Spark's ``initcap`` only splits on spaces, so temporary spaces are inserted after punctuation.
    """
    punctuation = r"([\p{Punct}&&[^'`=]])"
    padded = f"regexp_replace({text}, {sql_text(punctuation)}, '$1 ')"
    return f"regexp_replace(initcap({padded}), {sql_text(punctuation + ' ')}, '$1')"


def _with_reference(name: str, alone: str = "ref:") -> str:
    """Concatenate name and payment reference, skipping nulls. ``alone`` prefixes a reference with no name."""
    reference = "transaction_information"
    return f"coalesce({name} || ' ref: ' || {reference}, {name}, {sql_text(alone)} || {reference})"


def _case_on_reference(condition: str, if_true: str, if_false: str) -> str:
    """Select one of two descriptions by a condition on the payment reference; null if the reference is null."""
    return (
        f"nvl2(transaction_information, IF({condition}, {if_true}, {if_false}), NULL)"
    )


def _describe_book_debit() -> str:
    is_fee = f"contains(transaction_information, {sql_text(_FEE_MARKER)})"
    return _case_on_reference(
        is_fee, "transaction_information", _with_reference("creditor_name")
    )


def _describe_adjustment(side: str) -> str:
    is_held = f"transaction_information = {sql_text(_HELD_PAYMENT_MARKER)}"
    default_text = f"{BANK_NAME} {side.lower()}"
    return _case_on_reference(
        is_held, sql_text(_HELD_PAYMENT_TEXTS[side]), sql_text(default_text)
    )
