"""Binary (0/1) classification flags, each defined by a SQL condition. A null condition yields 0.

In addition to ledger columns, the conditions read ``description``, ``direction``, ``category``,
``last_name``, ``new_balance_amount`` and the two ``search_texts`` columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import keywords
from ledgerloom.functions.expressions import sql_list
from ledgerloom.functions.kinds import RECEIPT_TYPES, has_txn_type
from ledgerloom.functions.matching import Keywords, contains_wildcard_term

TEXT, PAYER = "_text", "_payer"


def search_texts() -> dict[str, Column]:
    """Return the lowercased description and payer: the text before the first lowercase "ref", or empty if none."""
    return {
        TEXT: F.lower("description"),
        PAYER: F.expr(
            "IF(contains(description, 'ref'), lower(substring_index(description, 'ref', 1)), '')"
        ),
    }


def _screening_condition(*conditions: str) -> str:
    """Match any condition within the turnover screening scope: GBP customer payments, not the bank's own entries."""
    is_customer_payment = f"amount_currency = 'GBP' AND NOT {has_txn_type('FEE', 'UNKNOWN', 'ADJUSTMENT')}"
    return f"{is_customer_payment} AND ({' OR '.join(conditions)})"


def _inbound_condition(*conditions: str) -> str:
    return f"direction = 'Inbound' AND ({' OR '.join(conditions)})"


def _spend_condition(merchant_codes: tuple[str, ...], terms: Keywords) -> str:
    """Match merchant codes in any direction, and keywords on outbound transactions only."""
    return f"mcc IN {sql_list(merchant_codes)} OR direction = 'Outbound' AND {terms.found_in(TEXT)}"


# Conditions indicating that a transaction is not trading income.
_NON_TRADING_CONDITIONS = {
    "tax": _screening_condition("lower(category) = 'tax'", keywords.TAX.found_in(TEXT)),
    "credit": _screening_condition(
        "lower(category) = 'loan'", keywords.CREDIT.found_in(TEXT)
    ),
    "deposit": _screening_condition(
        "lower(category) = 'rent'", keywords.DEPOSIT.found_in(TEXT)
    ),
    "fin_transfer": _screening_condition(
        keywords.OWN_TRANSFER.found_in(TEXT),
        f"contains({TEXT}, 'iban') AND NOT (startswith({TEXT}, 'inv') AND contains({TEXT}, ' inv'))",
    ),
    "is_description_include_last_name": _screening_condition(
        contains_wildcard_term("description", "last_name")
    ),
    "bounced": _screening_condition(
        "status_reason = 'NOT_SUFFICIENT_FUNDS'", "new_balance_amount < 0"
    ),
}

FLAG_CONDITIONS = {
    **_NON_TRADING_CONDITIONS,
    "is_pos": f"{has_txn_type(*RECEIPT_TYPES)} AND {keywords.CARD_PROCESSORS.found_in(TEXT)}",
    "mca": _inbound_condition(
        keywords.CASH_ADVANCE_PROCESSORS.found_in(TEXT), "contains(description, 'FDMS')"
    ),
    "pos1": _inbound_condition(keywords.ONLINE_PAYER.found_in(PAYER)),
    "pos2": _inbound_condition(keywords.TERMINAL_PAYERS.found_in(PAYER)),
    "invoice": _inbound_condition(
        "contains(lower(category), 'invoice')",
        f"NOT contains(description, 'SUMUP') AND {keywords.INVOICE.found_in(TEXT)}",
    ),
    "valid_psp_revenue_terms": _inbound_condition(
        f"NOT {keywords.MARKETPLACES.found_in(TEXT)} AND {keywords.ONLINE_PROVIDERS.found_in(TEXT)}"
    ),
    "energy": _spend_condition(keywords.ENERGY_CODES, keywords.ENERGY),
    "insurance": _spend_condition(keywords.INSURANCE_CODES, keywords.INSURANCE),
    "telephone": _spend_condition(keywords.TELEPHONE_CODES, keywords.TELEPHONE),
    **{product: terms.found_in(TEXT) for product, terms in keywords.SOFTWARE.items()},
}

# Flags derived from other flags, mapped to (input flags, condition).
DERIVED_FLAGS = {
    "is_turnover": (
        tuple(_NON_TRADING_CONDITIONS),
        _inbound_condition(f"greatest({', '.join(_NON_TRADING_CONDITIONS)}) = 0"),
    ),
    "pos": (("pos1", "pos2"), "greatest(pos1, pos2) = 1"),
}


def flag(name: str) -> Column:
    """Return the 0/1 column for the given flag, aliased as ``name``."""
    condition = (
        DERIVED_FLAGS[name][1] if name in DERIVED_FLAGS else FLAG_CONDITIONS[name]
    )
    return F.expr(f"IF({condition}, 1, 0) AS {name}")
