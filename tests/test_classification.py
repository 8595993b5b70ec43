"""Hand-written cases for every branch of the classification rules. All payments and names are synthetic."""

from decimal import Decimal

import pytest

from ledgerloom.functions import flags, kinds, pricing
from ledgerloom.functions.pricing import Tariff
from ledgerloom.plans.ledger.classify import with_flags
from tests.test_functions import assert_expression_results

PAYMENT_SCHEMA = "txn_type string, credit_debit_indicator string, local_instrument string, card_auth_type string"

RECEIPT = {
    "txn_type": "DOMESTIC_TRANSFER",
    "credit_debit_indicator": "CREDIT",
    "amount_currency": "GBP",
    "description": None,
    "category": None,
    "last_name": None,
    "mcc": None,
    "status_reason": None,
    "new_balance_amount": 0,
}
OUTBOUND_PAYMENT = {"credit_debit_indicator": "DEBIT"}

LENDERS = (
    "interest|repayment|installment|funding circle|fc|iwoca|thincats|ratesetter|rate setter|kabbage|lending|loan|"
    "marketinvoice|mi|shawbrook|aldermore|bibby|close brothers|factoring|leasing"
)
PROCESSORS = "worldpay|paymentsense|izettle|cardnet|bcard|fdms|elavon|sumup|square"
PROVIDERS = (
    "stripe|shopify|checkout.com|paypal|amazon|amzn|klarna|braintree|bogcommerce|square|auth.net|woocommerce|cratejoy|"
    "authorize.net|chargify|chargebee|recurly|profitwell|chartmogul|xzuora|fusebill|aria|magento|prestashop"
)
INSURERS = (
    "insuran|insure|premium|simply business|simplybusiness|cover|hastings direct|direct line|protect|aviva|rcib|"
    "esure|dl for business|swinton|ageas|underw|assured|hiscox|axa|legal & gen|vitality"
)
CARRIERS = (
    "internet|o2|giffgaff|vodafone|voxi|virgin mobile|voipfone|virgin media|buzz connect|vonage|plusnet|xln|"
    "talktalk|ephonica|rebtel|orange|h3g"
)
CARRIER_CODES = "4811|4812|4813|4815|4817|4818|4819|4821|1502|1503|1504|2385|2386|2387|2388|2481|2501|2502|2503"


def make_rows_for_values(
    column: str, values: str, template: str = "{}", **others
) -> list[dict]:
    return [{column: template.format(value), **others} for value in values.split("|")]


def texts(values: str, template: str = "{}", **others) -> list[dict]:
    return make_rows_for_values("description", values, template, **others)


def build_substring_cases(terms: str, **others) -> list[dict]:
    return texts(terms.upper(), "q{}q", **others)


def build_whole_word_cases(terms: str, **others) -> list[dict]:
    return [
        case
        for template in ("{} q", "q {} q", "q {}")
        for case in texts(terms.title(), template, **others)
    ]


def build_screening_excluded_cases(case: dict) -> list[dict]:
    """Return variants of the case with a transaction type or currency excluded from turnover screening."""
    overrides = [
        *make_rows_for_values("txn_type", "FEE|UNKNOWN|ADJUSTMENT"),
        {"txn_type": None},
        *make_rows_for_values("amount_currency", "EUR|gbp"),
    ]
    return [case | override for override in overrides]


# Maps each flag to (overrides of RECEIPT that must set it, overrides that must not).
CASES = {
    "tax": (
        [
            *texts("hmrc|vat|tax", "q {} q"),
            *build_substring_cases("revenue and customs"),
            {"category": "TAX"},
        ],
        [
            *texts("vat q|q vat|q taxi q"),
            {"category": "Taxes"},
            *build_screening_excluded_cases({"category": "Tax"}),
        ],
    ),
    "credit": (
        [
            *build_whole_word_cases(LENDERS),
            *build_substring_cases("capital on tap"),
            {"category": "Loan"},
        ],
        [
            *texts(LENDERS),
            *build_substring_cases(LENDERS),
            *build_screening_excluded_cases({"description": "q loan"}),
        ],
    ),
    "bounced": (
        [{"status_reason": "NOT_SUFFICIENT_FUNDS"}, {"new_balance_amount": -1}],
        [
            {"status_reason": "not_sufficient_funds"},
            *build_screening_excluded_cases({"new_balance_amount": -1}),
        ],
    ),
    "deposit": (
        [*build_substring_cases("deposit|office"), {"category": "RENT"}],
        [
            {"description": "rent"},
            {"category": "Rental"},
            *build_screening_excluded_cases({"category": "Rent"}),
        ],
    ),
    "fin_transfer": (
        [
            *build_substring_cases("internal transfer|iban"),
            *build_whole_word_cases("house"),
            *texts("INV iban|iban INV|inv inv iban house"),
        ],
        [
            *texts("house|warehouse q|INV iban INV"),
            *build_screening_excluded_cases({"description": "iban"}),
        ],
    ),
    "is_description_include_last_name": (
        [
            *make_rows_for_values(
                "last_name", "lee|L_e|n%e|", description="ANN LEESON"
            ),
            *texts("ΠΑΠΑΣLTD", last_name="Παπας"),
        ],
        [
            *texts("le e", last_name="Lee"),
            {"last_name": ""},
            *build_screening_excluded_cases({"description": "Lee", "last_name": "Lee"}),
        ],
    ),
    "is_turnover": (
        [{"description": "sale"}, {"category": "Tax", "amount_currency": "EUR"}],
        [
            OUTBOUND_PAYMENT,
            *make_rows_for_values("category", "Tax|Loan|Rent"),
            {"new_balance_amount": -1},
            *texts("iban|lee", last_name="Lee"),
        ],
    ),
    "is_pos": (
        [
            *build_substring_cases(f"{PROCESSORS}|mv|stripe|firstdata|first q data"),
            *texts("sumup", **OUTBOUND_PAYMENT),
        ],
        [*texts("data first"), *texts("sumup", txn_type="CARD_TRANSACTION")],
    ),
    "mca": (
        [*build_substring_cases("elavon|worldpay|fdms"), *texts("fdms q|q fdms q")],
        [*texts("q fdms|qfdmsq|sumup"), *texts("elavon", **OUTBOUND_PAYMENT)],
    ),
    "pos": (
        [*texts(f"{PROCESSORS}|stripe|firstdata|first data|mv q|q mv q|q mv", "{}ref")],
        [
            *texts("sumup|ref sumup|mvref|first q data ref"),
            *texts("sumup ref", **OUTBOUND_PAYMENT),
        ],
    ),
    "invoice": (
        [
            *build_whole_word_cases("inv|invoice|lim|ltd|llp|limited"),
            *texts("inv- q|q inv-7|q limits|qremitance|qremittance|sumup ltd"),
            *texts("SUMUP", category="Invoices"),
        ],
        [
            *texts("invoice|inv-7|q invest|SUMUP ltd"),
            *texts("q ltd", **OUTBOUND_PAYMENT),
            {"category": "Invoices", **OUTBOUND_PAYMENT},
        ],
    ),
    "valid_psp_revenue_terms": (
        build_substring_cases(PROVIDERS),
        [
            *texts("paypal EBAY|airbnb stripe|checkoutxcom|zuora"),
            *texts("paypal", **OUTBOUND_PAYMENT),
        ],
    ),
    "energy": (
        [
            {"mcc": "4900"},
            *build_whole_word_cases("gas|energy|power|e.org", **OUTBOUND_PAYMENT),
            *build_substring_cases(
                "ecotricity|electric|first utility|energia", **OUTBOUND_PAYMENT
            ),
        ],
        [
            {"mcc": "04900"},
            *texts("q gas"),
            *texts("gas|q vegas|q exorg", **OUTBOUND_PAYMENT),
        ],
    ),
    "insurance": (
        [
            *make_rows_for_values("mcc", "2310|5960|6300|6310"),
            *build_whole_word_cases("rac|ins", **OUTBOUND_PAYMENT),
            *build_substring_cases(INSURERS, **OUTBOUND_PAYMENT),
        ],
        [
            {"mcc": "6301"},
            *texts("aviva"),
            *texts("rac|q race|q bins", **OUTBOUND_PAYMENT),
        ],
    ),
    "telephone": (
        [
            *make_rows_for_values("mcc", CARRIER_CODES),
            *build_whole_word_cases("ee|mobile|bt", **OUTBOUND_PAYMENT),
            *build_substring_cases(CARRIERS, **OUTBOUND_PAYMENT),
        ],
        [
            *make_rows_for_values("mcc", "4814|4816"),
            *texts("vodafone"),
            *texts("bt|q fee|q debt", **OUTBOUND_PAYMENT),
        ],
    ),
    "xero": (
        [
            *build_substring_cases("xero"),
            *build_substring_cases("xero", **OUTBOUND_PAYMENT),
        ],
        texts("zero"),
    ),
    "sage": (texts("q SAGE q"), texts("sage q|q sage|q message q")),
    "quickbooks": (build_substring_cases("quickbooks|intuit"), texts("quick books")),
    "freeagent": (build_substring_cases("freeagent"), texts("free agent")),
}


def test_every_flag_has_cases():
    assert {*CASES, "pos1", "pos2"} == {*flags.FLAG_CONDITIONS, *flags.DERIVED_FLAGS}


@pytest.mark.parametrize("name", CASES)
def test_flag(spark, name):
    cases = [
        (case, int(index == 0))
        for index, group in enumerate(CASES[name])
        for case in group
    ]
    schema = ", ".join(
        f"{column} {'int' if value == 0 else 'string'}"
        for column, value in RECEIPT.items()
    )
    actual_rows = with_flags(
        spark.createDataFrame([RECEIPT | case for case, _ in cases], schema), name
    ).collect()
    assert [
        case
        for (case, expected), row in zip(cases, actual_rows, strict=True)
        if row[name] != expected
    ] == []


def test_directions_and_contactless(spark):
    receipt_types = "ACQUIRER_SETTLEMENT DOMESTIC_TRANSFER CARD_TO_CARD_TRANSFER CROSSBORDER_TRANSFER CASH_DEPOSIT".split()
    cases = [
        (txn_type, indicator, direction)
        for txn_type in receipt_types
        for indicator, direction in (("CREDIT", "Inbound"), ("DEBIT", "Outbound"))
    ]
    cases += [
        ("INTERNAL_BOOK_TRANSFER", "CREDIT", "Inbound"),
        ("INTERNAL_BOOK_TRANSFER", "DEBIT", "Internal"),
        ("OWN_ACCOUNT_TRANSFER", "CREDIT", "Internal"),
        ("FX_TRANSFER", None, "Internal"),
        ("INTEREST", "CREDIT", "Outbound"),
        ("CASH_DEPOSIT", "credit", "Outbound"),
        (None, "CREDIT", "Outbound"),
    ]
    assert_expression_results(
        spark,
        kinds.direction(),
        "txn_type string, credit_debit_indicator string",
        cases,
    )
    cases = [
        ("CONTACTLESS", 1),
        ("CONTACTLESS_PIN", 1),
        ("contactless", 0),
        ("CHIP_CONTACTLESS", 0),
        (None, 0),
    ]
    assert_expression_results(
        spark, kinds.is_contactless(), "card_auth_type string", cases
    )


def test_transaction_categories(spark):
    cases = [
        ("CARD_TRANSACTION", "DEBIT", "PAYPOINT", None, "Card Purchase"),
        ("CARD_TRANSACTION", "CREDIT", None, None, "Other"),
        (
            "CARD_TO_CARD_TRANSFER",
            "DEBIT",
            "UK.OBIE.BACS",
            None,
            "Faster Payment (OUT)",
        ),
        ("DOMESTIC_TRANSFER", "CREDIT", "uk.obie.fps", None, "Faster Payment (IN)"),
        ("ACQUIRER_SETTLEMENT", "CREDIT", "UK.OBIE.BACS", None, "BACS (IN)"),
        ("DOMESTIC_TRANSFER", "CREDIT", "UK.OBIE.CHAPS", None, "CHAPS (IN)"),
        ("DOMESTIC_TRANSFER", "CREDIT", "uk.obie.bacs", None, "OTHER FasterPayment In"),
        ("DOMESTIC_TRANSFER", "CREDIT", None, None, "OTHER FasterPayment In"),
        ("DOMESTIC_TRANSFER", None, "UK.OBIE.FPS", None, "Other"),
        ("DIRECT_DEBIT", "DEBIT", None, None, "Direct Debit (OUT)"),
        ("CASH_WITHDRAWAL", "DEBIT", None, None, "Cash Withdrawal"),
        ("CASH_WITHDRAWAL", "CREDIT", None, None, "Other"),
        ("ADJUSTMENT", "CREDIT", "LEDGER", "CHIP", "LEDGER"),
        ("CASH_DEPOSIT", "CREDIT", "PAYPOINT", None, "PAYPOINT"),
        ("CASH_DEPOSIT", "CREDIT", "POSTOFFICE", None, "POSTOFFICE"),
        ("CASH_DEPOSIT", "CREDIT", "POST_OFFICE", "SWIPE", "POST_OFFICE"),
        ("CASH_DEPOSIT", "CREDIT", "POST_OFFICE", "CHIP", "Other Cash Top Up"),
        ("ADJUSTMENT", "CREDIT", None, None, "Other Cash Top Up"),
        (None, "DEBIT", None, None, "Other"),
    ]
    assert_expression_results(
        spark, kinds.transaction_category(), PAYMENT_SCHEMA, cases
    )


def test_revenue(spark):
    """Each case lists the payment fields, amount, recorded interchange, expected revenue and expected category."""
    cases = [
        (
            "CARD_TRANSACTION",
            "DEBIT",
            "PAYPOINT",
            None,
            "100",
            "0.42",
            "0.42",
            "CardInterchange",
        ),
        (
            "CARD_TRANSACTION",
            "DEBIT",
            None,
            None,
            "100",
            None,
            "1.58",
            "CardInterchange",
        ),
        ("CARD_TRANSACTION", "DEBIT", None, None, None, None, None, "CardInterchange"),
        ("CARD_TRANSACTION", "CREDIT", None, None, "100", "0.42", None, None),
        ("CASH_DEPOSIT", "CREDIT", "PAYPOINT", None, "-50", None, "1.5", "CashTopUp"),
        ("FEE", "DEBIT", "POSTOFFICE", "SWIPE", "50", None, "1", None),
        ("CASH_DEPOSIT", "CREDIT", "POST_OFFICE", None, "50", None, None, "CashTopUp"),
        (
            "CASH_DEPOSIT",
            "CREDIT",
            "POST_OFFICE",
            "CHIP",
            "500",
            None,
            "2.5",
            "CashTopUp",
        ),
        ("ADJUSTMENT", "CREDIT", None, None, "500.02", None, "2.5001", "CashTopUp"),
        ("ADJUSTMENT", "CREDIT", None, None, "-900", None, "2.5", "CashTopUp"),
        ("ADJUSTMENT", "CREDIT", None, None, None, None, None, "CashTopUp"),
        ("ADJUSTMENT", "CREDIT", "LEDGER", None, "900", None, None, "CashTopUp"),
        ("CASH_WITHDRAWAL", "CREDIT", None, None, "20", None, "1", "CashWithdrawal"),
        (
            "DOMESTIC_TRANSFER",
            "CREDIT",
            None,
            None,
            None,
            None,
            "0.2",
            "BankTransferFee",
        ),
        (
            "DIRECT_DEBIT_REFUND_REVERSAL",
            None,
            None,
            None,
            "9",
            None,
            "0.2",
            "BankTransferFee",
        ),
        ("CROSSBORDER_TRANSFER", "DEBIT", None, None, "9", None, None, None),
    ]
    revenue_cases = [
        (*case[:4], *(value and Decimal(value) for value in case[4:7]))
        for case in cases
    ]
    schema = f"{PAYMENT_SCHEMA}, amount_amount decimal(18,2), amt_interchange_val decimal(18,4)"
    assert_expression_results(spark, pricing.house_revenue(), schema, revenue_cases)
    assert_expression_results(
        spark,
        pricing.revenue_category(),
        PAYMENT_SCHEMA,
        [(*case[:4], case[7]) for case in cases],
    )
    assert_expression_results(
        spark,
        pricing.house_revenue(Tariff(transfer_fee=Decimal(3))),
        schema,
        [(*revenue_cases[-2][:-1], 3)],
    )
