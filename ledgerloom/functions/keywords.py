"""Keyword lists and merchant category codes used by the classification flags.

Reported figures depend on these exact spellings, including the apparent typos.
"""

from ledgerloom.functions.kinds import BANK_NAME
from ledgerloom.functions.matching import Keywords

# Tax payments. The abbreviations match only when surrounded by spaces.
TAX = Keywords(anywhere=(" HMRC ", " VAT ", " TAX ", "Revenue and Customs"))

# Borrowing terms and business lenders.
CREDIT = Keywords(
    anywhere=("Capital on tap",),
    words=(
        "interest",
        "repayment",
        "installment",
        "Funding Circle",
        "FC",
        "Iwoca",
        "Thincats",
        "Ratesetter",
        "Rate setter",
        "Kabbage",
        "Lending",
        "Loan",
        "MarketInvoice",
        "MI",
        "Shawbrook",
        "Aldermore",
        "Bibby",
        "Close Brothers",
        "Factoring",
        "Leasing",
    ),
)

# Deposits and premises.
DEPOSIT = Keywords(anywhere=("deposit", "office"))

# Transfers between a customer's own accounts or within the bank.
OWN_TRANSFER = Keywords(anywhere=("internal transfer",), words=(BANK_NAME,))

# Card-terminal processors, matched anywhere in the description.
CARD_PROCESSORS = Keywords(
    anywhere=(
        "worldpay",
        "paymentsense",
        "izettle",
        "cardnet",
        "bcard",
        "mv",
        "fdms",
        "elavon",
        "sumup",
        "stripe",
        "square",
    ),
    patterns=("%first%data%",),
)

# Processors whose settlements can back a merchant cash advance.
CASH_ADVANCE_PROCESSORS = Keywords(
    anywhere=("elavon", "worldpay", " fdms "), prefixes=("fdms ",)
)

# Online and card-terminal processors, matched against the payer.
ONLINE_PAYER = Keywords(anywhere=("stripe",))
TERMINAL_PAYERS = Keywords(
    anywhere=(
        "worldpay",
        "firstdata",
        "first data",
        "paymentsense",
        "izettle",
        "cardnet",
        "bcard",
        "fdms",
        "elavon",
        "sumup",
        "square",
    ),
    words=("mv",),
)

# Invoice references and the legal entity suffixes of paying companies.
INVOICE = Keywords(
    anywhere=(" INV-", " Limit", "remitance", "remittance"),
    words=("INV", "INVOICE", "LIM", "LTD", "LLP", "Limited"),
    prefixes=("INV- ",),
)

# Online payment providers and e-commerce platforms, and the marketplaces that are always excluded.
ONLINE_PROVIDERS = Keywords(
    anywhere=(
        "Stripe",
        "Shopify",
        "Checkout.com",
        "PayPal",
        "Amazon",
        "Amzn",
        "Klarna",
        "Braintree",
        "BogCommerce",
        "Square",
        "Auth.net",
        "WooCommerce",
        "Cratejoy",
        "Authorize.Net",
        "Chargify",
        "Chargebee",
        "Recurly",
        "Profitwell",
        "ChartMogul",
        "xZuora",
        "Fusebill",
        "Aria",
        "Magento",
        "PrestaShop",
    )
)
MARKETPLACES = Keywords(anywhere=("eBay", "Airbnb"))

# Accounting software, keyed by flag name.
SOFTWARE = {
    "xero": Keywords(anywhere=("xero",)),
    "sage": Keywords(anywhere=(" sage ",)),
    "quickbooks": Keywords(anywhere=("quickbooks", "intuit")),
    "freeagent": Keywords(anywhere=("freeagent",)),
}

# Energy suppliers.
ENERGY_CODES = ("4900",)
ENERGY = Keywords(
    anywhere=("ECOTRICITY", "ELECTRIC", "FIRST UTILITY", "ENERGIA"),
    words=("GAS", "ENERGY", "POWER", "E.ORG"),
)

# Insurers and insurance terms.
INSURANCE_CODES = ("2310", "5960", "6300", "6310")
INSURANCE = Keywords(
    anywhere=(
        "INSURAN",
        "INSURE",
        "PREMIUM",
        "SIMPLY BUSINESS",
        "SIMPLYBUSINESS",
        "COVER",
        "HASTINGS DIRECT",
        "DIRECT LINE",
        "PROTECT",
        "AVIVA",
        "RCIB",
        "ESURE",
        "DL FOR BUSINESS",
        "SWINTON",
        "AGEAS",
        "UNDERW",
        "ASSURED",
        "HISCOX",
        "AXA",
        "LEGAL & GEN",
        "VITALITY",
    ),
    words=("RAC", "INS"),
)

# Telephone and internet providers.
TELEPHONE_CODES = (
    "4811",
    "4812",
    "4813",
    "4815",
    "4817",
    "4818",
    "4819",
    "4821",
    "1502",
    "1503",
    "1504",
    "2385",
    "2386",
    "2387",
    "2388",
    "2481",
    "2501",
    "2502",
    "2503",
)
TELEPHONE = Keywords(
    anywhere=(
        "INTERNET",
        "O2",
        "GIFFGAFF",
        "VODAFONE",
        "VOXI",
        "VIRGIN MOBILE",
        "VOIPFONE",
        "VIRGIN MEDIA",
        "BUZZ CONNECT",
        "VONAGE",
        "PLUSNET",
        "XLN",
        "TALKTALK",
        "EPHONICA",
        "REBTEL",
        "ORANGE",
        "H3G",
    ),
    words=("EE", "MOBILE", "BT"),
)
