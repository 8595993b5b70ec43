"""Lookup joins that add columns to transactions.

Each lookup table is first reduced to one row per join key, so no join drops or duplicates transactions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.kinds import CARD_DEBIT, CLEARED, PURCHASE
from ledgerloom.functions.times import epoch_micros
from ledgerloom.operators.lookup import build_bloom_filter, lookup
from ledgerloom.operators.periods import point_in_time_join
from ledgerloom.operators.versions import first_per_key
from ledgerloom.plans.ledger.current import get_latest_for_reuse
from ledgerloom.sources.tables import Sources

# Join keys for the lookup tables that transactions reference directly: (ledger column, lookup column).
_JOIN_KEYS = {
    "service_transactions": ("transaction_id", "transaction_id"),
    "transaction_categories": ("transaction_id", "transaction_id"),
    "exchange_rates": ("exchange_id", "exchange_id"),
    "card_clearings": ("transaction_reference", "txn_id"),
    "accounts": ("account_id", "account_id"),
    "company_plans": ("company_id", "company_id"),
    "companies": ("company_id", "company_id"),
}
SOURCE_TABLES = ("ledger_transactions", *_JOIN_KEYS, "members")

CARD_KEY = ("account_id", "card_identification")
ACCOUNT_NUMBER_COLUMNS = ("account_number", "sort_code", "external_account_number")


def prefilter_sources(sources: Sources, batch_df: DataFrame, *tables: str) -> Sources:
    """Prefilter the given lookup tables (all by default) with a Bloom filter on the batch's join keys."""
    join_keys = {table: _JOIN_KEYS[table] for table in tables or _JOIN_KEYS}
    apply_bloom_filter = build_bloom_filter(
        batch_df, sorted({ledger_key for ledger_key, _ in join_keys.values()})
    )
    return sources.with_tables(
        {
            table: apply_bloom_filter(sources[table], lookup_key)
            for table, (_, lookup_key) in join_keys.items()
        }
    )


def with_service_type(df: DataFrame, service_transactions: DataFrame) -> DataFrame:
    """Add the most recently loaded service transaction type, breaking ties by the smallest non-null value."""
    order_by = [
        F.desc("transaction_loaded_at"),
        F.asc_nulls_last("service_transaction_type"),
    ]
    service_types = first_per_key(service_transactions, ["transaction_id"], order_by)
    return lookup(
        df,
        service_types.select("transaction_id", "service_transaction_type"),
        ["transaction_id"],
    )


def with_account_numbers(df: DataFrame, accounts: DataFrame) -> DataFrame:
    return lookup(
        df, accounts.select("account_id", *ACCOUNT_NUMBER_COLUMNS), ["account_id"]
    )


def with_source_amount(df: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Add the instructed foreign-currency amount and its currency code."""
    amounts = exchange_rates.selectExpr(
        "exchange_id",
        "double(instructed_amount_amount) AS src_amount",
        "instructed_amount_currency AS src_amount_currency_code",
    )
    return lookup(df, amounts, ["exchange_id"])


def with_category(df: DataFrame, transaction_categories: DataFrame) -> DataFrame:
    """Add the customer-selected bookkeeping ``category``, using the minimum value if there are several."""
    categories = transaction_categories.groupBy("transaction_id").agg(
        F.min("category_name").alias("category")
    )
    return lookup(df, categories, ["transaction_id"])


def with_payment_details(
    df: DataFrame, service_transactions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add the same columns as ``with_service_type`` and ``with_category`` using one aggregation and one join."""
    services = service_transactions.select(
        "transaction_id",
        F.struct(
            (-epoch_micros("transaction_loaded_at")).alias("age"),
            F.isnull("service_transaction_type").alias("is_unknown"),
            "service_transaction_type",
        ).alias("service"),
    )
    unioned_df = services.unionByName(categories, allowMissingColumns=True)
    details = unioned_df.groupBy("transaction_id").agg(
        F.expr("min(service).service_transaction_type AS service_transaction_type"),
        F.min("category_name").alias("category"),
    )
    return lookup(df, details, ["transaction_id"])


def with_owner(df: DataFrame, companies: DataFrame, members: DataFrame) -> DataFrame:
    """Add the company owner's ``member_id`` and ``last_name``.

    The two small tables are joined first, so the transactions go through one join instead of two.
    """
    return lookup(df, get_company_owners(companies, members), ["company_id"])


def get_company_owners(companies: DataFrame, members: DataFrame) -> DataFrame:
    return lookup(
        companies.select("company_id", "member_id"),
        members.select("member_id", "last_name"),
        ["member_id"],
    )


def with_plan(
    df: DataFrame, company_plans: DataFrame, company_attributes: DataFrame | None = None
) -> DataFrame:
    """Add the company's active plan at clearing time and the number of matching plan periods.

    ``company_attributes`` must have one row per company. Its columns are added in the same join.
    """
    joined_df = point_in_time_join(
        df,
        company_plans,
        key="company_id",
        at="value_date_time",
        start="plan_start_at",
        end="plan_end_at",
        tie_break="subscription_id",
        beside=company_attributes,
    )
    flattened_df = joined_df.selectExpr(
        "*", "period.plan_id", "period.plan_name", "period_count AS matching_plans"
    )
    return flattened_df.drop("period", "period_count")


def with_clearing(
    df: DataFrame, transactions: DataFrame, card_clearings: DataFrame
) -> DataFrame:
    """Add the latest card clearing record for each row's reference, if a card debit has that reference.

    Card debits are read from ``transactions``. A refund that reuses the original purchase's reference
    therefore gets that purchase's merchant details.
    """
    debit_references = (
        transactions.filter(CARD_DEBIT)
        .selectExpr("transaction_reference AS txn_id")
        .distinct()
    )
    latest_clearings = (
        first_per_key(card_clearings, ["txn_id"], [F.desc("clearing_id")])
        .join(debit_references, "txn_id", "left_semi")
        .selectExpr(
            "txn_id AS transaction_reference",
            "mer_cntry AS merchant_country",
            "mer_num AS merchant_number",
            "mer_post_code AS merchant_post_code",
            "wallet_service_provider",
            "amt_interchange_val",
        )
    )
    return lookup(df, latest_clearings, ["transaction_reference"])


def get_cleared_with_clearing(sources: Sources, *columns: str) -> DataFrame:
    """Return each cleared transaction's type, amount, ``columns`` and clearing record, using one ledger scan."""
    required_columns = (
        "status",
        "issuer",
        "txn_type",
        "credit_debit_indicator",
        "amount_amount",
        "transaction_reference",
    )
    latest_df = get_latest_for_reuse(
        sources["ledger_transactions"], *required_columns, *columns
    )
    return with_clearing(
        latest_df.filter(CLEARED), latest_df, sources["card_clearings"]
    )


def get_first_purchases(
    transactions: DataFrame, card_column: str, output_column: str
) -> DataFrame:
    """Return the first purchase time per account and card as ``output_column``."""
    purchases_by_card = transactions.filter(PURCHASE).groupBy("account_id", card_column)
    return purchases_by_card.agg(F.min("booking_date_time").alias(output_column))


def get_latest_card_records(accounts: DataFrame) -> DataFrame:
    """Deduplicate cards by account and serial number, keeping the last entry. Reissued cards have several entries."""
    entries = accounts.selectExpr(
        "account_id", "posexplode(cards) AS (place, card)"
    ).selectExpr(
        "account_id",
        "place",
        "card.serial_number AS card_serial_no",
        "card.card_activation_date AS actual_card_activation_date",
        "card.card_status",
    )
    entries_with_serial = entries.filter("card_serial_no IS NOT NULL")
    return first_per_key(
        entries_with_serial, ["account_id", "card_serial_no"], [F.desc("place")]
    ).drop("place")


def with_card_and_account(
    df: DataFrame, transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add the account numbers, card record and the card's first purchase time in ``transactions``.

    All three are computed once per card, so ``df`` needs only one join. ``transactions`` must
    include every row of ``df``.
    """
    card_columns = [*CARD_KEY, "card_serial_no"]
    is_card_purchase = F.expr(
        f"{PURCHASE} AND account_id IS NOT NULL AND card_identification IS NOT NULL"
    )
    purchased_at = F.when(is_card_purchase, F.col("booking_date_time"))
    first_purchase = F.min(F.min(purchased_at)).over(Window.partitionBy(*CARD_KEY))
    cards = transactions.groupBy(card_columns).agg(
        first_purchase.alias("card_activation_date")
    )
    # Struct equality is null-safe for its fields, so a row without a card still matches its account.
    join_key = F.struct(*card_columns).alias("_card")
    last_entry = F.expr(
        "try_element_at(filter(cards, entry -> entry.serial_number = card_serial_no), -1)"
    )
    details = lookup(cards, accounts, ["account_id"]).select(
        join_key,
        "card_activation_date",
        last_entry.card_activation_date.alias("actual_card_activation_date"),
        last_entry.card_status.alias("card_status"),
        *ACCOUNT_NUMBER_COLUMNS,
    )
    return lookup(df.select("*", join_key), details, ["_card"]).drop("_card")
