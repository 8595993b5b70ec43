"""Ledger queries over a directory of source tables.

Narrow queries return one part of a model. They reuse the model's transformations and read only the
columns and lookups they need. "Cleared" means that a transaction's latest version is cleared and
issued by the bank. Queries that write tables use a new directory unless ``out`` is given.
"""

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import balances, kinds, pricing
from ledgerloom.functions.description import description
from ledgerloom.functions.pricing import Tariff
from ledgerloom.operators.rules import apply_rules, parse_rules
from ledgerloom.plans.ledger import lookups
from ledgerloom.plans.ledger.classify import (
    classify_ledger,
    publish,
    with_flags,
    with_turnover,
)
from ledgerloom.plans.ledger.columns import (
    MAIN_CLASSIFIED_COLUMNS,
    MAIN_ENRICHED_COLUMNS,
)
from ledgerloom.plans.ledger.current import (
    get_cleared_transactions,
    get_cleared_range_partitioned,
    latest,
    get_latest_for_reuse,
)
from ledgerloom.plans.ledger.enrich import enrich
from ledgerloom.plans.ledger.refresh import refresh, summarize_models
from ledgerloom.plans.ledger.warehouse import Warehouse
from ledgerloom.plans.run_times import INCREMENTAL_RUN_TIMES, REBUILD_TIME, RUN_TIME
from ledgerloom.sources.files import read_text
from ledgerloom.sources.stored import Layout, StoredTable
from ledgerloom.sources.tables import Environment, Sources
from ledgerloom.workspace import new_output_path

EXAMPLE_RULES = Path(__file__).with_name("example_rules.csv")

# The tariff in effect before an additional merchant category was excluded from cashback.
EARLIER_TARIFF = Tariff(payout_exclusions=())

_CARD_USAGE_COLUMNS = (
    "status",
    "issuer",
    "txn_type",
    "credit_debit_indicator",
    "booking_date_time",
    *lookups.CARD_KEY,
    "card_serial_no",
)


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir)["ledger_transactions"]


def _select_flags(rows: DataFrame, *names: str) -> DataFrame:
    return with_flags(rows, *names).select("ledger_id", *names)


def _create_warehouse(
    spark: SparkSession, data_dir: str, out: str | None, tariff: Tariff = Tariff()
) -> Warehouse:
    return Warehouse(
        Sources(spark, data_dir), out or new_output_path(spark, "warehouse"), tariff
    )


def _run_incremental_enrichment(
    warehouse: Warehouse, run_times: Sequence[datetime]
) -> Warehouse:
    for run_time in run_times:
        warehouse.as_of(run_time).update_enriched(run_time)
    return warehouse


def _run_incremental_classification(
    warehouse: Warehouse, run_times: Sequence[datetime]
) -> Warehouse:
    warehouse.sources.verify(lookups.SOURCE_TABLES)
    for run_time in run_times:
        _run_incremental_enrichment(warehouse, [run_time]).update_classified(run_time)
    return warehouse


def enrich_ledger_full(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the full enriched table: transactions with account numbers, statement description and balance."""
    sources = Sources(spark, data_dir)
    return enrich(sources["ledger_transactions"], sources, run_time)


def classify_cleared_full(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the full classified table: cleared transactions with lookups, flags, revenue and cashback."""
    return classify_ledger(Sources(spark, data_dir), run_time)


def publish_cleared_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the full published table: the classified columns intended for general use."""
    return publish(classify_cleared_full(spark, data_dir, run_time))


def transaction_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's human-readable statement description."""
    return latest(_read_ledger(spark, data_dir)).select(
        "ledger_id", description().alias("description")
    )


def cleared_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed cleared account balance for each transaction, or 0 if it cannot be parsed."""
    balance = balances.cleared_balance().alias("new_balance_amount")
    return latest(_read_ledger(spark, data_dir)).select("ledger_id", balance)


def balance_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each transaction's balances, both booked and cleared, into typed rows for auditing."""
    entries = F.posexplode(balances.balance_entries()).alias("index", "entry")
    return (
        latest(_read_ledger(spark, data_dir))
        .select("ledger_id", entries)
        .withColumn("signed_amount", balances.entry_amount("entry"))
        .selectExpr(
            "ledger_id",
            "index + 1 AS position",
            "entry.type AS balance_type",
            "entry.creditDebitIndicator AS indicator",
            "entry.amount.currency",
            "signed_amount",
        )
    )


def direction_and_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleared transaction's signed amount, direction and contactless flag."""
    return get_cleared_transactions(_read_ledger(spark, data_dir)).select(
        "ledger_id",
        kinds.signed_amount().cast("double").alias("amount"),
        kinds.direction().alias("direction"),
        kinds.is_contactless().alias("is_contactless"),
    )


def exchange_and_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each cleared transaction's foreign-currency amount and bookkeeping category."""
    sources = Sources(spark, data_dir)
    df = lookups.with_source_amount(
        get_cleared_transactions(sources["ledger_transactions"]),
        sources["exchange_rates"],
    )
    df = lookups.with_category(df, sources["transaction_categories"])
    return df.select("ledger_id", "src_amount", "src_amount_currency_code", "category")


def card_network_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the card network's merchant details, wallet and interchange fee for each cleared transaction."""
    return lookups.get_cleared_with_clearing(Sources(spark, data_dir)).select(
        "ledger_id",
        "merchant_country",
        "merchant_number",
        "merchant_post_code",
        "wallet_service_provider",
        "amt_interchange_val",
    )


def plan_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the company's active subscription plan at the time each transaction cleared."""
    sources = Sources(spark, data_dir)
    df = lookups.with_plan(
        get_cleared_transactions(sources["ledger_transactions"]),
        sources["company_plans"],
    )
    return df.select("ledger_id", "plan_id", "plan_name", "matching_plans")


def card_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card's first purchase time, recorded activation date and status for each cleared transaction."""
    sources = Sources(spark, data_dir)
    latest_df = get_latest_for_reuse(
        sources["ledger_transactions"], *_CARD_USAGE_COLUMNS
    )
    df = lookups.with_card_and_account(
        latest_df.filter(kinds.CLEARED), latest_df, sources["accounts"]
    )
    return df.select(
        "ledger_id",
        "card_activation_date",
        "actual_card_activation_date",
        "card_status",
    )


def transaction_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleared transaction's reporting category."""
    category = kinds.transaction_category().alias("transaction_category")
    return get_cleared_transactions(_read_ledger(spark, data_dir)).select(
        "ledger_id", category
    )


def transaction_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bank's revenue and revenue category for each cleared transaction."""
    return lookups.get_cleared_with_clearing(
        Sources(spark, data_dir), *pricing.CHANNEL_COLUMNS
    ).select(
        "ledger_id",
        pricing.house_revenue().cast("double").alias("house_revenue"),
        pricing.revenue_category().alias("revenue_category"),
    )


def cashback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleared transaction's actual cashback and its potential cashback on the cashback plan."""
    sources = Sources(spark, data_dir)
    return lookups.with_plan(
        get_cleared_transactions(sources["ledger_transactions"]),
        sources["company_plans"],
    ).select(
        "ledger_id",
        pricing.actual_cashback().cast("double").alias("actual_cashback"),
        pricing.potential_cashback().cast("double").alias("potential_cashback"),
    )


def tax_and_credit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cleared transactions that are tax payments or relate to loans and other credit."""
    sources = Sources(spark, data_dir)
    df = lookups.with_category(
        get_cleared_transactions(sources["ledger_transactions"]),
        sources["transaction_categories"],
    )
    return _select_flags(df, "tax", "credit")


def member_name_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cleared transactions that mention the company owner's last name, which suggests personal funds."""
    sources = Sources(spark, data_dir)
    df = lookups.with_owner(
        get_cleared_transactions(sources["ledger_transactions"]),
        sources["companies"],
        sources["members"],
    )
    flag_name = "is_description_include_last_name"
    return with_flags(df, flag_name).select("ledger_id", "member_id", flag_name)


def turnover_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cleared transactions as turnover, bounced payments, deposits or own-account transfers."""
    sources = Sources(spark, data_dir)
    df = with_turnover(
        get_cleared_transactions(sources["ledger_transactions"]), sources
    )
    return df.select("ledger_id", "bounced", "deposit", "fin_transfer", "is_turnover")


def card_takings_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payouts from card processors named anywhere in the description or as the payer."""
    return _select_flags(
        get_cleared_transactions(_read_ledger(spark, data_dir)),
        "is_pos",
        "mca",
        "pos",
        "pos1",
        "pos2",
    )


def invoice_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inbound cleared transactions that look like invoice payments."""
    sources = Sources(spark, data_dir)
    df = lookups.with_category(
        get_cleared_transactions(sources["ledger_transactions"]),
        sources["transaction_categories"],
    )
    return _select_flags(df, "invoice")


def online_revenue_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inbound cleared transactions from online payment providers and e-commerce platforms."""
    return _select_flags(
        get_cleared_transactions(_read_ledger(spark, data_dir)),
        "valid_psp_revenue_terms",
    )


def energy_and_software_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spending on energy, and cleared transactions that mention accounting software."""
    return _select_flags(
        get_cleared_transactions(_read_ledger(spark, data_dir)),
        "energy",
        "xero",
        "sage",
        "quickbooks",
        "freeagent",
    )


def insurance_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spending on insurance, by merchant category code or description."""
    return _select_flags(
        get_cleared_transactions(_read_ledger(spark, data_dir)), "insurance"
    )


def telephone_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spending on telephone and internet, by merchant category code or description."""
    return _select_flags(
        get_cleared_transactions(_read_ledger(spark, data_dir)), "telephone"
    )


def custom_rule_pack(
    spark: SparkSession, data_dir: str, rules_csv: str | Path = EXAMPLE_RULES
) -> DataFrame:
    """Classify cleared transactions using ordered rules from a CSV file, and report which rule matched."""
    df = get_cleared_transactions(_read_ledger(spark, data_dir)).withColumn(
        "description", description()
    )
    return apply_rules(df, "ledger_id", parse_rules(read_text(spark, rules_csv)))


def enrich_ledger_incremental(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = INCREMENTAL_RUN_TIMES,
    out: str | None = None,
) -> DataFrame:
    """Populate a new enriched table with one incremental load per run time, and return its main columns."""
    warehouse = _run_incremental_enrichment(
        _create_warehouse(spark, data_dir, out), run_times
    )
    return warehouse.enriched.read().select(*MAIN_ENRICHED_COLUMNS, "inserted_at")


def enrich_ledger_backfill(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = INCREMENTAL_RUN_TIMES,
    out: str | None = None,
) -> DataFrame:
    """Run the incremental loads, backfill late-arriving rows, and return the enriched table's main columns."""
    warehouse = _run_incremental_enrichment(
        _create_warehouse(spark, data_dir, out), run_times
    )
    warehouse.backfill_enriched(run_times[-1])
    return warehouse.enriched.read().select(*MAIN_ENRICHED_COLUMNS)


def classify_cleared_incremental(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = INCREMENTAL_RUN_TIMES,
    out: str | None = None,
) -> DataFrame:
    """Populate a new classified table incrementally after each enrichment run, and return its main columns."""
    return (
        _run_incremental_classification(
            _create_warehouse(spark, data_dir, out), run_times
        )
        .classified.read()
        .select(*MAIN_CLASSIFIED_COLUMNS)
    )


def ledger_full_rebuild(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = REBUILD_TIME,
    tariff: Tariff = Tariff(),
    out: str | None = None,
) -> DataFrame:
    """Rebuild a warehouse from the full history, and report which transactions were added, removed or repriced.

    If no warehouse exists at ``out``, one is first populated by incremental loads using the earlier tariff.
    """
    warehouse = _create_warehouse(spark, data_dir, out, tariff)
    if not warehouse.classified.exists():
        _run_incremental_classification(
            Warehouse(warehouse.sources, warehouse.root, EARLIER_TARIFF),
            INCREMENTAL_RUN_TIMES,
        )
    join_key, *output_columns = MAIN_CLASSIFIED_COLUMNS
    previous_df = warehouse.classified.read().selectExpr(
        join_key, "actual_cashback AS previous_actual_cashback", "true AS was"
    )
    warehouse.rebuild(run_time)
    change_type_expr = "CASE WHEN was IS NULL THEN 'added' WHEN inserted_at IS NULL THEN 'removed' ELSE 'rebuilt' END AS change"
    return previous_df.join(warehouse.classified.read(), join_key, "full").selectExpr(
        join_key, change_type_expr, "previous_actual_cashback", *output_columns
    )


def ledger_refresh_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    out: str | None = None,
) -> DataFrame:
    """Refresh a new warehouse and summarize its tables. The environment is named after the data directory.

    The refresh is stopped after the first table and restarted, which must not change the result.
    """
    parent_dir, separator, env_name = str(data_dir).rstrip("/").rpartition("/")
    environment = Environment(
        env_name,
        parent_dir + separator + "{env}",
        (out or new_output_path(spark, "warehouse")) + "/{env}",
    )
    refresh(spark, environment, run_time, stop_after="enriched")
    return summarize_models(refresh(spark, environment, run_time))


def partitioned_clustered_write(
    spark: SparkSession,
    data_dir: str,
    partition_by: str = "booking_date_time",
    cluster_by: Sequence[str] = (
        "booking_date_time",
        "local_instrument",
        "txn_type",
        "account_id",
    ),
    grain: str = "month",
    out: str | None = None,
) -> DataFrame:
    """Write cleared transactions to a partitioned, clustered table, then read it back for per-partition statistics.

    The output includes the min and max of ``partition_by``, under column names that assume its default value.
    """
    layout = Layout(cluster_by, partition_by, grain, partition_name=f"booking_{grain}")
    table = StoredTable(spark, out or new_output_path(spark, "cleared"), layout)
    table.replace(
        get_cleared_range_partitioned(_read_ledger(spark, data_dir), layout.order),
        in_ranges=True,
    )
    return (
        table.read()
        .select(
            layout.partition_name, partition_by, "account_id", "_metadata.file_name"
        )
        .groupBy(layout.partition_name)
        .agg(
            F.count("*").alias("row_count"),
            F.min(partition_by).alias("first_booked_at"),
            F.max(partition_by).alias("last_booked_at"),
            F.count_distinct("account_id").alias("account_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )
