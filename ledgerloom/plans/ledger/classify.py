"""The classified model: cleared transactions with their lookups, flags, revenue and cashback."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import flags, kinds, pricing
from ledgerloom.functions.balances import cleared_balance
from ledgerloom.functions.description import description
from ledgerloom.functions.expressions import sql_timestamp
from ledgerloom.functions.pricing import Tariff
from ledgerloom.operators.packed import apply_with_packed_strings
from ledgerloom.operators.ranges import RANGE_COLUMN, RangePartitioner
from ledgerloom.plans.ledger import lookups
from ledgerloom.plans.ledger.columns import (
    CLASSIFIED_EXPRS,
    CODE_COLUMNS,
    UNPUBLISHED_COLUMNS,
)
from ledgerloom.plans.ledger.current import latest
from ledgerloom.plans.ledger.enrich import with_statement_columns
from ledgerloom.sources.tables import Sources
from ledgerloom.workspace import materialize

_LOOKUP_KEYS = (
    "ledger_id",
    "exchange_id",
    "transaction_id",
    "transaction_reference",
    "company_id",
    "value_date_time",
    "account_id",
    "card_identification",
    "card_serial_no",
)
_TYPE_AND_TIME_COLUMNS = (
    "status",
    "issuer",
    "txn_type",
    "credit_debit_indicator",
    "amount_amount",
    "booking_date_time",
)
_NARROW_COLUMNS = (*_LOOKUP_KEYS, *_TYPE_AND_TIME_COLUMNS, "transaction_loaded_at")
_PAYMENT_KEY = ("transaction_id",)
_CARD_KEY = (*lookups.CARD_KEY, "card_serial_no")

# Lookup transformations, keyed by their input columns.
_Lookups = dict[tuple[str, ...], Callable[[DataFrame], DataFrame]]


def with_flags(df: DataFrame, *flag_names: str) -> DataFrame:
    """Add the given flags and their dependencies, plus ``description`` and ``direction`` if missing.

    Each layer is a separate projection, so search text is built and lowercased once for all conditions.
    """
    column_builders = {"description": description, "direction": kinds.direction}
    missing_columns = [
        build().alias(name)
        for name, build in column_builders.items()
        if name not in df.columns
    ]
    derived_flags = [name for name in flag_names if name in flags.DERIVED_FLAGS]
    dependencies = [
        dependency
        for name in derived_flags
        for dependency in flags.DERIVED_FLAGS[name][0]
    ]
    base_flags = dict.fromkeys(
        name for name in (*flag_names, *dependencies) if name not in derived_flags
    )
    return (
        df.select("*", *missing_columns)
        .withColumns(flags.search_texts())
        .select("*", *map(flags.flag, base_flags))
        .select("*", *map(flags.flag, derived_flags))
        .drop(flags.TEXT, flags.PAYER)
    )


def with_turnover(df: DataFrame, sources: Sources, *extra_flags: str) -> DataFrame:
    """Add ``is_turnover`` and the columns it depends on to raw ledger rows."""
    df = lookups.with_category(df, sources["transaction_categories"])
    df = lookups.with_owner(df, sources["companies"], sources["members"])
    return with_flags(
        df.withColumn("new_balance_amount", cleared_balance()),
        "is_turnover",
        *extra_flags,
    )


def classify_ledger(
    sources: Sources, run_time: datetime, tariff: Tariff = Tariff()
) -> DataFrame:
    """Build the classified table directly from the ledger history, without persisting the enriched table.

    The narrow projection used for lookups is deduplicated once and materialized; the wide rows are scanned again.
    Statement columns are derived before the shuffle, so narrow queries do not shuffle their source text columns.
    """
    sources.verify(lookups.SOURCE_TABLES)
    ledger = sources["ledger_transactions"]
    narrow_df = materialize(
        apply_with_packed_strings(
            ledger.select(*_NARROW_COLUMNS), latest, first=CODE_COLUMNS
        ).drop("transaction_loaded_at")
    )
    services = sources["service_transactions"]
    categories = sources["transaction_categories"]
    steps = _build_lookups(sources, card_uses=narrow_df, debits=narrow_df)
    steps[_PAYMENT_KEY] = lambda keys_df: lookups.with_payment_details(
        keys_df, services, categories
    )
    lookup_df = _compute_lookup_columns(
        narrow_df.filter(kinds.CLEARED),
        ["ledger_id"],
        steps,
        lambda df: df.repartition("ledger_id"),
    )
    cleared_df = (
        latest(with_statement_columns(ledger))
        .filter(kinds.CLEARED)
        .dropna(subset="ledger_id")
    )
    return _apply_classification_rules(
        cleared_df.join(lookup_df, "ledger_id", "left"), run_time, tariff
    )


def classify(
    enriched_df: DataFrame,
    sources: Sources,
    run_time: datetime,
    tariff: Tariff = Tariff(),
    *,
    purchases: DataFrame | None = None,
    debits: DataFrame | None = None,
) -> DataFrame:
    """Return one classified row per cleared transaction in ``enriched_df``.

    For an incremental batch, ``purchases`` must contain all purchases made with the batch's cards, and
    ``debits`` the card debits whose references determine which card clearing records can be joined.
    """
    cleared_df = enriched_df.filter(kinds.CLEARED)
    card_uses = enriched_df if purchases is None else cleared_df.unionByName(purchases)
    lookup_df = cleared_df.select(*_LOOKUP_KEYS)
    for step in _build_lookups(
        sources, card_uses, enriched_df if debits is None else debits
    ).values():
        lookup_df = step(lookup_df)
    return _apply_classification_rules(
        cleared_df.join(
            lookup_df.drop(*set(cleared_df.columns) - {"ledger_id"}), "ledger_id"
        ),
        run_time,
        tariff,
    )


def classify_range_partitioned(
    enriched_df: DataFrame,
    sources: Sources,
    run_time: datetime,
    tariff: Tariff,
    order_by: Sequence[Column],
) -> DataFrame:
    """Classify the full enriched table, range-partitioning by ``order_by`` in a single shuffle of the wide rows."""
    cleared_df = enriched_df.filter(kinds.CLEARED).dropna(subset="ledger_id")
    partitioner = RangePartitioner(cleared_df, [*order_by, F.col("ledger_id")])
    with_range_id_df = partitioner.numbered(cleared_df)
    steps = _build_lookups(sources, card_uses=enriched_df, debits=enriched_df)
    key_columns = ["ledger_id", RANGE_COLUMN]
    lookup_df = _compute_lookup_columns(
        with_range_id_df,
        key_columns,
        steps,
        lambda df: partitioner.spread(df.dropna(thresh=len(key_columns) + 1)),
    )
    joined_df = apply_with_packed_strings(
        with_range_id_df,
        lambda df: partitioner.join_spread(df, lookup_df, ["ledger_id"], "left"),
        first=CODE_COLUMNS,
    )
    return _apply_classification_rules(joined_df, run_time, tariff)


def _build_lookups(
    sources: Sources, card_uses: DataFrame, debits: DataFrame
) -> _Lookups:
    """Build the lookup steps, smallest output first, since chained steps shuffle the columns added before them."""
    owners = lookups.get_company_owners(sources["companies"], sources["members"])
    return {
        _PAYMENT_KEY: lambda keys_df: lookups.with_category(
            keys_df, sources["transaction_categories"]
        ),
        ("exchange_id",): lambda keys_df: lookups.with_source_amount(
            keys_df, sources["exchange_rates"]
        ),
        ("company_id", "value_date_time"): lambda keys_df: lookups.with_plan(
            keys_df, sources["company_plans"], owners
        ),
        _CARD_KEY: lambda keys_df: lookups.with_card_and_account(
            keys_df, card_uses, sources["accounts"]
        ),
        ("transaction_reference",): lambda keys_df: lookups.with_clearing(
            keys_df, debits, sources["card_clearings"]
        ),
    }


def _compute_lookup_columns(
    df: DataFrame,
    key_columns: Sequence[str],
    steps: _Lookups,
    repartition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the lookup columns for ``df``, one row per key. Keys with no matches may be omitted.

    The lookups run independently rather than chained, so each shuffles only its input columns and
    outputs only the key and its results. ``repartition`` co-locates the results for each key.
    """
    non_key_columns = set(df.columns) - set(key_columns)
    lookup_results = (
        step(
            df.select(*key_columns, *input_columns).dropna("all", subset=input_columns)
        ).drop(*non_key_columns)
        for input_columns, step in steps.items()
    )
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        lookup_results,
    )
    return (
        repartition(unioned_df)
        .groupBy(*key_columns)
        .agg(
            *(
                F.max(name).alias(name)
                for name in unioned_df.columns
                if name not in key_columns
            )
        )
    )


def _apply_classification_rules(
    df: DataFrame, run_time: datetime, tariff: Tariff
) -> DataFrame:
    flagged_df = with_flags(df, *flags.FLAG_CONDITIONS, *flags.DERIVED_FLAGS)
    priced_df = flagged_df.withColumns(
        {
            "amount": kinds.signed_amount(),
            "is_contactless": kinds.is_contactless(),
            "transaction_category": kinds.transaction_category(),
            "house_revenue": pricing.house_revenue(tariff),
            "revenue_category": pricing.revenue_category(),
            "actual_cashback": pricing.actual_cashback(tariff),
            "potential_cashback": pricing.potential_cashback(tariff),
            "inserted_at": F.expr(sql_timestamp(run_time)),
        }
    )
    return priced_df.selectExpr(*CLASSIFIED_EXPRS)


def publish(classified_df: DataFrame) -> DataFrame:
    """Build the published model by dropping account numbers and specialized flags from the classified table."""
    return classified_df.drop(*UNPUBLISHED_COLUMNS)
