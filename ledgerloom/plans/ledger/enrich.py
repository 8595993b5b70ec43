"""The enriched model: every transaction with its account numbers, statement description and balance."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.balances import cleared_balance
from ledgerloom.functions.description import description
from ledgerloom.functions.expressions import sql_timestamp
from ledgerloom.operators.lookup import enrich_with_lookups
from ledgerloom.operators.ranges import RANGE_COLUMN, RangePartitioner
from ledgerloom.plans.ledger.current import latest, join_full_versions
from ledgerloom.plans.ledger.lookups import (
    prefilter_sources,
    with_account_numbers,
    with_service_type,
)
from ledgerloom.sources.tables import Sources

_LOOKUP_KEYS = ("transaction_id", "account_id")


def enrich(ledger: DataFrame, sources: Sources, run_time: datetime) -> DataFrame:
    """Enrich the latest version of each transaction in ``ledger`` and set ``inserted_at`` to ``run_time``.

    All ledger columns are kept except ``synced_at``, which is ingestion metadata rather than payment data.
    """
    enriched_df = enrich_with_lookups(
        latest(ledger.drop("synced_at")),
        "ledger_id",
        _LOOKUP_KEYS,
        lambda keys_df: _with_account_details(keys_df, sources),
    )
    return with_statement_columns(enriched_df).withColumn(
        "inserted_at", F.expr(sql_timestamp(run_time))
    )


def enrich_range_partitioned(
    ledger: DataFrame, sources: Sources, run_time: datetime, order_by: Sequence[Column]
) -> DataFrame:
    """Like ``enrich``, but range-partition by ``order_by`` in a single shuffle of the wide rows."""
    ledger = ledger.drop("synced_at").dropna(subset="ledger_id")
    partitioner = RangePartitioner(ledger, [*order_by, F.col("ledger_id")])
    versions = partitioner.numbered(ledger)
    keys_df = latest(
        versions.select(
            "ledger_id", "transaction_loaded_at", RANGE_COLUMN, *_LOOKUP_KEYS
        )
    )
    enriched_df = join_full_versions(
        versions,
        _with_account_details(keys_df, sources).drop(*_LOOKUP_KEYS),
        partitioner,
    )
    return with_statement_columns(enriched_df).withColumn(
        "inserted_at", F.expr(sql_timestamp(run_time))
    )


def enrich_batch(
    batch_df: DataFrame, sources: Sources, run_time: datetime
) -> DataFrame:
    """Like ``enrich``, but prefilter the lookup tables before the shuffle. Intended for small batches."""
    return enrich(
        batch_df,
        prefilter_sources(sources, batch_df, "service_transactions", "accounts"),
        run_time,
    )


def _with_account_details(df: DataFrame, sources: Sources) -> DataFrame:
    """Add the columns that require lookups: the service transaction type and account numbers."""
    return with_account_numbers(
        with_service_type(df, sources["service_transactions"]), sources["accounts"]
    )


def with_statement_columns(df: DataFrame) -> DataFrame:
    """Add the columns derived from the row itself: the statement description and cleared balance."""
    return df.withColumns(
        {"description": description(), "new_balance_amount": cleared_balance()}
    )
