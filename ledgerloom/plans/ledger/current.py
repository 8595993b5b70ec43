"""Derive the current state of the ledger from its version history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.kinds import CLEARED
from ledgerloom.operators.packed import apply_with_packed_strings
from ledgerloom.operators.ranges import RANGE_COLUMN, RangePartitioner
from ledgerloom.operators.versions import first_per_key
from ledgerloom.plans.ledger.columns import CODE_COLUMNS

_VERSION_COLUMNS = ("transaction_loaded_at", "ledger_id")


def latest(ledger: DataFrame) -> DataFrame:
    """Return the latest version of each transaction by load time. Versions with the same load time are duplicates."""
    return first_per_key(ledger, ["ledger_id"], [F.desc("transaction_loaded_at")])


def get_latest_for_reuse(ledger: DataFrame, *columns: str) -> DataFrame:
    """Like ``latest``, but select only the ID, load time and ``columns``, for reuse across query plan branches.

    Ordering by every column stops Spark from pruning each branch differently, so they share one scan and shuffle.
    """
    narrow_df = ledger.select("ledger_id", "transaction_loaded_at", *columns)
    return first_per_key(
        narrow_df, ["ledger_id"], [F.desc("transaction_loaded_at"), *columns]
    )


def get_cleared_transactions(ledger: DataFrame) -> DataFrame:
    """Return the transactions whose latest version is cleared and issued by the bank itself."""
    return latest(ledger).filter(CLEARED)


def join_full_versions(
    ledger: DataFrame, selected_versions: DataFrame, partitioner: RangePartitioner
) -> DataFrame:
    """Join each row of ``selected_versions`` to one full ledger row, with one partition per range.

    Both DataFrames must already have range IDs assigned by ``partitioner``.
    """

    def join_and_deduplicate(versions: DataFrame) -> DataFrame:
        return first_per_key(
            partitioner.join(versions, selected_versions, _VERSION_COLUMNS),
            [*_VERSION_COLUMNS, RANGE_COLUMN],
            ["ledger_id"],
        ).drop(RANGE_COLUMN)

    return apply_with_packed_strings(ledger, join_and_deduplicate, first=CODE_COLUMNS)


def get_cleared_range_partitioned(
    ledger: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Like ``get_cleared_transactions``, but range-partition by ``order_by`` in a single shuffle of the wide rows."""
    partitioner = RangePartitioner(
        ledger.filter(CLEARED), [*order_by, F.col("ledger_id")]
    )
    versions = partitioner.numbered(ledger)
    return join_full_versions(
        versions.filter(CLEARED),
        get_cleared_transactions(versions).select(*_VERSION_COLUMNS, RANGE_COLUMN),
        partitioner,
    )
