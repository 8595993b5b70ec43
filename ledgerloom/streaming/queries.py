"""Queries that replay a folder of source tables through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.ledger.columns import MAIN_ENRICHED_COLUMNS
from ledgerloom.sources.tables import Sources
from ledgerloom.streaming import jobs
from ledgerloom.streaming.replay import StreamReplay


def stream_enrich_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and upsert incoming ledger rows, including late ones, and return the table's main columns."""
    replay = StreamReplay(Sources(spark, data_dir))
    ledger = replay.feed("ledger_transactions", "synced_at")
    return replay.run(
        jobs.enrich_arrivals(ledger, replay.sources, replay.job_folder)
    ).select(*MAIN_ENRICHED_COLUMNS)


def stream_classify_cleared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify transactions as they clear: direction, plan, category, turnover flag and cashback."""
    replay = StreamReplay(Sources(spark, data_dir))
    ledger = replay.feed("ledger_transactions", "synced_at", jobs.CLASSIFY_COLUMNS)
    return replay.run(jobs.classify_arrivals(ledger, replay.sources, replay.job_folder))


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest reported cleared balance and whether it is overdrawn."""
    replay = StreamReplay(Sources(spark, data_dir))
    ledger = replay.feed("ledger_transactions", "synced_at", jobs.BALANCE_COLUMNS)
    balances_df = replay.run(jobs.track_balances(ledger, replay.job_folder))
    return balances_df.select(
        "account_id",
        "ledger_id",
        "value_date_time",
        "new_balance_amount",
        "is_overdrawn",
    )


def stream_hourly_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, duplicate, null-reference and late ledger rows per hour of load time."""
    replay = StreamReplay(Sources(spark, data_dir))
    ledger = replay.feed("ledger_transactions", "synced_at", jobs.LOAD_COLUMNS)
    return replay.run(jobs.watch_loads(ledger, replay.job_folder))


def stream_daily_net_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cleared totals by currency and direction, net of later amendments and reversals."""
    replay = StreamReplay(Sources(spark, data_dir))
    ledger = replay.feed("ledger_transactions", "synced_at", jobs.NET_AMOUNT_COLUMNS)
    return replay.run(jobs.net_daily_amounts(ledger, replay.job_folder))


def stream_clearing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match card debits to the card network's clearing records loaded within seven days of them."""
    replay = StreamReplay(Sources(spark, data_dir))
    ledger = replay.feed(
        "ledger_transactions", "transaction_loaded_at", jobs.DEBIT_COLUMNS
    )
    clearings = replay.feed("card_clearings", "loaded_at")
    return replay.run(jobs.match_clearings(ledger, clearings, replay.job_folder))
