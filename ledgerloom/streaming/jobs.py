"""Streaming jobs. Each takes streaming source DataFrames and a folder for its output table and checkpoint.

No job uses a watermark, so late data is never dropped. Writes are idempotent, so a micro-batch can
safely be replayed after a failure.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import kinds, pricing
from ledgerloom.functions.balances import cleared_balance
from ledgerloom.functions.money import sum_or_zero
from ledgerloom.functions.times import epoch_micros, truncate_to_hour
from ledgerloom.operators.lookup import build_bloom_filter, lookup
from ledgerloom.operators.versions import deduplicate_within_batches
from ledgerloom.plans.ledger.classify import with_turnover
from ledgerloom.plans.ledger.current import latest
from ledgerloom.plans.ledger.enrich import enrich_batch
from ledgerloom.plans.ledger.lookups import prefilter_sources, with_plan
from ledgerloom.plans.ledger.warehouse import CLEARING_LOOK_BACK
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.stored import KeyedTable, Layout, StoredTable
from ledgerloom.sources.tables import Sources
from ledgerloom.streaming.running import StreamJob

# The ledger columns that each job reads.
_VERSION_COLUMNS = ("ledger_id", "transaction_loaded_at")
_MOVEMENT_COLUMNS = ("txn_type", "credit_debit_indicator", "amount_amount")
LOAD_COLUMNS = (*_VERSION_COLUMNS, "transaction_reference", "synced_at")
DEBIT_COLUMNS = (*_VERSION_COLUMNS, *_MOVEMENT_COLUMNS, "transaction_reference")
BALANCE_COLUMNS = (
    *_VERSION_COLUMNS,
    "status",
    "issuer",
    "account_id",
    "value_date_time",
    "balance",
)
NET_AMOUNT_COLUMNS = (
    *_VERSION_COLUMNS,
    *_MOVEMENT_COLUMNS,
    "status",
    "issuer",
    "value_date_time",
    "amount_currency",
)
CLASSIFY_COLUMNS = (
    *NET_AMOUNT_COLUMNS,
    "transaction_id",
    "company_id",
    "creditor_name",
    "debtor_name",
    "merchant_name",
    "transaction_information",
    "local_instrument",
    "card_auth_type",
    "mcc",
    "status_reason",
    "balance",
)


def enrich_arrivals(ledger: DataFrame, sources: Sources, folder: str) -> StreamJob:
    """Maintain the full enriched table. A late-arriving older version never overwrites a newer one."""

    def enrich(batch_df: DataFrame) -> DataFrame:
        return enrich_batch(batch_df, sources, datetime.now(timezone.utc))

    table = KeyedTable(
        sources.spark,
        f"{folder}/table",
        ["ledger_id"],
        newest_by=["transaction_loaded_at"],
    )
    return _build_upsert_job(ledger, table, folder, enrich)


def classify_arrivals(ledger: DataFrame, sources: Sources, folder: str) -> StreamJob:
    """Upsert the direction, plan, category, turnover flag and cashback of each transaction's latest cleared version."""

    def classify(batch_df: DataFrame) -> DataFrame:
        prefiltered = prefilter_sources(
            sources, batch_df, "company_plans", "transaction_categories", "companies"
        )
        return with_turnover(
            with_plan(latest(batch_df), prefiltered["company_plans"]), prefiltered
        ).select(
            "ledger_id",
            F.col("transaction_loaded_at").alias("loaded_at"),
            kinds.signed_amount().cast("double").alias("amount"),
            "direction",
            "plan_name",
            kinds.transaction_category().alias("transaction_category"),
            "is_turnover",
            pricing.actual_cashback().cast("double").alias("actual_cashback"),
        )

    table = KeyedTable(
        sources.spark, f"{folder}/table", ["ledger_id"], newest_by=["loaded_at"]
    )
    return _build_upsert_job(
        ledger.select(*CLASSIFY_COLUMNS).filter(kinds.CLEARED), table, folder, classify
    )


def track_balances(ledger: DataFrame, folder: str) -> StreamJob:
    """Maintain each account's latest reported cleared balance. Only the latest report's JSON is parsed."""
    order_columns = ["value_date_time", "ledger_id", "transaction_loaded_at"]

    def get_latest_balances(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("account_id")
            .agg(F.max(F.struct(*order_columns, "balance")).alias("report"))
            .select(
                "account_id",
                "report.*",
                cleared_balance("report.balance").alias("new_balance_amount"),
            )
            .selectExpr("* EXCEPT (balance)", "new_balance_amount < 0 AS is_overdrawn")
        )

    reports_df = (
        ledger.select(*BALANCE_COLUMNS)
        .filter(kinds.CLEARED)
        .dropna(subset=["account_id", "value_date_time"])
    )
    table = KeyedTable(
        ledger.sparkSession, f"{folder}/table", ["account_id"], newest_by=order_columns
    )
    return _build_upsert_job(
        reports_df, table, folder, get_latest_balances, reused=False
    )


def watch_loads(ledger: DataFrame, folder: str) -> StreamJob:
    """Count delivered, duplicate, null-reference and late (over 24 hours) rows per hour of load time.

    A duplicate can arrive at any time, so the state store holds the key of every version seen. Rows are
    pre-deduplicated before the stateful shuffle, so a frequently redelivered version causes no skew.
    """
    deliveries_df = ledger.selectExpr(
        "transaction_loaded_at",
        "true AS is_delivery",
        "transaction_reference IS NULL AS lacks_reference",
        "synced_at > transaction_loaded_at + INTERVAL 24 HOURS AS is_late",
    )
    deduplicated_df = deduplicate_within_batches(
        ledger.select(*_VERSION_COLUMNS)
    ).dropDuplicates()
    versions_df = deduplicated_df.selectExpr(
        "transaction_loaded_at", "false AS is_delivery"
    )
    hourly_df = (
        deliveries_df.unionByName(versions_df, allowMissingColumns=True)
        .groupBy(truncate_to_hour("transaction_loaded_at").alias("hour_start"))
        .agg(
            F.expr("count_if(is_delivery) AS delivered_rows"),
            F.expr("sum(IF(is_delivery, 1, -1)) AS repeated_rows"),
            F.expr("count_if(lacks_reference) AS null_references"),
            F.expr("count_if(is_late) AS late_rows"),
        )
    )
    table = KeyedTable(ledger.sparkSession, f"{folder}/table", ["hour_start"])
    # A replayed batch must run in full for Spark to rebuild its state. The upsert is idempotent.
    writer = hourly_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return StreamJob(ledger.sparkSession, writer, folder, table.read)


def net_daily_amounts(ledger: DataFrame, folder: str) -> StreamJob:
    """Maintain the count and net amount of cleared transactions per day, currency and direction.

    A second table stores each transaction's latest contribution so that a newer version can retract it.
    That table is clustered by id, so a batch reads only the key ranges around its own ids. Totals are
    written first: a batch that fails between the two writes finds its totals already committed on replay,
    and one that fails earlier finds the contributions unchanged.
    """
    spark = ledger.sparkSession
    group_columns = ["cleared_day", "amount_currency", "direction"]
    totals = StoredTable(spark, f"{folder}/table")
    key = ["ledger_id"]
    order_columns = ["transaction_loaded_at"]
    contributions = KeyedTable(
        spark,
        f"{folder}/contributions",
        key,
        newest_by=order_columns,
        layout=Layout(key),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_contributions_df = latest(batch_df).select(
            *_VERSION_COLUMNS,
            F.to_date("value_date_time").alias("cleared_day"),
            "amount_currency",
            kinds.direction().alias("direction"),
            F.expr(f"IF({kinds.CLEARED}, 1L, 0L) AS transaction_count"),
            kinds.signed_amount().alias("net_amount"),
        )
        with _persisted(batch_contributions_df) as incoming_df:
            update_totals(incoming_df, batch_id)
            contributions.upsert(incoming_df, batch_id)

    def update_totals(incoming_df: DataFrame, batch_id: int) -> None:
        entries_df = incoming_df.drop(*_VERSION_COLUMNS)
        if contributions.exists():
            entries_df = _compute_deltas(
                incoming_df, contributions.read_keys(incoming_df)
            ).unionByName(totals.read())
        totals_df = (
            entries_df.filter("transaction_count != 0")
            .groupBy(*group_columns)
            .agg(
                F.sum("transaction_count").alias("transaction_count"),
                sum_or_zero("net_amount").alias("net_amount"),
            )
        )
        totals.replace(totals_df.filter("transaction_count > 0"), batch_id)

    return StreamJob(
        spark,
        ledger.select(*NET_AMOUNT_COLUMNS).writeStream.foreachBatch(process_batch),
        folder,
        totals.read,
    )


def _compute_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the new contribution and the negated old one for each incoming row newer than its stored version."""
    group_columns = {
        side: f"{side}.cleared_day, {side}.amount_currency, {side}.direction"
        for side in ("new", "old")
    }
    delta_structs = ", ".join(
        f"""struct({group_columns[side]}, {sign}{side}.transaction_count AS transaction_count,
                   {sign}{side}.net_amount AS net_amount)"""
        for side, sign in (("new", "+"), ("old", "-"))
    )
    return (
        incoming_df.alias("new")
        .join(existing_df.alias("old"), "ledger_id", "left")
        .filter("(old.transaction_loaded_at >= new.transaction_loaded_at) IS NOT TRUE")
        .selectExpr(f"inline(array({delta_structs}))")
    )


def match_clearings(
    ledger: DataFrame, card_clearings: DataFrame, folder: str
) -> StreamJob:
    """Join card debits to clearing records by reference within the look-back window, storing each pair once.

    Both streams are stored partitioned by load-time period, and each batch is joined to its own and the
    adjacent partitions. Late rows therefore always find their matches, and unmatched rows use no streaming state.
    """
    spark = ledger.sparkSession
    window_micros = CLEARING_LOOK_BACK // timedelta(microseconds=1)
    debits_df = ledger.filter(kinds.CARD_DEBIT).select(
        F.col("transaction_reference").alias("reference"),
        epoch_micros("transaction_loaded_at").alias("at"),
        F.struct(*_VERSION_COLUMNS, "amount_amount").alias("debit"),
    )
    clearings_df = card_clearings.select(
        F.col("txn_id").alias("reference"),
        epoch_micros("loaded_at").alias("at"),
        F.struct("clearing_id", "amt_interchange_val").alias("record"),
    )
    events_df = debits_df.unionByName(clearings_df, allowMissingColumns=True).dropna(
        subset=["reference", "at"]
    )
    history = Folder(spark, f"{folder}/arrivals")
    table = KeyedTable(spark, f"{folder}/table", [*_VERSION_COLUMNS, "clearing_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _persisted(
            batch_df.distinct().withColumn("period", F.expr(f"at DIV {window_micros}"))
        ) as incoming_df:
            # Appending a row twice is safe because matched pairs are upserted by key.
            incoming_df.hint("rebalance", "period").write.parquet(
                history.path, mode="append", partitionBy="period"
            )
            periods = (
                incoming_df.selectExpr("explode(sequence(period - 1, period + 1))")
                .distinct()
                .collect()
            )
            paths = [
                f"{history.path}/period={period}"
                for (period,) in periods
                if history.exists(f"period={period}")
            ]
            history_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
                *paths
            )
            table.upsert(
                _interval_join(
                    incoming_df,
                    build_bloom_filter(incoming_df, ["reference"])(
                        history_df, "reference"
                    ),
                    window_micros,
                ),
                batch_id,
            )

    return StreamJob(
        spark, events_df.writeStream.foreachBatch(process_batch), folder, table.read
    )


def _interval_join(
    incoming_df: DataFrame, history_df: DataFrame, window_micros: int
) -> DataFrame:
    """Join incoming rows to the other stream's stored rows by reference, within ``window_micros`` of each other."""
    candidates_df = history_df.distinct().selectExpr(
        "reference", "debit IS NULL AS is_debit", "struct(*) AS partner"
    )
    return (
        lookup(
            incoming_df.selectExpr("*", "record IS NULL AS is_debit"),
            candidates_df,
            ["reference", "is_debit"],
            "inner",
        )
        .filter(f"abs(at - partner.at) <= {window_micros}")
        .selectExpr(
            "coalesce(debit, partner.debit) AS debit",
            "coalesce(record, partner.record) AS record",
        )
        .select("debit.*", "record.*")
        .select(
            *_VERSION_COLUMNS, "clearing_id", "amount_amount", "amt_interchange_val"
        )
        .distinct()
    )


def _build_upsert_job(
    stream_df: DataFrame,
    table: KeyedTable,
    folder: str,
    transform: Callable[[DataFrame], DataFrame],
    *,
    reused: bool = True,
) -> StreamJob:
    """Build a stateless upsert job. The table keeps the latest row per key, so batches never need to read it."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with _persisted(batch_df) if reused else nullcontext():
            table.upsert(transform(batch_df))

    return StreamJob(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        folder,
        table.read,
    )


@contextmanager
def _persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Partitions lost by an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
