"""Incremental updates, backfills and full rebuilds of the three persisted ledger tables.

An incremental run upserts the rows loaded after the target table's watermark (its maximum load time),
or all rows if the table is missing or empty. The watermark and rows are committed in a single write,
so a run is safe to interrupt or retry. Late-arriving rows at or below the watermark require a backfill.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import sql_timestamp
from ledgerloom.functions.kinds import CLEARED, PURCHASE
from ledgerloom.functions.pricing import Tariff
from ledgerloom.operators.lookup import build_bloom_filter
from ledgerloom.plans.ledger.classify import (
    classify,
    classify_range_partitioned,
    publish,
)
from ledgerloom.plans.ledger.current import latest
from ledgerloom.plans.ledger.enrich import enrich_batch, enrich_range_partitioned
from ledgerloom.plans.ledger.lookups import CARD_KEY, prefilter_sources
from ledgerloom.session import configured
from ledgerloom.sources.stored import KeyedTable, Layout
from ledgerloom.sources.tables import Sources, read_rows_after
from ledgerloom.workspace import materialize

# Lookback window for matching card debits to their clearing records.
CLEARING_LOOK_BACK = timedelta(days=7)

ENRICHED_LAYOUT = Layout(cluster_by=("transaction_loaded_at", "ledger_id"))
CLASSIFIED_LAYOUT = Layout(
    cluster_by=("transaction_at", "scheme_code", "transaction_type", "account_id")
)

# CLASSIFIED_LAYOUT expressed with the enriched table's column names.
_CLEARED_LAYOUT = Layout(
    cluster_by=("booking_date_time", "local_instrument", "txn_type", "account_id")
)

# Full-width ledger rows scan faster with a batch size well below Spark's default of 4,096.
_SCAN_BATCH = "spark.sql.parquet.columnarReaderBatchSize"
_WIDE_ROWS_AT_ONCE = "256"


class Warehouse:
    """Maintains the enriched, classified and published tables under ``root`` from the given sources and tariff."""

    def __init__(self, sources: Sources, root: str, tariff: Tariff = Tariff()):
        self.sources = sources
        self.root = root
        self.tariff = tariff
        spark = sources.spark
        key = ["cleared_transaction_id"]
        self.enriched = KeyedTable(
            spark,
            f"{root}/enriched",
            ["ledger_id"],
            layout=ENRICHED_LAYOUT,
            marked_by="transaction_loaded_at",
        )
        self.classified = KeyedTable(
            spark,
            f"{root}/classified",
            key,
            layout=CLASSIFIED_LAYOUT,
            marked_by="loaded_at",
        )
        self.published = KeyedTable(
            spark, f"{root}/published", key, marked_by="loaded_at"
        )

    def as_of(self, cutoff: datetime) -> "Warehouse":
        """Return a warehouse on the same tables that reads only ledger rows synced by ``cutoff``, to replay a run."""
        synced_df = self.sources["ledger_transactions"].filter(
            f"synced_at <= {sql_timestamp(cutoff)}"
        )
        return Warehouse(
            self.sources.with_tables({"ledger_transactions": synced_df}),
            self.root,
            self.tariff,
        )

    def update_enriched(self, run_time: datetime) -> None:
        if (watermark := self.enriched.high_water_mark()) is None:
            self.rebuild_enriched(run_time)
        else:
            batch_df = read_rows_after(
                self.sources["ledger_transactions"], "transaction_loaded_at", watermark
            )
            self.enriched.upsert(enrich_batch(batch_df, self.sources, run_time))

    def update_classified(self, run_time: datetime) -> None:
        """Classify newly enriched rows. Existing rows are retained even if they are no longer cleared."""
        if (watermark := self.classified.high_water_mark()) is None:
            self.rebuild_classified(run_time)
        else:
            debits = self.enriched.read_since(run_time - CLEARING_LOOK_BACK)
            self._classify_batch(self.enriched.read_since(watermark), debits, run_time)

    def update_published(self) -> None:
        self.published.upsert(
            publish(self.classified.read_since(self.published.high_water_mark()))
        )

    def rebuild_enriched(self, run_time: datetime) -> None:
        df = enrich_range_partitioned(
            self.sources["ledger_transactions"],
            self.sources,
            run_time,
            ENRICHED_LAYOUT.order,
        )
        self._replace(self.enriched, df, in_ranges=True)

    def rebuild_classified(self, run_time: datetime) -> None:
        df = classify_range_partitioned(
            self.enriched.read(),
            self.sources,
            run_time,
            self.tariff,
            _CLEARED_LAYOUT.order,
        )
        self._replace(self.classified, df, in_ranges=True)

    def rebuild_published(self) -> None:
        self._replace(self.published, publish(self.classified.read()))

    def rebuild(self, run_time: datetime) -> None:
        """Rebuild all three tables from the full history, applying rule or tariff changes to existing rows.

        Each table stays readable until its replacement is complete. Later runs resume from the new watermarks.
        """
        self.rebuild_enriched(run_time)
        self.rebuild_classified(run_time)
        self.rebuild_published()

    def backfill_enriched(self, run_time: datetime) -> None:
        """Upsert transactions that are missing or stale in the enriched table, regardless of load time."""
        ledger = self.sources["ledger_transactions"]
        version_columns = ["ledger_id", "transaction_loaded_at"]
        late_df = _filter_new_versions(
            self.enriched.read(), ledger, latest(ledger.select(version_columns))
        )
        self.enriched.upsert(enrich_batch(late_df, self.sources, run_time))

    def backfill(self, run_time: datetime) -> None:
        """Backfill late-arriving rows into all three tables."""
        self.backfill_enriched(run_time)
        enriched_df = self.enriched.read()
        classified_versions = self.classified.read().selectExpr(
            "bigint(cleared_transaction_id) AS ledger_id",
            "loaded_at AS transaction_loaded_at",
        )
        cleared_df = enriched_df.filter(CLEARED)
        late_df = _filter_new_versions(
            classified_versions,
            cleared_df,
            cleared_df.select(classified_versions.columns),
        )
        self._classify_batch(late_df, enriched_df, run_time)
        classified_df = self.classified.read()
        versions = classified_df.select("cleared_transaction_id", "loaded_at")
        self.published.upsert(
            publish(
                _filter_new_versions(self.published.read(), classified_df, versions)
            )
        )

    def _replace(
        self, table: KeyedTable, df: DataFrame, *, in_ranges: bool = False
    ) -> None:
        spark = self.sources.spark
        with configured(
            spark,
            {_SCAN_BATCH: spark.conf.get(_SCAN_BATCH, None) or _WIDE_ROWS_AT_ONCE},
        ):
            table.replace(df, in_ranges=in_ranges)

    def _classify_batch(
        self, batch_df: DataFrame, debits: DataFrame, run_time: datetime
    ) -> None:
        """Classify and upsert a batch, using a Bloom filter to prune purchase history to the batch's cards."""
        card_key = f"struct({', '.join(CARD_KEY)})"
        bloom_filter = build_bloom_filter(batch_df, [card_key, "transaction_reference"])
        purchases = self.enriched.read_where(
            lambda df: bloom_filter(df.filter(PURCHASE), card_key)
        )
        sources = prefilter_sources(self.sources, batch_df)
        debits = bloom_filter(debits, "transaction_reference")
        self.classified.upsert(
            classify(
                batch_df,
                sources,
                run_time,
                self.tariff,
                purchases=purchases,
                debits=debits,
            )
        )


def _filter_new_versions(
    target_df: DataFrame, source_df: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the source rows whose (id, load time) pair is in ``versions`` but not in ``target_df``.

    The full-table comparison uses only these two columns.
    """
    key, _ = versions.columns
    missing_versions = materialize(
        versions.join(target_df, versions.columns, "left_anti")
    )
    candidates = build_bloom_filter(missing_versions, [key])(source_df, key)
    return materialize(
        candidates.join(missing_versions, versions.columns, "left_semi").select(
            source_df.columns
        )
    )
