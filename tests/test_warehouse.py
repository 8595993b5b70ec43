"""Tests for incremental run cost, full rebuild output, and handling of missing source columns."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ledgerloom.plain_sql import build_statement
from ledgerloom.plans.ledger import queries
from ledgerloom.plans.ledger.warehouse import CLEARING_LOOK_BACK, Warehouse
from ledgerloom.plans.run_times import RUN_TIME
from ledgerloom.sources.tables import SourceError, Sources, read_rows_after
from ledgerloom.workspace import store
from tests.support import assert_matches_sql, rows_moved, to_sorted_tuples, write_tables


def make_purchase(transaction_id: int, account_id: int, timestamp: datetime) -> dict:
    times = dict.fromkeys(
        ("booking_date_time", "value_date_time", "transaction_loaded_at", "synced_at"),
        timestamp,
    )
    return times | {
        "ledger_id": transaction_id,
        "transaction_id": transaction_id,
        "transaction_reference": f"r{transaction_id}",
        "account_id": account_id,
        "company_id": account_id,
        "card_identification": "card",
        "txn_type": "CARD_TRANSACTION",
        "credit_debit_indicator": "DEBIT",
        "amount_amount": 5,
        "status": "CLEARED",
        "issuer": "HOUSE",
    }


def test_incremental_shuffle_does_not_scale_with_history_size(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    start = datetime(2025, 1, 1)
    shuffle_counts = []
    results = []
    for num_rows in 600, 6000:
        ledger = [
            make_purchase(n, n // 3, start + timedelta(days=n % 50))
            for n in range(num_rows)
        ]
        ledger += [make_purchase(-n, n, RUN_TIME) for n in range(1, 21)]
        data_dir = write_tables(
            tmp_path / f"lake-{num_rows}",
            ledger_transactions=ledger,
            accounts=[{"account_id": n} for n in range(num_rows // 3)],
            transaction_categories=[
                {"transaction_id": row["ledger_id"]} for row in ledger
            ],
            card_clearings=[
                {"txn_id": row["transaction_reference"], "mer_cntry": "GB"}
                for row in ledger
            ],
        )
        warehouse = Warehouse(
            Sources(spark, data_dir), str(tmp_path / f"built-{num_rows}")
        )
        for days in 30, 60:
            warehouse.as_of(start + timedelta(days=days)).update_enriched(start)
        warehouse.update_classified(start)
        with rows_moved(spark) as metrics:
            warehouse.update_enriched(RUN_TIME)
            warehouse.update_classified(RUN_TIME)
        shuffle_counts.append(metrics.shuffled)
        batch_df = warehouse.classified.read_since(RUN_TIME - timedelta(days=1))
        results.append(
            to_sorted_tuples(
                batch_df.select(
                    "account_id", "card_activation_date", "merchant_country"
                )
            )
        )
    first_purchase_days = [
        min(txn_id % 50 for txn_id in range(3 * n, 3 * n + 3)) for n in range(21)
    ]
    assert results == 2 * [
        [
            (n, start + timedelta(days=first_purchase_days[n]), "GB")
            for n in range(1, 21)
        ]
    ]
    assert shuffle_counts[1] < 1.25 * shuffle_counts[0]


def test_lookback_scans_only_recent_rows_of_initial_load(
    spark, configure, usual, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    warehouse = Warehouse(Sources(spark, usual), str(tmp_path))
    warehouse.update_enriched(RUN_TIME)
    with rows_moved(spark) as metrics:
        recent_count = warehouse.enriched.read_since(
            RUN_TIME - CLEARING_LOOK_BACK
        ).count()
    assert 0 < recent_count <= metrics.read < warehouse.enriched.read().count() / 4


def test_read_rows_after_prunes_files_by_watermark(spark, tmp_path):
    raw_df = spark.range(0, 1000, 1, 10).selectExpr(
        "id", "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, id) AS at"
    )
    stored_df = store(raw_df, f"{tmp_path}/a b%41é")
    watermark = datetime(2025, 1, 1) + timedelta(hours=949)
    for df, max_files, expected_rows_read in (
        (stored_df, 1, 100),
        (stored_df, 0, 1000),
        (raw_df, 1, 1000),
    ):
        incremental_df = read_rows_after(df, "at", watermark, max_files)
        with rows_moved(spark) as metrics:
            assert [row_id for row_id, _ in to_sorted_tuples(incremental_df)] == list(
                range(950, 1000)
            )
        assert metrics.read == expected_rows_read


def test_rebuild_matches_full_sql_models_in_every_column(spark, awkward, tmp_path):
    warehouse = Warehouse(
        Sources(spark, awkward), str(tmp_path), queries.EARLIER_TARIFF
    )
    warehouse.as_of(datetime(2025, 6, 1)).rebuild(datetime(2025, 6, 1))
    changes_df = queries.ledger_full_rebuild(
        spark, awkward, RUN_TIME, out=str(tmp_path)
    )
    assert to_sorted_tuples(changes_df.select("change").distinct()) == [
        ("added",),
        ("rebuilt",),
        ("removed",),
    ]
    assert_matches_sql(
        warehouse.enriched.read(), build_statement("enrich_ledger_full"), awkward
    )
    assert_matches_sql(
        warehouse.classified.read(), build_statement("classify_cleared_full"), awkward
    )
    assert_matches_sql(
        warehouse.published.read(),
        build_statement("publish_cleared_transactions"),
        awkward,
    )


def test_missing_source_column_raises_source_error(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    ledger_path = tmp_path / "ledger_transactions.parquet"
    pq.write_table(pq.read_table(ledger_path).drop_columns("issuer"), ledger_path)
    with pytest.raises(SourceError, match="ledger_transactions lacks columns: issuer"):
        queries.direction_and_amount(spark, data_dir)
