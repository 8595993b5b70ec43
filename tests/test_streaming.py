"""Tests for streaming jobs with out-of-order data, restarts and replayed batches."""

from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.plain_sql import build_statement
from ledgerloom.sources.stored import KeyedTable
from ledgerloom.sources.tables import Sources
from ledgerloom.streaming import jobs
from ledgerloom.streaming.running import StreamJob, read_source_stream
from tests.support import assert_matches_sql, fetch_sql_records


def split_ledger(data_dir: str):
    """Split the ledger in half. Its rows are in random order, so versions and duplicates span both halves."""
    ledger = pq.read_table(Path(data_dir, "ledger_transactions.parquet"))
    return ledger[: len(ledger) // 2], ledger[len(ledger) // 2 :]


def write_input_file(table, input_dir: Path) -> None:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def process_available_files(job: StreamJob):
    """Run the job until all available files are processed and return the last batch's progress report."""
    query = job.start(availableNow=True)
    query.awaitTermination()
    return query.lastProgress


def remove_batch_commit(job: StreamJob, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash between writing the batch and committing it."""
    for path in Path(job.folder, "checkpoint", "commits").glob(f"*{batch_id}*"):
        path.unlink()


def assert_result_matches_sql(job: StreamJob, query_name: str, data_dir: str) -> None:
    columns = fetch_sql_records(build_statement(query_name) + " LIMIT 1", data_dir)[0]
    assert_matches_sql(
        job.read_result().select(*columns), build_statement(query_name), data_dir
    )


@pytest.mark.parametrize(
    "build, has_lookups, name",
    [
        (jobs.enrich_arrivals, True, "stream_enrich_upsert"),
        (jobs.classify_arrivals, True, "stream_classify_cleared"),
        (jobs.track_balances, False, "stream_account_balances"),
        (jobs.watch_loads, False, "stream_hourly_load_checks"),
        (jobs.net_daily_amounts, False, "stream_daily_net_amounts"),
    ],
)
def test_results_are_unaffected_by_out_of_order_data_restart_and_replay(
    spark, awkward, tmp_path, build, has_lookups, name
):
    def create_job() -> StreamJob:
        lookups = [Sources(spark, awkward)] if has_lookups else []
        return build(
            read_source_stream(spark, "ledger_transactions", str(tmp_path / "in")),
            *lookups,
            str(tmp_path / "job"),
        )

    first_half, second_half = split_ledger(awkward)
    write_input_file(first_half, tmp_path / "in")
    process_available_files(create_job())
    assert not create_job().read_result().isEmpty()
    remove_batch_commit(create_job(), 0)
    write_input_file(second_half, tmp_path / "in")
    process_available_files(create_job())
    assert_result_matches_sql(create_job(), name, awkward)


def test_duplicates_are_reduced_before_reaching_state_store(spark, usual, tmp_path):
    rows = split_ledger(usual)[0].select(jobs.LOAD_COLUMNS)
    write_input_file(rows.take([0] * 50_000), tmp_path / "in")
    job = jobs.watch_loads(
        read_source_stream(spark, "ledger_transactions", str(tmp_path / "in")),
        str(tmp_path / "job"),
    )
    (dedup_state,) = (
        state
        for state in process_available_files(job).stateOperators
        if state.operatorName == "dedupe"
    )
    assert dedup_state.customMetrics["numDroppedDuplicateRows"] < 10
    assert job.read_result().select("delivered_rows", "repeated_rows").collect() == [
        (50_000, 49_999)
    ]


def test_daily_totals_recover_from_failure_between_writes(
    spark, awkward, tmp_path, monkeypatch
):
    def fail_upsert(*_):
        raise OSError("lost")

    first_half, second_half = split_ledger(awkward)
    write_input_file(first_half, tmp_path / "in")
    job = jobs.net_daily_amounts(
        read_source_stream(spark, "ledger_transactions", str(tmp_path / "in")),
        str(tmp_path / "job"),
    )
    process_available_files(job)
    write_input_file(second_half, tmp_path / "in")
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patched.setattr(KeyedTable, "upsert", fail_upsert)
        process_available_files(job)
    write_input_file(second_half, tmp_path / "in")
    process_available_files(job)
    assert_result_matches_sql(job, "stream_daily_net_amounts", awkward)


def test_clearings_match_exactly_once_regardless_of_arrival_order(
    spark, awkward, tmp_path
):
    feeds = {
        "ledger_transactions": (
            "transaction_loaded_at",
            [datetime(2025, 6, 20), datetime(2025, 6, 25), datetime.max],
        ),
        "card_clearings": (
            "loaded_at",
            [datetime(2025, 3, 10), datetime(2025, 6, 28), datetime.max],
        ),
    }
    for batch_id in range(3):
        for table, (column, cutoffs) in feeds.items():
            batch_filter = (pc.field(column) >= [datetime.min, *cutoffs][batch_id]) & (
                pc.field(column) < cutoffs[batch_id]
            )
            write_input_file(
                pq.read_table(Path(awkward, f"{table}.parquet")).filter(batch_filter),
                tmp_path / table,
            )
        streams = (
            read_source_stream(spark, table, str(tmp_path / table)) for table in feeds
        )
        job = jobs.match_clearings(*streams, str(tmp_path / "job"))
        assert not process_available_files(job).stateOperators
        if batch_id == 1:
            remove_batch_commit(job, batch_id)
    assert_result_matches_sql(job, "stream_clearing_match", awkward)


def test_matches_rows_arriving_weeks_late(spark, data_root, tmp_path):
    """Deliver rows in arrival order, ending a batch just before each of two late-arriving debits."""
    data_dir = str(data_root / "sf0.1")
    late_debits = fetch_sql_records(
        f"""SELECT DISTINCT synced_at, synced_at - transaction_loaded_at AS delay
            FROM ({build_statement("stream_clearing_match")})
            JOIN ledger_transactions USING (ledger_id, transaction_loaded_at) ORDER BY delay DESC LIMIT 2""",
        data_dir,
    )
    assert all(row["delay"] > timedelta(days=21) for row in late_debits)
    feeds = {"ledger_transactions": "synced_at", "card_clearings": "loaded_at"}
    for start, end in pairwise(
        [datetime.min, *sorted(row["synced_at"] for row in late_debits), datetime.max]
    ):
        for table, column in feeds.items():
            batch_filter = (pc.field(column) >= start) & (pc.field(column) < end)
            write_input_file(
                pq.read_table(Path(data_dir, f"{table}.parquet")).filter(batch_filter),
                tmp_path / table,
            )
        streams = (
            read_source_stream(spark, table, str(tmp_path / table)) for table in feeds
        )
        job = jobs.match_clearings(*streams, str(tmp_path / "job"))
        process_available_files(job)
    assert_result_matches_sql(job, "stream_clearing_match", data_dir)
