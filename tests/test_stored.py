"""Tests for stored tables: upserts, schema evolution, failed writes and physical layout."""

import random
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from ledgerloom.operators.columns import SchemaDiff
from ledgerloom.plain_sql import build_statement
from ledgerloom.plans.ledger.queries import partitioned_clustered_write
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.stored import KeyedTable, Layout, StoredTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    rows_moved,
    to_sorted_tuples,
)

SCHEMA = "id int, version int, text string"
TIMESTAMPED_SCHEMA = "id int, at timestamp_ntz, text string"


@pytest.mark.parametrize("newest_by", [[], ["version"]])
def test_upserts_keep_latest_row_per_key_across_compactions(spark, tmp_path, newest_by):
    rng, expected = random.Random(5), {}
    for batch in range(6):
        table = KeyedTable(
            spark, tmp_path, ["id"], newest_by=newest_by, compact_after=3
        )
        rows = [
            (key, rng.randrange(4), f"batch {batch}")
            for key in rng.sample([None, *range(9)], 6)
        ]
        table.upsert(spark.createDataFrame(rows, SCHEMA))
        expected |= {
            row[0]: row
            for row in rows
            if not newest_by or row[1] > expected.get(row[0], (None, -1))[1]
        }
        assert_same_rows(table.read(), list(expected.values()))
    keys_df = spark.createDataFrame([(None,), (3,), (99,)], "id int")
    assert_same_rows(table.read_keys(keys_df), [expected[None], expected[3]])
    assert len(table.superseded_folders()) == 4


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], newest_by=["version"], compact_after=2)
    table.upsert(
        spark.range(20000).selectExpr(
            "int(id) AS id", "5 AS version", "md5(string(id)) AS text"
        )
    )
    for row in [(1, 6, "newer"), (2, 4, "older"), (1, 7, "newest")]:
        table.upsert(spark.createDataFrame([row], SCHEMA))
    assert to_sorted_tuples(table.read().filter("id < 3").select("id", "version")) == [
        (0, 5),
        (1, 7),
        (2, 5),
    ]
    assert [int(folder[-10:]) for folder in table.superseded_folders()] == [2, 3, 4, 5]


@pytest.mark.parametrize("newest_by, version_of_null", [([], 4), (["version"], 5)])
def test_large_upsert_keys_are_not_broadcast(
    spark, tmp_path, newest_by, version_of_null
):
    table = KeyedTable(spark, tmp_path, ["id"], newest_by=newest_by)
    table.upsert(
        spark.createDataFrame([(None, 5), (1, 5), (-1, 0)], "id long, version int")
    )
    table.upsert(
        spark.range(1_000_002).selectExpr(
            "nullif(id, 0) AS id", "IF(id = 0, 4, 6) AS version"
        )
    )
    counts_df = table.read().groupBy("version").count()
    assert "Broadcast" not in get_final_plan(counts_df)
    assert to_sorted_tuples(counts_df) == [(0, 1), (version_of_null, 1), (6, 1_000_001)]


def test_replayed_batch_is_ignored_even_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(spark.createDataFrame([(1, 1, "first")], SCHEMA), batch=0)
    table.upsert(spark.createDataFrame([], SCHEMA))
    table.compact()
    table.upsert(spark.createDataFrame([(1, 1, "again")], SCHEMA), batch=0)
    assert to_sorted_tuples(table.read()) == [(1, 1, "first")]


def create_timestamped_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [(key, datetime(2025, 1, day), text) for key, day, text in rows],
        TIMESTAMPED_SCHEMA,
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], marked_by="at")
    assert not table.exists() and table.high_water_mark() is None
    initial_df = create_timestamped_df(spark, [(1, 1, "kept")])
    updates_df = create_timestamped_df(spark, [(1, 2, "new"), (2, 2, "new")])
    table.upsert(initial_df)
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            updates_df.selectExpr(
                "id", "at", "IF(id = 2, raise_error('lost'), text) AS text"
            )
        )
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        initial_df
    ) and table.high_water_mark() == datetime(2025, 1, 1)
    table.upsert(updates_df)
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        updates_df
    ) and table.high_water_mark() == datetime(2025, 1, 2)


def test_high_water_mark_and_latest_write_resolve_without_scans_or_listings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    table = KeyedTable(spark, tmp_path, ["id"], marked_by="at", compact_after=3)
    for day in range(1, 8):
        table.upsert(create_timestamped_df(spark, [(day % 3, day, "x")]))
        with rows_moved(spark) as metrics:
            assert table.high_water_mark() == datetime(2025, 1, day)
        assert metrics.read == 0


def test_filtered_reads_exclude_superseded_rows(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], marked_by="at")
    for rows in (
        [(1, 1, "a"), (2, 2, "a"), (3, 3, "b"), (None, 1, "a")],
        [(1, 4, "b"), (3, 4, "a")],
        [(1, 5, "c")],
    ):
        table.upsert(create_timestamped_df(spark, rows))
    assert to_sorted_tuples(
        table.read_where(lambda df: df.filter("text = 'a'")).select("id")
    ) == [(2,), (3,), (None,)]
    for day in 1, 4, 5:
        assert to_sorted_tuples(
            table.read_since(datetime(2025, 1, day))
        ) == to_sorted_tuples(table.read().filter(f"day(at) > {day}"))


def test_read_keys_skips_unrelated_files_in_clustered_table(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "20",
        }
    )
    table = KeyedTable(spark, tmp_path, ["id"], layout=Layout(["id"]))
    table.upsert(spark.range(100_000))
    keys = [7, *range(99_000, 100_000, 20)]
    with rows_moved(spark) as metrics:
        actual = to_sorted_tuples(
            table.read_keys(spark.createDataFrame([(key,) for key in keys], "id long"))
        )
    assert actual == [(key,) for key in keys] and metrics.read < 20_000


def test_upsert_evolves_schema_without_restoring_dropped_column_values(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    assert table.upsert(spark.createDataFrame([(1, 5, "old")], SCHEMA)) == SchemaDiff()
    schema_diff = table.upsert(
        spark.createDataFrame(
            [(2, Decimal("1.5"), 7)], "id int, version decimal(9,1), n int"
        )
    )
    assert schema_diff == SchemaDiff(
        added=("n",), removed=("text",), retyped=("version",)
    )
    assert to_sorted_tuples(table.read()) == [
        (1, Decimal(5), None),
        (2, Decimal("1.5"), 7),
    ]
    table.upsert(spark.createDataFrame([(3, "new")], "id int, text string"))
    assert to_sorted_tuples(table.read()) == [(1, None), (2, None), (3, "new")]


def test_layout_writes_partitioned_sorted_files_and_splits_skewed_partition(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(6)
    timestamps = [None, datetime(2025, 1, 31, 23, 59), *[datetime(2025, 2, 1)] * 6]
    rows = [
        (rng.choice(timestamps), rng.randrange(5), rng.random()) for _ in range(800)
    ]
    rows = spark.createDataFrame(rows, "at timestamp_ntz, a int, b double")
    table = StoredTable(spark, tmp_path, Layout(["a", "b"], "at", "month", "month"))
    table.replace(rows)

    partition_dirs = {path.name for path in tmp_path.glob("*/month=*")}
    assert partition_dirs == {
        "month=2025-01-01",
        "month=2025-02-01",
        "month=__HIVE_DEFAULT_PARTITION__",
    }
    rows_by_file = sorted(
        list(zip(*pq.read_table(path, columns=["a", "b"]).to_pydict().values()))
        for path in tmp_path.glob("*/month=2025-02-01/*.parquet")
    )
    assert len(rows_by_file) > 3
    assert all(
        previous <= current
        for previous, current in pairwise(
            row for file_rows in rows_by_file for row in file_rows
        )
    )

    table.replace(rows.filter("month(at) = 1"))
    assert to_sorted_tuples(table.read().select("month").distinct()) == [
        (date(2025, 1, 1),)
    ]


def test_monthly_partitions_contain_all_cleared_transactions(spark, data_dir):
    partitions_df = partitioned_clustered_write(spark, data_dir)
    assert partitions_df.filter("file_count < 1").isEmpty()
    assert_matches_sql(
        partitions_df.drop("file_count"),
        build_statement("booking_month_totals"),
        data_dir,
    )


def test_compression_defaults_to_zstd_unless_set_in_session(spark, configure, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(0, 10, 1, 1))
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    table.replace(spark.range(0, 10, 1, 1))
    assert [path.suffixes[-2] for path in sorted(tmp_path.glob("*/*.parquet"))] == [
        ".zstd",
        ".gz",
    ]
