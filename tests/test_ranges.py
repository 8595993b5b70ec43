"""Tests that range partitioning joins and clusters wide rows in a single shuffle."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.ranges import RANGE_COLUMN, RangePartitioner
from ledgerloom.plans.ledger.queries import partitioned_clustered_write
from ledgerloom.plans.ledger.warehouse import (
    CLASSIFIED_LAYOUT,
    ENRICHED_LAYOUT,
    Warehouse,
)
from ledgerloom.plans.run_times import RUN_TIME
from ledgerloom.sources.stored import Layout
from ledgerloom.sources.tables import Sources
from tests.support import to_sorted_tuples, write_tables


@pytest.fixture
def lake(tmp_path) -> str:
    """Write 400 cleared transactions, each with two versions that both appear twice."""
    start = datetime(2025, 1, 1)
    common_fields = {
        "status": "CLEARED",
        "issuer": "HOUSE",
        "txn_type": "DOMESTIC_TRANSFER",
    }
    ledger = [
        common_fields
        | {
            "ledger_id": n,
            "account_id": n % 7,
            "local_instrument": "AB"[n % 2],
            "booking_date_time": start + timedelta(days=n * 13 % 45),
            "transaction_loaded_at": start + timedelta(days=n % 5 + version),
        }
        for n in range(400)
        for version in (0, 1, 0, 1)
    ]
    return write_tables(tmp_path / "lake", ledger_transactions=ledger)


@pytest.fixture
def wide_shuffles(configure, monkeypatch) -> list[int]:
    """Record the number of shuffles with more than 30 columns in the plan of each table write."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    original_arrange = Layout.arrange
    shuffle_counts = []

    def count_wide_shuffles(node) -> int:
        children = node.children()
        is_wide = node.nodeName() == "Exchange" and node.output().size() > 30
        return is_wide + sum(
            count_wide_shuffles(children.apply(index))
            for index in range(children.size())
        )

    def arrange_spy(layout, df, **options):
        arranged_df = original_arrange(layout, df, **options)
        shuffle_counts.append(
            count_wide_shuffles(arranged_df._jdf.queryExecution().executedPlan())
        )
        return arranged_df

    monkeypatch.setattr(Layout, "arrange", arrange_spy)
    return shuffle_counts


def test_range_partitions_are_balanced_and_ordered_despite_nulls_and_skew(spark):
    df = spark.range(20_000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -id ELSE 7 END AS value"
    )
    partitioner = RangePartitioner(
        df, [F.col("value"), F.col("id")], rows_per_range=1000
    )
    numbered_df = partitioner.numbered(df)
    joined_df = partitioner.join(
        numbered_df, numbered_df.select("id", "value", RANGE_COLUMN), ["id", "value"]
    )
    partition_ids = [
        partition_id
        for *_, partition_id in to_sorted_tuples(
            joined_df.selectExpr("nvl(value, -1e9)", "id", "spark_partition_id()")
        )
    ]
    assert len(partition_ids) == 20_000 and partition_ids == sorted(partition_ids)
    assert max(map(partition_ids.count, set(partition_ids))) < 1500


def test_full_build_clusters_each_table_in_one_wide_shuffle(
    spark, lake, wide_shuffles, tmp_path
):
    warehouse = Warehouse(Sources(spark, lake), str(tmp_path))
    warehouse.update_enriched(RUN_TIME)
    warehouse.update_classified(RUN_TIME)
    assert wide_shuffles == [1, 1]
    for table, layout in ("enriched", ENRICHED_LAYOUT), (
        "classified",
        CLASSIFIED_LAYOUT,
    ):
        rows_by_file = sorted(
            list(
                zip(
                    *pq.read_table(path, columns=list(layout.cluster_by))
                    .to_pydict()
                    .values()
                )
            )
            for path in tmp_path.glob(f"{table}/*/*.parquet")
        )
        rows = [row for file_rows in rows_by_file for row in file_rows]
        assert len(rows_by_file) > 3 and len(rows) == 400 and rows == sorted(rows)


def test_rebuild_packs_strings_into_one_column_for_wide_shuffles(
    spark, configure, lake, monkeypatch, tmp_path
):
    def count_shuffled_string_columns(node) -> list[int]:
        children = node.children()
        node_counts = (
            [node.schema().catalogString().count(":string")]
            if node.nodeName() == "Exchange"
            else []
        )
        node_counts = node_counts if node.output().size() > 30 else []
        return node_counts + [
            count
            for index in range(children.size())
            for count in count_shuffled_string_columns(children.apply(index))
        ]

    def arrange_spy(layout, df, **options):
        string_column_counts.extend(
            count_shuffled_string_columns(df._jdf.queryExecution().executedPlan())
        )
        return original_arrange(layout, df, **options)

    configure({"spark.sql.adaptive.enabled": "false"})
    original_arrange = Layout.arrange
    string_column_counts = []
    monkeypatch.setattr(Layout, "arrange", arrange_spy)
    Warehouse(Sources(spark, lake), str(tmp_path)).rebuild(RUN_TIME)
    assert string_column_counts == [1, 1]


def test_partitioned_write_shuffles_wide_rows_once(spark, lake, wide_shuffles):
    partitions_df = partitioned_clustered_write(spark, lake)
    assert wide_shuffles == [1]
    assert to_sorted_tuples(partitions_df.selectExpr("count(*)", "sum(row_count)")) == [
        (2, 400)
    ]
