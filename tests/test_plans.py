"""Tests for the physical plan properties that determine whether jobs scale to large datasets."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.lookup import build_bloom_filter, lookup
from ledgerloom.plans.layout import queries as layout
from ledgerloom.plans.ledger import queries as ledger
from ledgerloom.plans.quality import queries as quality
from ledgerloom.plans.reports import queries as reports
from ledgerloom.sources.stored import KeyedTable
from tests.support import assert_same_rows, get_final_plan, to_sorted_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_skew_join_applies_to_every_chained_lookup(spark, configure):
    configure(
        NO_BROADCAST_CONF
        | {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    df = spark.range(30000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS text"
    )
    min_df, max_df = (
        spark.range(2000).groupBy(F.expr("id % 900 AS key")).agg(agg_func("id"))
        for agg_func in (F.min, F.max)
    )
    result_df = lookup(lookup(df, min_df, ["key"]), max_df, ["key"])
    joined_df = df.join(min_df, "key", "left").join(max_df, "key", "left")
    assert get_final_plan(result_df).count("skew=true") == 2
    assert "skew=true" not in get_final_plan(joined_df)
    assert_same_rows(
        result_df, to_sorted_tuples(joined_df.select(*df.columns, "min(id)", "max(id)"))
    )


def test_lookup_distributes_null_keys_across_partitions(spark, configure):
    configure(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    df = spark.range(8000).selectExpr(
        "id", "IF(id % 10 = 0, id, NULL) AS key", "id % 2 AS kind"
    )
    df = lookup(df, spark.range(2).selectExpr("id AS kind", "id AS label"), ["kind"])
    result_df = lookup(
        df, spark.range(500).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(
            result_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1500


def test_bloom_filter_applies_only_to_batches_within_max_hashes(spark):
    batch_df = spark.range(10).selectExpr("id * 3 AS key")
    lookup_df = spark.range(20)
    assert to_sorted_tuples(
        build_bloom_filter(batch_df, ["key"], max_hashes=10)(lookup_df, "id")
    ) == [(n,) for n in range(0, 20, 3)]
    assert (
        build_bloom_filter(batch_df, ["key"], max_hashes=9)(lookup_df, "id")
        is lookup_df
    )


def test_bloom_filter_broadcast_size_is_bounded(spark):
    batch_df = spark.range(300_000).selectExpr("id * 2 AS key")
    lookup_df = spark.range(20_000)
    filtered_df = build_bloom_filter(batch_df, ["key"])(lookup_df, "id")
    retained_keys = {key for (key,) in to_sorted_tuples(filtered_df)}
    assert retained_keys >= set(range(0, 20_000, 2)) and len(retained_keys) < 10_100
    leaves = (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    assert leaves.last().nodeName() == "BroadcastQueryStage"
    assert int(str(leaves.last().getRuntimeStatistics().rowCount().get())) <= 2**16


def test_narrow_query_prunes_columns_and_partially_deduplicates_before_single_shuffle(
    spark, configure, usual
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_final_plan(ledger.cleared_balance(spark, usual))
    assert (
        "ReadSchema: struct<ledger_id:bigint,transaction_loaded_at:timestamp_ntz,balance:string>"
        in plan
    )
    assert plan.count("Exchange ") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "query", [ledger.enrich_ledger_full, ledger.classify_cleared_full]
)
def test_wide_rows_are_shuffled_once_without_broadcast_joins(
    spark, configure, usual, query
):
    def get_shuffle_widths(node) -> list[int]:
        children = node.children()
        node_widths = [node.output().size()] if node.nodeName() == "Exchange" else []
        return node_widths + [
            width
            for index in range(children.size())
            for width in get_shuffle_widths(children.apply(index))
        ]

    configure(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    shuffle_widths = get_shuffle_widths(
        query(spark, usual)._jdf.queryExecution().executedPlan()
    )
    assert sum(width > 30 for width in shuffle_widths) == 1


@pytest.mark.parametrize(
    "query",
    [
        ledger.classify_cleared_full,
        quality.lookup_fanout_audit,
        layout.layout_candidates,
    ],
)
def test_plan_has_no_forced_broadcasts_cartesian_products_or_python_udfs(
    spark, configure, awkward, query
):
    configure(NO_BROADCAST_CONF)
    assert not re.search(
        "Broadcast|Cartesian|Python|MapInArrow", get_final_plan(query(spark, awkward))
    )


def test_high_water_mark_filter_is_pushed_down_to_upserted_files(
    spark, configure, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    table = KeyedTable(spark, tmp_path, ["id"], marked_by="at")
    for day in (1, 2):
        table.upsert(
            spark.createDataFrame(
                [(day, datetime(2025, 1, day))], "id int, at timestamp_ntz"
            )
        )
    assert (
        get_final_plan(table.read_since(datetime(2024, 12, 31))).count(
            "GreaterThan(at,2024-12-31"
        )
        == 2
    )
    assert get_final_plan(table.read_since(datetime(2025, 1, 1))).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        ledger.card_network_lookup,
        ledger.card_activation,
        ledger.transaction_revenue,
        reports.revenue_by_plan_month,
    ],
)
def test_branches_over_current_rows_share_one_scan_and_shuffle(
    spark, configure, usual, query
):
    configure(NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_final_plan(query(spark, usual))
    assert plan.count("ledger_transactions.parquet") == 1 and "ReusedExchange" in plan


def test_full_classification_deduplicates_ledger_once_for_all_lookups(
    spark, configure, usual
):
    """The final plan scans the ledger once. A separate scan materializes a narrow projection of its current rows."""
    configure(NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_final_plan(ledger.classify_cleared_full(spark, usual))
    assert plan.count("ledger_transactions.parquet") == 1
    assert plan.count("Exchange ") <= 22 and plan.count("SortMergeJoin") <= 9
