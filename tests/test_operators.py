"""Tests for the generic operators against brute-force implementations, using random data with key skew."""

import random
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom import workspace
from ledgerloom.operators import graph
from ledgerloom.operators.checks import (
    FreshnessThresholds,
    NotNull,
    VolumeAnomalyCheck,
    Unique,
    run_checks,
)
from ledgerloom.operators.ordered import with_preceding_max, with_row_number, with_lag
from ledgerloom.operators.parity import compare_tables
from ledgerloom.operators.periods import point_in_time_join
from ledgerloom.operators.spelling import fuzzy_join
from tests.brute_force import edit_distance
from tests.support import assert_same_rows, rows_moved, to_sorted_tuples


@pytest.mark.parametrize("list_limit", [0, 20, 1000])
def test_point_in_time_join_strategies_match_brute_force(spark, list_limit):
    rng = random.Random(1)
    timestamps = [
        datetime(1970, 1, 1)
        + timedelta(microseconds=sign * 16**power * factor + offset)
        for sign, power, factor, offset in product(
            (-1, 1), (0, 1, 2, 7, 12), (1, 3, 15), (-1, 0, 1)
        )
    ] + [datetime(1, 1, 2), datetime(9999, 12, 30), *[None] * 9]
    periods = [
        (
            rng.choice([1, 1, 1, 2, 3, 4]),
            rng.choice(timestamps),
            rng.choice(timestamps),
            n,
        )
        for n in range(200)
    ]
    rows = list(product([1, 2, 3, 5, None], timestamps))

    result_df = point_in_time_join(
        spark.createDataFrame(rows, "owner int, moment timestamp_ntz"),
        spark.createDataFrame(
            periods, "owner int, since timestamp_ntz, until timestamp_ntz, id int"
        ),
        key="owner",
        at="moment",
        start="since",
        end="until",
        tie_break="id",
        list_limit=list_limit,
    )
    expected = []
    for owner, event_time in rows:
        active_periods = [
            (start, period_id)
            for key, start, end, period_id in periods
            if key == owner
            and start
            and event_time
            and start < event_time
            and (end is None or event_time < end)
        ]
        expected.append(
            (
                owner,
                event_time,
                max(active_periods)[1] if active_periods else None,
                len(active_periods),
            )
        )
    assert_same_rows(
        result_df.select("owner", "moment", "period.id", "period_count"), expected
    )


@pytest.fixture
def series(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaaabcd"), rng.randrange(300), n, rng.randrange(n + 1))
        for n in range(900)
    ]
    return spark.createDataFrame(
        [*rows, ("alone", 0, 900, 0)], "key string, time int, id int, value int"
    )


def test_lag_matches_window_across_blocks(series):
    result_df = with_lag(series, ["key"], ["time", "id"], ["id"])
    expected_df = series.select(
        "id", F.lag("id").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert_same_rows(
        result_df.select("id", "previous.id"), to_sorted_tuples(expected_df)
    )


def test_lag_distributes_single_key_and_timestamp_across_partitions(series):
    result_df = with_lag(
        series.selectExpr("'a' AS key", "0 AS time", "id"),
        ["key"],
        ["time", "id"],
        ["id"],
    )
    assert (
        max(
            size
            for _, size in to_sorted_tuples(
                result_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 150
    )


def test_preceding_max_matches_window_across_blocks(series):
    result_df = with_preceding_max(
        series, ["key"], ["time", "id"], F.col("value"), "top"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        result_df.select("id", "top"),
        to_sorted_tuples(series.select("id", F.max("value").over(preceding_window))),
    )


@pytest.mark.parametrize("key", [[], ["key"]])
def test_row_number_matches_window_across_blocks(series, key):
    expected_df = series.select(
        "id", F.row_number().over(Window.partitionBy(*key).orderBy("time", "id"))
    )
    assert_same_rows(
        with_row_number(series, key, ["time", "id"], "place").select("id", "place"),
        to_sorted_tuples(expected_df),
    )


@pytest.fixture
def passes(monkeypatch):
    """Record each DataFrame that a graph operator materializes."""
    materialized_dfs = []
    materialize = workspace.materialize
    monkeypatch.setattr(
        workspace,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    return materialized_dfs


def test_find_roots_resolves_long_chains_and_cycles_in_few_passes(spark, passes):
    parents = {0: None, 2000: 9999, 2001: 2000, 3000: 3000, 4100: 4000}
    parents |= {n: n - 1 for n in range(1, 1001)} | {
        4000 + n: 4000 + (n + 1) % 37 for n in range(37)
    }
    expected = [(n, "rooted", 0, n) for n in range(1, 1001)]
    expected += [(2000, "dangling", 2000, 0), (2001, "dangling", 2000, 1)]
    expected += [(n, "loop", None, None) for n in parents if n >= 3000]
    nodes_df = spark.createDataFrame(list(parents.items()), "node long, parent long")
    assert_same_rows(graph.find_roots(nodes_df), expected)
    assert len(passes) <= 12


@pytest.fixture(scope="module")
def network() -> dict[int, list[int]]:
    """Build a graph with a random DAG, a downstream 300-node chain, and a three-node cycle with one dependent."""
    rng = random.Random(3)
    inputs = {n: rng.sample(range(n), min(n, rng.randrange(4))) for n in range(80)}
    return (
        inputs
        | {n: [n - 1] for n in range(80, 380)}
        | {400: [402, 5], 401: [400], 402: [401], 403: [402, 7]}
    )


def test_compute_max_depths(spark, network, passes):
    depths = {}
    for node in range(380):
        depths[node] = max((depths[parent] + 1 for parent in network[node]), default=0)
    result_df = graph.compute_max_depths(
        spark.createDataFrame(list(network.items()), "node int, inputs array<int>")
    )
    assert_same_rows(result_df, [(node, depths.get(node)) for node in network])
    assert len(passes) < 20


def test_find_nearest_origins(spark, network, passes):
    labels = {1: "d", 2: "c", 5: "b", 30: "a", 79: "e"}
    nearest = frontier = {node: (0, label) for node, label in labels.items()}
    while frontier:
        candidates_by_node = {
            node: [frontier[parent] for parent in network[node] if parent in frontier]
            for node in network
        }
        frontier = {
            node: (min(candidates)[0] + 1, min(candidates)[1])
            for node, candidates in candidates_by_node.items()
            if candidates and node not in nearest
        }
        nearest = nearest | frontier
    rows = [(node, inputs, labels.get(node)) for node, inputs in network.items()]
    result_df = graph.find_nearest_origins(
        spark.createDataFrame(rows, "node int, inputs array<int>, origin string")
    )
    assert_same_rows(result_df, [(node, *best) for node, best in nearest.items()])
    assert len(passes) < 20


def test_find_min_origins(spark, network):
    labels = {1: "d", 2: "c", 5: "b", 30: "a", 79: "e", 401: "0"}
    min_origins = dict(labels)
    for node in [*network, *network]:
        if candidates := [
            min_origins[source]
            for source in (node, *network[node])
            if source in min_origins
        ]:
            min_origins[node] = min(candidates)
    rows = [(node, inputs, labels.get(node)) for node, inputs in network.items()]
    result_df = graph.find_min_origins(
        spark.createDataFrame(rows, "node int, inputs array<int>, origin string")
    )
    assert_same_rows(result_df, list(min_origins.items()))


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(4)
    names = {"".join(rng.choices("ab🙂", k=rng.randrange(10))) for _ in range(160)}
    df = spark.createDataFrame([(1, name) for name in names], "key int, name string")
    result_df = fuzzy_join(df, df, ["key"], "name", max_distance).select(
        "left.name", "right.name", "distance"
    )
    pairs = [(a, b, edit_distance(a, b)) for a, b in product(names, names)]
    assert_same_rows(
        result_df.distinct(), [pair for pair in pairs if pair[2] <= max_distance]
    )


def test_analysis_and_runtime_errors_do_not_block_other_checks(spark):
    rows = [(1, 1, "7"), (1, 2, "n/a"), (None, 3, "7"), (None, 4, "n/a")]
    df = spark.createDataFrame(rows, "id int, age int, mcc string")
    invalid_checks = [
        NotNull("gone"),
        NotNull("age", "mcc = 7"),
        Unique("mcc", "mcc = 7"),
    ]
    results = sorted(
        run_checks(
            "m",
            df,
            [*invalid_checks, NotNull("id", "age > 3"), Unique("id"), Unique("age")],
        )
    )
    assert [result[1:5] for result in results] == [
        ("age", "not_null", None, "error"),
        ("age", "unique", 0, "pass"),
        ("gone", "not_null", None, "error"),
        ("id", "not_null", 1, "fail"),
        ("id", "unique", 1, "fail"),
        ("mcc", "unique", None, "error"),
    ]
    assert (
        "n/a" in results[0].reason
        and results[1].reason is None
        and "gone" in results[2].reason
    )


def test_null_and_volume_checks_share_one_scan(spark):
    df = spark.range(1000).selectExpr(
        "nullif(id % 10, 0) AS a", "id AS b", "DATE '2025-01-01' + int(b % 20) AS at"
    )
    with rows_moved(spark) as metrics:
        results = run_checks(
            "m",
            df,
            [
                NotNull("a"),
                NotNull("a", "b < 50"),
                NotNull("b"),
                VolumeAnomalyCheck("at"),
            ],
        )
    assert [result.failures for result in results] == [
        100,
        5,
        0,
        0,
    ] and metrics.read == 1000


def test_day_without_loads_is_anomalous_unless_baseline_has_zero_variance(spark):
    def find_anomalies(volumes: list[int]) -> list[tuple]:
        loads = [
            (datetime(2025, 1, day),)
            for day, volume in enumerate(volumes, 1)
            for _ in range(volume)
        ]
        df = spark.createDataFrame(loads, "loaded timestamp_ntz")
        return to_sorted_tuples(
            VolumeAnomalyCheck("loaded")
            .scores(df)
            .filter("is_anomaly")
            .select("load_day", "row_count")
        )

    assert find_anomalies([20, 21, 20, 19, 20, 21, 20, 0, 20]) == [
        (date(2025, 1, 8), 0)
    ]
    assert find_anomalies([20, 20, 20, 20, 20, 20, 20, 0, 20]) == []


@pytest.mark.parametrize(
    "age, seconds, status",
    [
        (-0.5, -1, "pass"),
        (86400.9, 86400, "pass"),
        (86401, 86401, "warn"),
        (172801, 172801, "error"),
    ],
)
def test_freshness_thresholds(spark, age, seconds, status):
    now = datetime(2025, 3, 10)
    df = spark.createDataFrame(
        [(now - timedelta(seconds=age),)], "loaded timestamp_ntz"
    )
    assert tuple(FreshnessThresholds("loaded").report("feed", df, now).first())[2:] == (
        seconds,
        status,
    )


def test_compare_tables_handles_nulls_and_numeric_tolerance(spark):
    schema = "id int, number double, text string"
    left_df = spark.createDataFrame(
        [(1, 1.0, None), (2, 1.0, "a"), (3, None, "a"), (4, None, None)], schema
    )
    right_df = spark.createDataFrame(
        [(1, 1.00000001, None), (2, 1.001, "A"), (3, 0.0, "a"), (5, 0.0, "")], schema
    )
    report_df = compare_tables(left_df, right_df, ["id"], ["number", "text"])
    assert to_sorted_tuples(report_df) == [("number", 1, 2, 1, 1), ("text", 2, 1, 1, 1)]
