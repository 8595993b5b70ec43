"""Check approximate aggregates against exact values, and evaluate trained models on held-out rows."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.ml import PipelineModel

from ledgerloom.operators.classifier import train_and_predict, predict, train
from ledgerloom.plain_sql import build_statement
from ledgerloom.plans.learning import queries as learning
from ledgerloom.plans.learning.features import column_tokens
from ledgerloom.plans.learning.forecast import forecast_volumes
from ledgerloom.plans.reports import queries as reports
from tests.support import assert_same_rows, fetch_sql_records, to_sorted_tuples


def get_expected_split(label: str | None, group_id: int) -> str:
    return "unlabelled" if label is None else "train" if group_id % 5 else "test"


def test_approx_active_accounts_are_within_tolerance(spark, data_dir):
    approx_rows = to_sorted_tuples(reports.approx_active_accounts(spark, data_dir))
    exact_rows = sorted(
        tuple(row.values())
        for row in fetch_sql_records(build_statement("exact_active_accounts"), data_dir)
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.02, abs=1)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    amounts_by_group = {
        tuple(row.values())[:2]: row["amounts"]
        for row in fetch_sql_records(build_statement("sorted_amounts"), data_dir)
    }
    for row in to_sorted_tuples(reports.approx_amount_percentiles(spark, data_dir)):
        amounts = amounts_by_group.pop(row[:2])
        assert row[2] == len(amounts)
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.001 * len(amounts) + 1
                for rank in ranks
            )
    assert not amounts_by_group


def test_category_prediction_outperforms_majority_class_baseline(
    spark, usual, tmp_path
):
    predictions_df = learning.category_prediction(spark, usual, str(tmp_path))
    expected_rows = [
        (
            row["ledger_id"],
            get_expected_split(row["label"], row["transaction_id"]),
            row["label"],
        )
        for row in fetch_sql_records(
            f"SELECT *, lower(category) AS label FROM ({build_statement('flagged_cleared')})",
            usual,
        )
    ]
    assert_same_rows(predictions_df.drop("predicted_category"), expected_rows)

    rows = predictions_df.collect()
    train_label_counts = Counter(row.label for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = sum(row.label == row.predicted_category for row in test_rows) / len(
        test_rows
    )
    assert {row.predicted_category for row in rows} <= set(train_label_counts)
    assert accuracy >= 0.5 + sum(
        row.label == train_label_counts.most_common(1)[0][0] for row in test_rows
    ) / len(test_rows)
    overall_metrics = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "evaluation"))
    )[-1]
    assert overall_metrics == (None, len(test_rows), pytest.approx(accuracy))


def test_train_fits_all_labels_or_raises_above_weight_limit(spark):
    examples_df = spark.range(3000).selectExpr(
        "string(id % 300) AS label", "array('a' || label, 'b' || label) AS tokens"
    )
    assert (
        predict(train(examples_df), examples_df).filter("predicted = label").count()
        == 3000
    )
    with pytest.raises(ValueError, match="over 299 labels"):
        train(examples_df, features=100, max_weights=29_999)


def test_policy_recall_meets_threshold_and_saved_model_scores_new_columns(
    spark, usual, tmp_path
):
    predictions_df = learning.column_policy_prediction(spark, usual, str(tmp_path))
    expected_rows = [
        (
            *tuple(row.values())[:3],
            get_expected_split(row["policy_tag"], row["table_id"]),
            row["policy_tag"],
        )
        for row in fetch_sql_records(build_statement("column_policies"), usual)
    ]
    assert_same_rows(predictions_df.drop("predicted_policy"), expected_rows)
    recall_by_label = {
        label: recall
        for label, _, recall in to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "evaluation"))
        )
    }
    assert min(recall_by_label["policy/amber"], recall_by_label["policy/red"]) >= 0.8

    new_columns_df = spark.createDataFrame(
        [("COURIER_PHONE", "VARCHAR", ""), ("", None, None)],
        "column_name string, data_type string, description string",
    )
    scored_rows = predict(
        PipelineModel.load(str(tmp_path / "model")),
        new_columns_df.withColumn("tokens", column_tokens()),
    ).collect()
    assert (
        scored_rows[0].predicted == "policy/red"
        and scored_rows[1].predicted is not None
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def get_predictions(rows: list[tuple], run_name: str) -> list[tuple]:
        examples_df = spark.createDataFrame(
            rows, "id int, split string, label string, tokens array<string>"
        )
        return to_sorted_tuples(
            train_and_predict(examples_df, str(tmp_path / run_name))
            .select("id", "predicted")
            .distinct()
        )

    test_rows = [(2, "test", "other", ["x"])] * 9
    assert get_predictions([(1, "train", "only", ["y"]), *test_rows], "a") == [
        (1, "only"),
        (2, "only"),
    ]
    assert get_predictions(test_rows, "b") == [(2, None)]


def test_forecast_outperforms_trailing_mean_baseline(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    latest_loads_sql = "SELECT max(transaction_loaded_at)::DATE AS day FROM ledger_transactions GROUP BY ledger_id"
    volumes = Counter(
        row["day"] for row in fetch_sql_records(latest_loads_sql, data_dir)
    )
    days = [date(2025, 4, 1) + timedelta(n) for n in range(91)]
    forecast = to_sorted_tuples(
        learning.load_volume_forecast(spark, data_dir, out=str(tmp_path))
    )
    assert [row[:2] for row in forecast] == [(day, volumes[day]) for day in days]

    forecast_mae = (
        sum(abs(actual - predicted) for _, actual, predicted in forecast) / 91
    )
    baseline_mae = (
        sum(
            abs(
                volumes[day]
                - sum(volumes[day - timedelta(n)] for n in range(1, 15)) / 14
            )
            for day in days
        )
        / 91
    )
    assert forecast_mae <= 0.6 * baseline_mae
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "evaluation")), [(forecast_mae, baseline_mae)]
    )


def test_forecast_has_no_lookahead_bias(spark):
    def get_forecast(load_days: list[date]) -> list[float]:
        loads_df = spark.createDataFrame([(day,) for day in load_days], "load_day date")
        return [
            row[2]
            for row in to_sorted_tuples(
                forecast_volumes(loads_df, date(2024, 12, 30), date(2025, 3, 1))
            )
        ]

    history = [
        date(2025, 1, 1) + timedelta(n) for n in range(70) for _ in range(n % 7 * 3)
    ]
    forecast = get_forecast(history)
    assert all(math.isfinite(value) and value >= 0 for value in forecast)
    assert forecast[-1] == pytest.approx(history.count(date(2025, 3, 1)))
    assert (
        get_forecast(history + [date(2025, 3, 1), date(2025, 3, 2)] * 500) == forecast
    )
