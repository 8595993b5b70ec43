"""Tests for writing a table for audiences with different access grants."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans.catalog.access import write_audience_tables
from tests.support import to_sorted_tuples

POLICIES = {"amber": {"amber"}, "red": {"red"}}


@pytest.mark.parametrize(
    "widest, row, passes",
    [(["amber", "red"], (0, 1, 2), 1), (["red"], (0, None, 2), 3)],
)
def test_source_is_evaluated_once_if_an_audience_has_full_access(
    spark, tmp_path, widest, row, passes
):
    evaluation_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_evaluations(value):
        evaluation_count.add(1)
        return value

    source_df = spark.range(0, 1, 1, 1).select(
        count_evaluations("id").alias("open"), F.expr("1 AS amber"), F.expr("2 AS red")
    )
    grants = {"general": [], "analysts": ["amber"], "auditors": widest}
    audience_tables = write_audience_tables(source_df, POLICIES, grants, str(tmp_path))
    assert list(audience_tables) == list(grants)
    assert [to_sorted_tuples(table) for table in audience_tables.values()] == [
        [(0, None, None)],
        [(0, 1, None)],
        [row],
    ]
    assert evaluation_count.value == passes
