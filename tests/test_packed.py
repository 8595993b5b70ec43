"""Tests that packing and unpacking string columns is lossless."""

from itertools import product

from ledgerloom.operators.packed import apply_with_packed_strings
from tests.support import to_sorted_tuples


def test_packing_round_trips_arbitrary_strings(spark):
    # Synthetic values, including the packing format's own marker bytes and invalid UTF-8.
    values = [
        None,
        b"",
        b" ",
        b"a,b\n",
        "é😀".encode(),
        b"\x00",
        b"\x1e",
        b"\x1f",
        b"a\x1fb",
        b"\xff",
        b"\xc3",
        b"\xa9",
    ]
    rows = [
        (row_id, *triple) for row_id, triple in enumerate(product(values, repeat=3))
    ]
    df = spark.createDataFrame(rows, "id int, a binary, b binary, c binary").selectExpr(
        "string(a) AS a", "id", "string(b) AS `b.b`", "string(c) AS c"
    )
    result_df = apply_with_packed_strings(
        df,
        lambda packed_df: packed_df.repartition(3).selectExpr("*", "-id AS added"),
        first=["c", "z"],
    )
    assert result_df.dtypes == [*df.dtypes, ("added", "int")]
    hex_exprs = "id", "hex(a)", "hex(`b.b`)", "hex(c)"
    assert to_sorted_tuples(result_df.selectExpr(*hex_exprs)) == to_sorted_tuples(
        df.selectExpr(*hex_exprs)
    )


def test_packing_handles_dataframe_without_string_columns(spark):
    assert to_sorted_tuples(
        apply_with_packed_strings(spark.range(3), lambda df: df.filter("id > 0"))
    ) == [(1,), (2,)]
