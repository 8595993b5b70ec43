"""Tests for the Parquet settings that reduce the cost of writing wide tables."""

import pyarrow.parquet as pq

from ledgerloom.plans.ledger.warehouse import Warehouse
from ledgerloom.plans.run_times import RUN_TIME
from ledgerloom.sources.stored import StoredTable
from ledgerloom.sources.tables import Sources
from tests.support import to_sorted_tuples, write_tables


def test_high_cardinality_column_is_not_dictionary_encoded(spark, configure, tmp_path):
    configure({"spark.sql.parquet.compression.codec": "uncompressed"})
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "md5(string(id % 5000)) AS many", "string(id % 3) AS few"
    )
    table = StoredTable(spark, str(tmp_path))
    table.replace(df)
    (path,) = tmp_path.glob("*/*.parquet")
    row_group = pq.read_metadata(path).row_group(0)
    assert [row_group.column(index).has_dictionary_page for index in (0, 1)] == [
        False,
        True,
    ]
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(df)


def test_rebuild_uses_small_reader_batch_size_unless_configured(
    spark, monkeypatch, tmp_path
):
    session = spark.newSession()
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = []
    monkeypatch.setattr(
        StoredTable,
        "replace",
        lambda *_, **__: batch_sizes.append(session.conf.get(config_key)),
    )
    warehouse = Warehouse(
        Sources(session, write_tables(tmp_path)), str(tmp_path / "built")
    )
    warehouse.rebuild_enriched(RUN_TIME)
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "999")
    warehouse.rebuild_enriched(RUN_TIME)
    assert batch_sizes == ["256", "999"]
