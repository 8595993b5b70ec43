"""Tests for directory tree I/O, CSV sheets and JSON Lines ingestion. The malformed lines and bytes are synthetic."""

from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from ledgerloom.sources.deliveries import ingest, read_lines
from ledgerloom.sources.files import (
    read_sheet,
    read_tree,
    concat_sorted_fragments,
    write_tree,
)
from ledgerloom.sources.tables import Sources
from ledgerloom.workspace import new_output_path, get_checkpoint_folder
from tests.support import read_text_files, rows_moved, to_sorted_tuples


def test_directory_tree_round_trip(spark, tmp_path):
    root = tmp_path / "a b%41é"
    texts = {
        "m.sql": "select '🙂'\r\n",
        "x y/%20+/Schema.YAML": "a: 1",
        "x y/é.SQL": "\n",
        "_empty/schema.yml": "",
    }
    assert (
        write_tree(
            spark.createDataFrame(list(texts.items()), "file_path string, text string"),
            root,
        )
        == 4
    )
    assert read_text_files(root) == texts
    (root / "notes.md").write_text("not a model")
    (root / "latin.sql").write_bytes(b"caf\xe9")
    assert dict(to_sorted_tuples(read_tree(spark, root))) == texts | {"latin.sql": None}


def test_fragments_are_concatenated_in_order_across_batches(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    fragments_df = spark.range(99, -1, -1).selectExpr(
        "IF(id % 10 = 0, 'b', 'a') AS file_path", "id", "id || ' ' AS text"
    )
    write_tree(fragments_df, tmp_path, ["id"])
    assert read_text_files(tmp_path)["a"].split() == [
        str(n) for n in range(100) if n % 10
    ]


def test_large_file_sort_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    fragments_df = spark.range(8000).selectExpr(
        "'one' AS file_path", "id", "'x' AS text"
    )
    sizes = [
        len(part.text)
        for part in concat_sorted_fragments(fragments_df, ["id"]).collect()
    ]
    assert sum(sizes) == 8000 and len(sizes) == 8 and max(sizes) < 2000


def test_directory_listing_runs_on_executors(spark, tmp_path):
    for index in range(40):
        (tmp_path / f"{index % 8}/{index}").mkdir(parents=True)
        (tmp_path / f"{index % 8}/{index}/model.sql").write_text("select 1")
    with rows_moved(spark) as listing_metrics:
        files_df = read_tree(spark, tmp_path)
    assert listing_metrics.written == 8 + 40 + 40 and files_df.count() == 40


def test_write_tree_prevents_path_traversal_and_overwrites(spark, tmp_path):
    fragments_df = spark.createDataFrame(
        [("../up", "1"), ("/rooted", "2")], "file_path string, text string"
    )
    write_tree(fragments_df, tmp_path / "out")
    assert read_text_files(tmp_path) == {"out/%2E%2E/up": "1", "out/rooted": "2"}
    with pytest.raises(FileExistsError):
        write_tree(fragments_df, tmp_path / "out")


def test_read_sheet_preserves_row_order(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        'table_name,database,schema,note\nb,D,S,"two\nlines"\n"a,""1""",D,,\n'
    )
    assert to_sorted_tuples(read_sheet(spark, tmp_path / "sheet.csv", "inventory")) == [
        (1, "inventory", "D", "S", "b", None, None),
        (2, "inventory", "D", None, 'a,"1"', None, None),
    ]


def test_malformed_lines_are_quarantined_with_raw_text_and_source_file(spark, tmp_path):
    valid_line = '{"ledger_id":1,"amount_amount":9999999999999999.99,"mcc":"","synced_at":"2024-03-10T02:30:00.000001"}'
    malformed_lines = [
        valid_line[:-1],
        valid_line + valid_line,
        valid_line.replace('"', "'"),
        '{"ledger_id":"one"}',
        f"[{valid_line}]",
        "null",
        "",
    ]
    malformed_lines += [
        valid_line + suffix
        for suffix in (',"mcc":"5411"', ",{}", "]}", '],"x":[1', ',{"_seal":0}]}')
    ]
    (tmp_path / "monday.jsonl").write_text(
        "\n".join([valid_line, *malformed_lines, valid_line])
    )
    result_df = ingest(
        read_lines(spark, str(tmp_path / "monday.jsonl")),
        "ledger_transactions",
        str(tmp_path / "out"),
    )

    quarantined_rows = result_df.filter("outcome = 'quarantined'").collect()
    assert sorted(row.broken_line for row in quarantined_rows) == sorted(
        malformed_lines
    )
    assert all(
        row.ledger_id is None and row.source_file.endswith("monday.jsonl")
        for row in quarantined_rows
    )
    ledger_df = Sources(
        spark, "", {"ledger_transactions": str(tmp_path / "out/outcome=stored")}
    )["ledger_transactions"]
    assert to_sorted_tuples(
        ledger_df.select("ledger_id", "amount_amount", "mcc", "issuer", "synced_at")
    ) == 2 * [
        (
            1,
            Decimal("9999999999999999.99"),
            "",
            None,
            datetime(2024, 3, 10, 2, 30, 0, 1),
        )
    ]


def test_output_paths_are_under_session_checkpoint_dir(spark):
    assert new_output_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_folder(spark)
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
