"""End-to-end tests for the CLI."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
import yaml

from ledgerloom.cli import main
from ledgerloom.plans.ledger.warehouse import Warehouse
from ledgerloom.sources.stored import KeyedTable, StoredTable
from ledgerloom.sources.tables import Sources
from tests.support import read_text_files, to_sorted_tuples, write_tables


def run(*arguments) -> None:
    main([str(argument) for argument in arguments])


def make_ledger_version(
    ledger_id: int, status: str, loaded_day: int, synced_day: int
) -> dict:
    return {
        "ledger_id": ledger_id,
        "account_id": 1,
        "issuer": "HOUSE",
        "status": status,
        "value_date_time": datetime(2025, 1, loaded_day),
        "transaction_loaded_at": datetime(2025, 1, loaded_day),
        "synced_at": datetime(2025, 1, synced_day),
    }


def test_refresh_starts_empty_loads_incrementally_and_is_idempotent(spark, tmp_path):
    ledger_rows = [
        make_ledger_version(1, "CLEARED", 3, 3),
        make_ledger_version(1, "REVERSED", 6, 6),
        make_ledger_version(2, "CLEARED", 2, 6),
    ]
    ledger_rows.append(make_ledger_version(3, "CLEARED", 6, 6))
    location_args = (
        "--env",
        "prod",
        "--sources",
        tmp_path / "lake-{env}",
        "--warehouse",
        tmp_path / "built-{env}",
    )
    for day in (1, 4, 7, 7):
        synced_rows = [row for row in ledger_rows if row["synced_at"].day <= day]
        data_dir = write_tables(tmp_path / "lake-prod", ledger_transactions=synced_rows)
        run("refresh", *location_args, "--run-time", f"2025-01-0{day}")

    warehouse = Warehouse(Sources(spark, data_dir), str(tmp_path / "built-prod"))
    assert to_sorted_tuples(
        warehouse.enriched.read().select("ledger_id", "status")
    ) == [(1, "REVERSED"), (3, "CLEARED")]
    assert to_sorted_tuples(
        warehouse.published.read().select("cleared_transaction_id", "inserted_at")
    ) == [
        ("1", datetime(2025, 1, 4)),
        ("3", datetime(2025, 1, 7)),
    ]
    failed_tests_df = (
        StoredTable(spark, f"{warehouse.root}/test_results")
        .read()
        .filter("status != 'pass'")
    )
    assert to_sorted_tuples(failed_tests_df) == [
        ("published", "txn_ref", "not_null", 1, "fail", None)
    ]
    assert (
        StoredTable(spark, f"{warehouse.root}/source_freshness")
        .read()
        .filter("status = 'error'")
        .count()
        == 3
    )

    run("refresh", *location_args, "--run-time", "2025-01-08", "--backfill")
    published_df = warehouse.published.read().selectExpr(
        "cleared_transaction_id", "day(inserted_at)"
    )
    assert to_sorted_tuples(published_df) == [("1", 4), ("2", 8), ("3", 7)]

    run("refresh", *location_args, "--run-time", "2025-01-09", "--rebuild")
    run(
        "refresh",
        *location_args,
        "--run-time",
        "2025-01-10",
        "--stop-after",
        "published",
    )
    published_df = warehouse.published.read().selectExpr(
        "cleared_transaction_id", "day(inserted_at)"
    )
    assert to_sorted_tuples(published_df) == [("2", 9), ("3", 9)]


def test_refresh_reports_all_source_errors_and_writes_nothing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "lake")
    members_path = tmp_path / "lake" / "members.parquet"
    pq.write_table(pq.read_table(members_path).drop_columns("last_name"), members_path)
    location_args = (
        "--sources",
        data_dir,
        "--warehouse",
        tmp_path / "built",
        "--location",
        f"accounts={tmp_path}/{{env}}",
    )
    with pytest.raises(
        SystemExit,
        match="accounts not found at .*/dev; source members lacks columns: last_name",
    ):
        run("refresh", "--env", "dev", *location_args)
    assert not (tmp_path / "built").exists()


def test_catalog_and_layout_commands_run_on_project_directory(spark, tmp_path):
    table = {
        "table_id": 1,
        "database_name": "D",
        "schema_name": "S",
        "table_name": "ORDERS",
    }
    ddl = (
        "create table ORDERS (\n ID NUMBER WITH TAG (T='SECRET') COMMENT 'the key'\n);"
    )
    write_tables(tmp_path / "lake", warehouse_tables=[table | {"ddl": ddl}])
    (tmp_path / "project" / "sales").mkdir(parents=True)
    (tmp_path / "project/sales/schema.yml").write_text("models:\n  - name: orders\n")
    (tmp_path / "project/sales/Orders.sql").write_text(
        "{{ config() }} select id, due_date"
    )
    (tmp_path / "inventory.csv").write_text("database,schema,table_name\nd,s,orders\n")
    (tmp_path / "requests.csv").write_text(
        "partition_by_column,clustered_by_column\ndue_date,\n"
    )

    input_args = (
        "--inventory",
        tmp_path / "inventory.csv",
        "--tables",
        tmp_path / "lake/warehouse_tables.parquet",
    )
    project_args = ("--project", tmp_path / "project")
    run(
        "catalog",
        "sync",
        *input_args,
        *project_args,
        "--policy",
        "secret=p/1",
        "--out",
        tmp_path / "a",
    )
    columns = yaml.safe_load((tmp_path / "a/documents/sales/schema.yml").read_text())[
        "models"
    ][0]["columns"]
    assert columns == [
        {"name": "ID", "description": "the key", "meta": {"policy_tags": "p/1"}}
    ]

    run("catalog", "generate-from-ddl", *input_args, "--out", tmp_path / "b")
    assert list(read_text_files(tmp_path / "b/documents")) == ["D/S/schema.yml"]

    request_args = ("--requests", tmp_path / "requests.csv")
    orders_path = f"{tmp_path}/orders"
    spark.sql("SELECT 7 AS id, DATE '2025-03-09' AS due_date").write.parquet(
        orders_path
    )
    run(
        "layout",
        *project_args,
        *request_args,
        "--table",
        f"Orders={orders_path}",
        "--grain",
        "month",
        "--out",
        tmp_path / "c",
    )
    assert [path.name for path in tmp_path.glob("c/tables/orders/*/part*")] == [
        "partition_month=2025-03-01"
    ]
    config_block = "{{ config(\n    partition_by = {'field': 'due_date', 'data_type': 'DATE'}\n) }}"
    assert read_text_files(tmp_path / "c/models") == {
        "sales/Orders.sql": f"{config_block} select id, due_date"
    }

    (tmp_path / "project/notes.md").write_text("kept")
    run(
        "migrate",
        *project_args,
        *input_args,
        *request_args,
        "--policy",
        "secret=p/1",
        "--env",
        "dev",
        "--out",
        tmp_path / "d",
    )
    changed_files = read_text_files(tmp_path / "a/documents") | read_text_files(
        tmp_path / "c/models"
    )
    assert read_text_files(tmp_path / "d/project") == changed_files | {
        "notes.md": "kept"
    }

    share_args = (
        "--rows",
        orders_path,
        "--document",
        tmp_path / "d/project/sales/schema.yml",
        "--out",
        tmp_path / "e",
    )
    with pytest.raises(SystemExit, match="documents no column of order$"):
        run("share", *share_args, "--model", "order", "--grant", "all=")
    run(
        "share",
        *share_args,
        "--model",
        "ORDERS",
        "--grant",
        "all=",
        "--grant",
        "few=p/0,p/1",
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/e").selectExpr(
            "audience", "id", "day(due_date)"
        )
    ) == [
        ("all", None, 9),
        ("few", 7, 9),
    ]


def test_check_command_runs_declared_tests_and_freshness_checks(spark, tmp_path):
    id_column = {
        "name": "ledger_id",
        "tests": ["unique", {"unique": {"where": "status = 'CLEARED'"}}, "is_prime"],
    }
    mcc_column = {"name": "mcc", "tests": [{"not_null": {"where": "no such ( filter"}}]}
    recency_filter = "synced_at > TIMESTAMP_SUB(CURRENT_TIMESTAMP(), INTERVAL 32 DAY) AND 'now()' LIKE 'n%'"
    mcc_column["tests"] += [
        {"not_null": {"where": recency_filter}},
        {"unique": {"where": "current_date = DATE '2025-02-03'"}},
    ]
    source = {
        "name": "bank",
        "loaded_at_field": "synced_at",
        "tables": [{"name": "LEDGER"}, {"name": "absent"}],
    }
    document = {
        "models": [
            {
                "name": "Ledger",
                "tests": ["monitor.volume_anomalies"],
                "columns": [id_column, mcc_column],
            }
        ],
        "sources": [
            source | {"freshness": {"warn_after": {"count": 6, "period": "hour"}}}
        ],
    }
    (tmp_path / "project").mkdir()
    (tmp_path / "project/schema.yml").write_text(yaml.safe_dump(document))
    write_tables(
        tmp_path / "lake",
        ledger_transactions=[
            make_ledger_version(1, "PENDING", 2, 2),
            make_ledger_version(1, "CLEARED", 3, 3),
        ],
    )
    table_args = (
        "--table",
        f"ledger={tmp_path}/lake/ledger_transactions.parquet",
        "--loaded-at",
        "synced_at",
    )
    run(
        "check",
        "--project",
        tmp_path / "project",
        *table_args,
        "--run-time",
        "2025-02-03",
        "--out",
        tmp_path / "out",
    )

    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")).drop("table_name", "reason")
    ) == [
        ("", "volume_anomalies", 0, "pass"),
        ("ledger_id", "is_prime", None, "error"),
        ("ledger_id", "unique", 0, "pass"),
        ("ledger_id", "unique", 1, "fail"),
        ("mcc", "not_null", 1, "fail"),
        ("mcc", "not_null", None, "error"),
        ("mcc", "unique", 0, "pass"),
        ("synced_at", "freshness", None, "warn"),
    ]


def test_stream_and_query(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "lake", ledger_transactions=[make_ledger_version(1, "CLEARED", 3, 3)]
    )
    (tmp_path / "inbox").mkdir()
    shutil.copy(tmp_path / "lake/ledger_transactions.parquet", tmp_path / "inbox")
    run(
        "stream",
        "balances",
        "--ledger",
        tmp_path / "inbox",
        "--folder",
        tmp_path / "job",
    )
    balances_df = KeyedTable(spark, tmp_path / "job/table", ["account_id"]).read()
    assert to_sorted_tuples(balances_df.select("account_id", "is_overdrawn")) == [
        (1, False)
    ]

    run(
        "query",
        "transaction_category",
        "--sources",
        data_dir,
        "--out",
        tmp_path / "result",
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "result"))) == [
        (1, "Other")
    ]
    with pytest.raises(SystemExit, match="exists already"):
        run("query", "cashback", "--sources", data_dir, "--out", tmp_path / "result")


def test_query_specific_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "lake",
        ledger_transactions=[make_ledger_version(1, "CLEARED", 3, 3) | {"mcc": "5812"}],
    )
    (tmp_path / "rules.csv").write_text(
        "flag,priority,mode,term,value\nfood,1,mcc,5812,9\n"
    )
    rule_args = ("--sources", data_dir, "--rules", tmp_path / "rules.csv")
    run("query", "custom_rule_pack", *rule_args, "--out", tmp_path / "flags")
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "flags"))) == [
        (1, "food", 1, 9)
    ]
    with pytest.raises(SystemExit, match="cashback takes no --rules"):
        run("query", "cashback", *rule_args)
    run(
        "query",
        "partitioned_clustered_write",
        "--sources",
        data_dir,
        "--products",
        tmp_path / "table",
    )
    assert StoredTable(spark, tmp_path / "table").read().count() == 1
