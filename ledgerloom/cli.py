"""Run the ledger and catalog jobs. Paths may be on any file system that Spark can reach."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.ddl import DEFAULT_POLICIES
from ledgerloom.operators.columns import union_all
from ledgerloom.plans.catalog import jobs as catalog_jobs
from ledgerloom.plans.catalog import queries as catalog
from ledgerloom.plans.catalog.access import write_audience_tables, get_required_policies
from ledgerloom.plans.catalog.documents import (
    parse_catalog_documents,
    parse_single_document,
)
from ledgerloom.plans.catalog.project import Project
from ledgerloom.plans.layout import queries as layout
from ledgerloom.plans.layout.assign import (
    assign_layouts,
    summarize_plan,
    write_tables_with_layout,
    write_updated_models,
)
from ledgerloom.plans.layout.migration import migrate_project
from ledgerloom.plans.learning import queries as learning
from ledgerloom.plans.ledger import queries as ledger
from ledgerloom.plans.ledger.refresh import MODELS, refresh
from ledgerloom.plans.quality import queries as quality
from ledgerloom.plans.quality.declared import run_declared_checks
from ledgerloom.plans.reports import queries as reports
from ledgerloom.session import build_session
from ledgerloom.sources.deliveries import ingest, read_lines
from ledgerloom.sources.files import ANY_SUFFIX, read_sheet, read_text, read_tree
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.schemas import TABLE_SCHEMAS, get_schema_ddl
from ledgerloom.sources.stored import GRAINS
from ledgerloom.sources.tables import Environment, SourceError, Sources
from ledgerloom.streaming import jobs as stream_jobs
from ledgerloom.streaming import queries as streams
from ledgerloom.streaming.running import read_source_stream
from ledgerloom.workspace import materialize

_CATALOG_JOBS = {
    "generate-from-ddl": catalog_jobs.generate_from_ddl,
    "generate-from-information-schema": catalog_jobs.generate_from_information_schema,
    "append-columns": catalog_jobs.append_columns,
    "sync": catalog_jobs.sync,
    "sync-and-tidy": lambda project, output_dir: catalog_jobs.sync(
        project, output_dir, tidy=True
    ),
    "cover-inventory": catalog_jobs.cover_inventory,
}

# Maps each streaming job to its builder and the option it requires in addition to the ledger, if any.
_STREAM_JOBS = {
    "enrich": (stream_jobs.enrich_arrivals, "sources"),
    "classify": (stream_jobs.classify_arrivals, "sources"),
    "balances": (stream_jobs.track_balances, None),
    "load-checks": (stream_jobs.watch_loads, None),
    "daily-totals": (stream_jobs.net_daily_amounts, None),
    "clearing-match": (stream_jobs.match_clearings, "clearings"),
}

# Parameters accepted by some built-in queries, mapped to their CLI flag, type and help text.
_QUERY_OPTIONS = {
    "out": ("--products", str, "where the query stores its tables and documents"),
    "rules_csv": ("--rules", str, "a CSV file of keyword rules"),
    "document": ("--document", str, "a YAML file of declared checks"),
    "environment": ("--env", str, "the environment's name"),
    "run_time": ("--run-time", datetime.fromisoformat, "in UTC"),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        if getattr(options, "out", None) and Folder(spark, options.out).exists():
            raise FileExistsError(f"{options.out} exists already")
        options.run(spark, options)
    except (SourceError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"ledgerloom: {error}") from None


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the sources, update the enriched, classified and published tables, and test them."""
    environment = Environment(
        options.env, options.sources, options.warehouse, dict(options.location)
    )
    refresh_kwargs = {
        name: getattr(options, name) for name in ("stop_after", "backfill", "rebuild")
    }
    refresh(spark, environment, options.run_time, **refresh_kwargs)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest JSON Lines files into Parquet and quarantine malformed records."""
    ingest(read_lines(spark, options.files), options.table, options.out).groupBy(
        "outcome"
    ).count().show()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from incoming Parquet files."""
    build_job, required_option = _STREAM_JOBS[options.job]
    if required_option and getattr(options, required_option) is None:
        raise SourceError(f"{options.job} needs --{required_option}")
    inputs = [read_source_stream(spark, "ledger_transactions", options.ledger)]
    if required_option == "sources":
        inputs.append(Sources(spark, options.sources))
    elif required_option == "clearings":
        inputs.append(read_source_stream(spark, "card_clearings", options.clearings))
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    build_job(*inputs, options.folder).start(**trigger).awaitTermination()


def _catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write new or updated catalog documents, with reports, to a new folder."""
    if options.project:
        files_df = read_tree(spark, options.project)
    elif options.job.startswith("generate"):
        files_df = spark.createDataFrame([], get_schema_ddl("project_files"))
    else:
        raise SourceError(f"{options.job} needs --project")
    _CATALOG_JOBS[options.job](_load_project(spark, options, files_df), options.out)


def _layout(spark: SparkSession, options: argparse.Namespace) -> None:
    """Choose partition and cluster layouts, and write the plan, the updated SQL and any tables to a new folder."""
    requests_df = read_sheet(spark, options.requests, "layout")
    plan = assign_layouts(read_tree(spark, options.project), requests_df, options.out)
    write_updated_models(plan, options.out)
    if options.table:
        partitions_df = write_tables_with_layout(
            plan, _tables(spark, options), f"{options.out}/tables", options.grain
        )
        partitions_df.write.parquet(f"{options.out}/partitions")
    summarize_plan(plan).show()


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a full project with its catalog synced and layouts added, and report which models can be migrated."""
    files_df = materialize(read_tree(spark, options.project, ANY_SUFFIX))
    project = _load_project(
        spark, options, files_df, read_sheet(spark, options.requests, "layout")
    )
    migrate_project(project, options.env, options.out).groupBy("status").count().show()


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the tests and freshness checks declared in a project's documents against Parquet tables."""
    documents_df = materialize(
        parse_catalog_documents(read_tree(spark, options.project))
    )
    report_df = run_declared_checks(
        documents_df, _tables(spark, options), options.run_time, options.loaded_at
    )
    report_df.write.parquet(options.out)


def _share(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a copy of a table for each audience, dropping the columns it has not been granted access to."""
    policies = get_required_policies(
        parse_single_document(spark, read_text(spark, options.document)), options.model
    )
    grants = {
        audience: granted_policies.split(",")
        for audience, granted_policies in options.grant
    }
    write_audience_tables(
        spark.read.parquet(options.rows), policies, grants, options.out
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query over a folder of source tables."""
    query = _discover_queries()[options.name]
    query_kwargs = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(options, f"query_{name}")) is not None
    }
    if unsupported := [
        _QUERY_OPTIONS[name][0]
        for name in query_kwargs
        if name not in inspect.signature(query).parameters
    ]:
        raise SourceError(f"{options.name} takes no {', '.join(unsupported)}")
    result_df = query(spark, options.sources, **query_kwargs)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show()


def _load_project(
    spark: SparkSession,
    options: argparse.Namespace,
    files_df: DataFrame,
    *extra_sheets: DataFrame,
) -> Project:
    tables_df = Sources(spark, "", {"warehouse_tables": options.tables})[
        "warehouse_tables"
    ]
    sheets_df = union_all(
        [read_sheet(spark, options.inventory, "inventory"), *extra_sheets]
    )
    return Project(
        files_df, sheets_df, tables_df, dict(options.policy) or DEFAULT_POLICIES
    )


def _tables(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in options.table}


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (ledger, quality, reports, streams, catalog, layout, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    key_value_kwargs = {"type": _pair, "action": "append", "default": []}
    run_time_kwargs = {
        "type": datetime.fromisoformat,
        "default": datetime.now(timezone.utc),
        "help": "in UTC; by default now",
    }

    def add_definition_args(add_arg: Callable) -> None:
        add_arg(
            "--inventory",
            required=True,
            help="a CSV file with database, schema and table_name",
        )
        add_arg(
            "--tables",
            required=True,
            help="the warehouse's table definitions, as Parquet",
        )
        add_arg(
            "--policy",
            metavar="TAG=ID",
            help="the policy of a tag value; earlier ones win",
            **key_value_kwargs,
        )

    add_arg = add_command("refresh", _refresh)
    add_arg(
        "--env",
        required=True,
        help="the environment's name, which replaces {env} in all paths",
    )
    add_arg("--sources", required=True, help="the folder of the source tables")
    add_arg(
        "--location",
        metavar="TABLE=PATH",
        help="a source table that lies elsewhere",
        **key_value_kwargs,
    )
    add_arg("--warehouse", required=True, help="the folder of the built tables")
    add_arg("--run-time", **run_time_kwargs)
    add_arg(
        "--backfill",
        action="store_true",
        help="also load the rows that earlier runs missed for being late",
    )
    add_arg(
        "--rebuild",
        action="store_true",
        help="replace the tables from all history, after a change of rules",
    )
    add_arg("--stop-after", choices=MODELS, help="the last model to update")

    add_arg = add_command("ingest", _ingest)
    add_arg("--files", required=True, help="a file, folder or pattern")
    add_arg(
        "--table",
        choices=TABLE_SCHEMAS,
        default="ledger_transactions",
        metavar="TABLE",
        help="by default the ledger",
    )
    add_arg("--out", required=True, help="a new folder")

    add_arg = add_command("stream", _stream)
    add_arg("job", choices=_STREAM_JOBS)
    add_arg("--ledger", required=True, help="the folder in which ledger files arrive")
    add_arg("--clearings", help="the folder in which card clearing files arrive")
    add_arg("--sources", help="the folder of the lookup tables")
    add_arg(
        "--folder", required=True, help="where the job keeps its table and checkpoint"
    )
    add_arg(
        "--every",
        help="a batch interval such as '5 minutes'; without it, catch up and end",
    )

    add_arg = add_command("catalog", _catalog)
    add_arg("job", choices=_CATALOG_JOBS)
    add_arg("--project", help="the folder tree of models and catalog documents")
    add_definition_args(add_arg)
    add_arg("--out", required=True, help="a new folder")

    add_arg = add_command("layout", _layout)
    add_arg(
        "--project",
        required=True,
        help="the folder tree of models and catalog documents",
    )
    add_arg(
        "--requests",
        required=True,
        help="a CSV file with partition_by_column and clustered_by_column",
    )
    add_arg(
        "--table",
        metavar="MODEL=PATH",
        help="a model's rows, to be stored in its layout",
        **key_value_kwargs,
    )
    add_arg(
        "--grain",
        choices=GRAINS,
        default="day",
        help="the time span of a stored partition",
    )
    add_arg("--out", required=True, help="a new folder")

    add_arg = add_command("migrate", _migrate)
    add_arg("--project", required=True, help="the project's folder tree")
    add_definition_args(add_arg)
    add_arg(
        "--requests",
        required=True,
        help="a CSV file with partition_by_column and clustered_by_column",
    )
    add_arg("--env", required=True, help="the environment in which sources are located")
    add_arg("--out", required=True, help="a new folder")

    add_arg = add_command("share", _share)
    add_arg("--rows", required=True, help="the table, as Parquet")
    add_arg(
        "--document",
        required=True,
        help="the YAML file that gives its columns their policies",
    )
    add_arg("--model", required=True, help="its name in that document")
    add_arg(
        "--grant",
        required=True,
        metavar="AUDIENCE=POLICY,...",
        help="an audience and its policies",
        **key_value_kwargs,
    )
    add_arg("--out", required=True, help="a new folder")

    add_arg = add_command("check", _check)
    add_arg(
        "--project",
        required=True,
        help="the folder tree of models and catalog documents",
    )
    add_arg(
        "--table",
        required=True,
        metavar="NAME=PATH",
        help="a model or source table to check",
        **key_value_kwargs,
    )
    add_arg(
        "--loaded-at",
        default="loaded_at",
        help="the column by which daily volumes are counted",
    )
    add_arg("--run-time", **run_time_kwargs)
    add_arg("--out", required=True, help="a new folder")

    add_arg = add_command("query", _query)
    add_arg(
        "name",
        choices=sorted(_discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_arg("--sources", required=True, help="the folder of the source tables")
    add_arg(
        "--out",
        help="a new folder for the result; without it, the first rows are shown",
    )
    for name, (flag, arg_type, help_text) in _QUERY_OPTIONS.items():
        add_arg(
            flag,
            dest=f"query_{name}",
            metavar=flag[2:].upper(),
            type=arg_type,
            help=help_text,
        )
    return parser
