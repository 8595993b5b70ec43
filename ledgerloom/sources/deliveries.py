"""Ingest a source table from JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.strict_json import parse_object
from ledgerloom.session import get_parquet_codec, apply_conf_defaults
from ledgerloom.sources.schemas import TABLE_SCHEMAS, get_schema_ddl


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as one row per ``line``, with its ``source_file``."""
    return (
        apply_conf_defaults(spark)
        .read.text(path)
        .selectExpr("value AS line", "_metadata.file_path AS source_file")
    )


def parse_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse each line into a row whose ``outcome`` is stored or quarantined.

    A line is stored, with all declared columns of ``table``, if it is a single JSON object whose values
    match the schema. Malformed lines keep only their raw text, in ``broken_line``, and their ``source_file``.
    """
    return lines_df.selectExpr(
        "*", f"{parse_object('line', get_schema_ddl(table))} AS record"
    ).selectExpr(
        *(f"record.{name}" for name in TABLE_SCHEMAS[table]),
        "IF(record IS NULL, line, NULL) AS broken_line",
        "source_file",
        "IF(record IS NULL, 'quarantined', 'stored') AS outcome",
    )


def ingest(lines_df: DataFrame, table: str, output_path: str) -> DataFrame:
    """Parse lines once, into the new folders ``out/outcome=stored`` and ``out/outcome=quarantined``.

    Gives the rows of both as read back. The first can serve as the location of the source table.
    """
    parsed_df = parse_lines(lines_df, table)
    parsed_df.write.parquet(
        output_path,
        partitionBy="outcome",
        compression=get_parquet_codec(lines_df.sparkSession),
    )
    return lines_df.sparkSession.read.schema(parsed_df.schema).parquet(output_path)
