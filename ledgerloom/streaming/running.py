"""Helpers for reading source streams and starting streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.session import configured, apply_conf_defaults
from ledgerloom.sources.schemas import get_schema_ddl

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Streaming defaults, applied unless the session overrides them. State can grow with the ledger, so it is
# stored on disk in RocksDB with changelog checkpointing. No job here emits output in a no-data micro-batch.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_source_stream(
    spark: SparkSession, table: str, input_path: str, **options: Any
) -> DataFrame:
    """Stream Parquet files recursively from ``input_path`` using the table's declared schema.

    ``options`` are passed to Spark's file source; use ``maxBytesPerTrigger`` to limit the micro-batch size.
    """
    reader = apply_conf_defaults(spark).readStream.schema(get_schema_ddl(table))
    return reader.options(recursiveFileLookup=True, **options).parquet(input_path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job and its output table. Restarting with the same ``folder`` resumes from the checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read_result: Callable[[], DataFrame]

    def start(self, partitions: int | None = None, **trigger: Any) -> StreamingQuery:
        """Start the query with ``DataStreamWriter.trigger`` arguments; by default, batches run back to back.

        ``partitions`` overrides the session's shuffle partition count, which cannot be changed after
        the job's first start.
        """
        session_conf = self.spark.conf.getAll
        settings = {
            name: value
            for name, value in STREAM_SETTINGS.items()
            if name not in session_conf
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = self.writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
        # A query copies the session config when it starts, so the original values can be restored immediately.
        with configured(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()
