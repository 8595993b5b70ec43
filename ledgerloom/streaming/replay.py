"""Backfill a streaming job by replaying historical data in a few large batches, in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import epoch_micros
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.tables import Sources
from ledgerloom.streaming.running import StreamJob, read_source_stream
from ledgerloom.workspace import new_output_path

_BYTES_PER_PARTITION = 32 << 20


class StreamReplay:
    """Replays source table rows, unmodified, into one streaming job. Each batch is a folder of files."""

    def __init__(self, sources: Sources, batches: int = 3):
        self.sources = sources
        self.batches = batches
        self._folder = Folder(sources.spark, new_output_path(sources.spark, "replay"))
        self.job_folder = f"{self._folder.path}/job"
        self._tables: list[str] = []

    def feed(
        self, table: str, time_column: str, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Stage a table as roughly equal batches split on ``time_column``, and return a stream that reads them.

        Pass the ``columns`` that the job reads to avoid copying the others.
        """
        spark = self.sources.spark
        root = self._folder.path
        df = self.sources[table].withColumn("_time", epoch_micros(time_column))
        boundaries = df.approxQuantile(
            "_time", [n / self.batches for n in range(1, self.batches)], 0.01
        )
        batch_id = F.expr(
            " + ".join(
                [
                    "0",
                    *(f"IF(_time > {int(boundary)}, 1, 0)" for boundary in boundaries),
                ]
            )
        )
        df.select(*columns, batch_id.alias("batch")).drop("_time").write.parquet(
            f"{root}/waiting/{table}", partitionBy="batch"
        )
        Folder(spark, f"{root}/inbox/{table}").create()
        self._tables.append(table)
        return read_source_stream(spark, table, f"{root}/inbox/{table}")

    def run(self, job: StreamJob) -> DataFrame:
        """Run the job over the staged batches of all tables, one batch at a time, and return its final table.

        Spark cannot adaptively resize streaming state partitions, so their count is derived from the staged data size.
        """
        partitions_by_size = self._folder.size("waiting") // _BYTES_PER_PARTITION
        query = job.start(
            partitions=max(
                partitions_by_size, self.sources.spark.sparkContext.defaultParallelism
            )
        )
        try:
            for batch_id in range(self.batches):
                for batch_path in (
                    f"{table}/batch={batch_id}" for table in self._tables
                ):
                    if self._folder.exists(f"waiting/{batch_path}"):
                        self._folder.rename(
                            f"waiting/{batch_path}", f"inbox/{batch_path}"
                        )
                    elif batch_id == 0:
                        self._deliver_nothing(batch_path)
                query.processAllAvailable()
        finally:
            query.stop()
        return job.read_result()

    def _deliver_nothing(self, batch_path: str) -> None:
        """Write an empty batch so that the job creates its output table even when the source is empty."""
        self.sources[batch_path.split("/")[0]].limit(0).write.parquet(
            f"{self._folder.path}/inbox/{batch_path}"
        )
