"""Working storage that survives executor loss.

Everything is written under the shared folder set by ``spark.checkpoint.dir``. Results are lazy and
may still read these files, so nothing is deleted here; configure a retention policy on that folder.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_MAX_CONCURRENT_ACTIONS = 16


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint folder, and log it so that the job's output can be found."""
    path = f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    log.info("writing to %s", path)
    return path


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet to compute them once and truncate their lineage.

    Unlike an RDD checkpoint, Parquet supports column pruning and gives the planner the accurate
    size statistics it needs to choose a broadcast join.
    """
    return store(
        rows, f"{get_checkpoint_folder(rows.sparkSession)}/steps/{uuid.uuid4().hex}"
    )


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same Spark job."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(f"count_if({condition}) AS met"))
    )
    return materialized_df, observation.get["met"]


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that the cluster is not idle between them."""
    if len(actions) < 2:
        return [action() for action in actions]
    spark = SparkSession.active()
    with ThreadPoolExecutor(min(len(actions), _MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
