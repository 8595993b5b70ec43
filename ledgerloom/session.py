"""Spark session setup and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning only; these settings never affect results.
DEFAULT_SPARK_CONF = {
    # The JVM does not JIT-compile methods over 8000 bytes. Whole-stage codegen exceeds that limit for
    # a full ledger row or a long keyword list, making per-operator codegen up to twice as fast.
    "spark.sql.codegen.maxFields": "50",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Ledger rows compress well but are expensive to process, so even small batches benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A row can hold an entire document, and Arrow batches sent to Python are copied several times off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Ledger rows are about 15x larger in memory than on disk, and each task sorts its entire input partition.
    "spark.sql.files.maxPartitionBytes": "32m",
}


def apply_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str] = DEFAULT_SPARK_CONF
) -> SparkSession:
    """Apply each setting unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec for persisted tables, defaulting to zstd."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def build_session(
    app_name: str = "ledgerloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with tuned defaults. Master and resources come from ``settings`` or spark-submit."""
    return apply_conf_defaults(
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
