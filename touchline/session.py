"""Spark session helpers and library configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SLICE_ROWS_KEY = "spark.touchline.sliceRows"
BATCH_BYTES_KEY = "spark.touchline.batchBytes"
BROKERS_KEY = "spark.touchline.brokers"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count, allowing for dynamically allocated executors that have not started yet."""
    sc = spark.sparkContext
    min_parallelism = (
        1
        if sc.master.startswith("local")
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(sc.defaultParallelism, min_parallelism)


def slice_rows(spark: SparkSession) -> int:
    """Return the approximate number of rows per slice when splitting a skewed key."""
    return int(spark.conf.get(SLICE_ROWS_KEY, "250000"))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of file input per micro-batch. Defaults to 32 MiB per core."""
    return int(
        spark.conf.get(BATCH_BYTES_KEY, str(get_parallelism(spark) * 32 * 2**20))
    )


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> dict[str, object]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def listing_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings to list many paths with one task per core instead of Spark's default of one per path."""
    return filter_unset_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
                spark
            )
        },
    )


def small_file_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings to list many small files and pack them by size instead of Spark's default of 32 per task."""
    packing_settings = {
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.files.maxPartitionBytes": "12m",
    }
    return listing_settings(spark) | filter_unset_settings(spark, packing_settings)


def cpu_intensive_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings that preserve parallelism for CPU-intensive work after a small shuffle."""
    return filter_unset_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply ``settings`` within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone ``spark`` with additional ``settings``, for work that continues after the caller returns."""
    session = spark.newSession()
    for key, value in (
        *(spark.conf.getAll.items() - session.conf.getAll.items()),
        *settings.items(),
    ):
        if spark.conf.isModifiable(key) or key in (SLICE_ROWS_KEY, BATCH_BYTES_KEY):
            session.conf.set(key, str(value))
    return session
