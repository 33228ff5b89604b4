"""Idempotent append-only sinks that write one partition per micro-batch, so retries add no duplicates."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from touchline.session import listing_settings, temporary_settings
from touchline.sources import files
from touchline.streaming.runner import StreamRun

_ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}
_LINES_PER_FETCH = 100_000


def get_batch_partition_name(batch_id: int) -> str:
    """Return a micro-batch's partition directory name. Readers see the batch ID as the ``batch`` column."""
    return f"batch={batch_id:012d}"


def append_rows(df: DataFrame, table: str, batch_id: int) -> None:
    """Append a micro-batch to a Parquet table."""
    files.write_once(
        df.sparkSession,
        f"{table}/{get_batch_partition_name(batch_id)}",
        df.write.parquet,
    )


def append_and_read_rows(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Append a micro-batch to a Parquet table and read it back. A retry returns the originally written rows."""
    append_rows(df, table, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(
        f"{table}/{get_batch_partition_name(batch_id)}"
    )


def start_append_sink(
    job_name: str, stream_df: DataFrame, run: StreamRun, cache: bool = True
) -> StreamingQuery:
    """Start a query that appends a stream to the job's table unchanged."""
    return run.start(
        job_name,
        stream_df,
        lambda df, batch_id: append_rows(df, run.folder(job_name), batch_id),
        cache=cache,
    )


def read_rows(spark: SparkSession, table: str, columns: str) -> DataFrame:
    """Read a sink table with the DDL schema ``columns``. Return an empty DataFrame if nothing has been written."""
    if not files.exists(spark, table):
        return spark.createDataFrame([], columns)
    with temporary_settings(spark, listing_settings(spark)):
        return (
            spark.read.schema(columns)
            .parquet(table)
            .select(*StructType.fromDDL(columns).names)
        )


def append_feed(df: DataFrame, feed: str, batch_id: int) -> DataFrame:
    r"""Append a micro-batch to a feed: Parquet under ``rows``, and text messages in offset order under ``lines``.

    Line breaks are escaped as ``\n`` or ``\r`` to keep each message on one line. Backslashes are escaped
    as ``\\`` so that distinct messages produce distinct lines. Returns the stored rows.
    """
    stored_df = append_and_read_rows(df, f"{feed}/rows", batch_id)
    escaped_message = col("message")
    for character, escape in _ESCAPES.items():
        escaped_message = F.replace(escaped_message, lit(character), lit(escape))
    lines_df = stored_df.orderBy("log_offset", "partition_no").select(escaped_message)
    files.write_once(
        df.sparkSession,
        f"{feed}/lines/{get_batch_partition_name(batch_id)}",
        lines_df.write.text,
    )
    return stored_df


def read_feed(spark: SparkSession, feed: str, columns: str) -> DataFrame:
    """Read a feed's Parquet rows with the DDL schema ``columns``."""
    return read_rows(spark, f"{feed}/rows", columns)


def list_feed_batch_ids(spark: SparkSession, feed: str) -> list[int]:
    """Return the IDs of the micro-batches that have appended rows to a feed."""
    return [
        int(name.removeprefix("batch="))
        for name in files.list_folder(spark, f"{feed}/rows")
    ]


def read_lines(spark: SparkSession, feed: str) -> DataFrame:
    """Read a feed's text output into a ``message`` column, with one row per line."""
    files.make_folder(spark, f"{feed}/lines")
    return spark.read.text(f"{feed}/lines", recursiveFileLookup=True).toDF("message")


def watch_feed(
    spark: SparkSession, feed: str, interval: str | None = None
) -> StreamingQuery:
    """Stream every line of a feed to the console in order, fetching any backlog in bounded chunks."""
    sort_columns = ("file_path", "file_block_start", "number")

    def print_batch(batch_df: DataFrame, _: int) -> None:
        indexed_df = files.materialize(
            batch_df.withColumn("number", monotonically_increasing_id()), "lines"
        )
        num_partitions = indexed_df.count() // _LINES_PER_FETCH + 1
        for row in (
            indexed_df.repartitionByRange(num_partitions, *sort_columns)
            .sortWithinPartitions(*sort_columns)
            .toLocalIterator()
        ):
            print(row.value, flush=True)

    files.make_folder(spark, f"{feed}/lines")
    lines_df = files.file_stream_reader(spark, bounded=False).text(
        f"{feed}/lines", recursiveFileLookup=True
    )
    run = replace(
        StreamRun.under(files.create_scratch_folder(spark, "console")),
        interval=interval,
    )
    lines_with_metadata_df = lines_df.select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    return run.start("console", lines_with_metadata_df, print_batch, cache=False)
