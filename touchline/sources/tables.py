"""Readers for the tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline import schemas
from touchline.sources.files import file_stream_reader

SCHEMAS = {
    "match_events": schemas.EVENTS_SCHEMA,
    "event_records": schemas.RECORDS_SCHEMA,
    "insight_records": schemas.RECORDS_SCHEMA,
    "match_documents": schemas.DOCUMENTS_SCHEMA,
    "match_fixtures": schemas.FIXTURES_SCHEMA,
    "consumer_commits": schemas.COMMITS_SCHEMA,
}

# The table that stores each topic, and the columns that define record order.
TOPIC_TABLES = {"events": "event_records", "insights": "insight_records"}
LOG_ORDER = ("log_offset", "partition_no")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return _with_partition_number(
        spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet"), table
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed event log."""
    return read_table(spark, data_dir, "match_events")


def read_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the match schedule, which may contain duplicate fixtures."""
    return read_table(spark, data_dir, "match_fixtures")


def read_records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a stored topic, repartitioning it if needed to parallelize decoding."""
    return ensure_parallelism(read_table(spark, data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table in place in size-limited micro-batches, with no ordering guarantee."""
    reader = file_stream_reader(spark).schema(SCHEMAS[table])
    # The file source requires a directory or glob; the braces form a glob that also matches a single file.
    stream = _with_partition_number(
        reader.parquet(f"{data_dir}/{{{table}}}.parquet"), table
    )
    return ensure_parallelism(stream, like=read_table(spark, data_dir, table))


def ensure_parallelism(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` across all cores if it has too few partitions for expensive work such as JSON parsing.

    Large tables are returned unchanged. A stream does not expose its partition count, so pass an
    equivalent batch DataFrame as ``like``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if like is None else like).rdd.getNumPartitions()
    return df.repartition(num_cores) if 2 * num_partitions <= num_cores else df


def _with_partition_number(df: DataFrame, table: str) -> DataFrame:
    """Add ``partition_no`` for the insight topic, which has a single partition and does not store the column."""
    return df.withColumn("partition_no", lit(0)) if table == "insight_records" else df
