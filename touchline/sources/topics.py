"""Topics: append-only logs of keyed records that any number of consumers can read from the beginning.

Records follow :data:`touchline.schemas.RECORDS_SCHEMA`. Each consumer tracks its offsets in its own
streaming checkpoint, so the topic stores no consumer state.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from touchline.operators.joins import join_lookup
from touchline.operators.ordered import KeyOrder, running_row_number
from touchline.schemas import RECORDS_SCHEMA
from touchline.session import get_parallelism
from touchline.sources import files

_STORED_RECORDS = f"{RECORDS_SCHEMA}, key_position bigint"
_POSITIONS = "record_key string, key_position bigint"
_KEY_ENDS = "_key_ends"
_RECORDS_PER_FILE = 500_000
_REPLAYED_PER_TASK = 250_000

# Kafka assigns a new timestamp on send, so this header carries the original one, in microseconds.
_TIME_HEADER = "record_ts"


class Topic(Protocol):
    """The log interface used by producers and consumers."""

    def read(self) -> DataFrame:
        """Read all records published so far."""

    def stream(self) -> DataFrame:
        """Stream from the earliest record in size-limited micro-batches, preserving per-key order."""

    def publish(self, records: DataFrame, order: Sequence[str], name: str) -> None:
        """Append ``records``, sorted by ``order`` within each key. ``name`` identifies the write across retries."""


@dataclass(frozen=True)
class FileTopic:
    """A file-backed topic with one subdirectory of Parquet files per commit.

    Commits are atomic, idempotent by name, and immutable. Only one producer may write at a time.
    Each commit also writes a snapshot of every key's last position under ``_key_ends``.
    Snapshots from earlier commits are no longer read and can be deleted.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read all records published so far, including their ``key_position``."""
        files.make_folder(self.spark, self.folder)
        return self.spark.read.schema(_STORED_RECORDS).parquet(
            self.folder, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Stream from the earliest record in size-limited micro-batches, preserving per-key order."""
        return stream_log(self.spark, self.folder, _STORED_RECORDS)

    def publish(self, records: DataFrame, order: Sequence[str], name: str) -> None:
        """Append ``records``, sorted by ``order`` within each key and continuing that key's sequence numbers.

        The zero-based sequence number is stored as ``key_position``. It is also the ``log_offset`` of records
        that do not come from another log. Files are sorted by ``order`` too, so a hot key does not fill whole files.
        """
        if files.exists(self.spark, f"{self.folder}/{name}"):
            return
        snapshots = files.list_folder(self.spark, f"{self.folder}/{_KEY_ENDS}")
        last_positions = self._key_ends(snapshots)
        numbered = KeyOrder.measure(records, ["record_key"], order).scan(
            records, number=running_row_number()
        )
        position = coalesce("key_position", lit(-1)) + col("number")
        output_df = join_lookup(
            numbered.drop("key_position"), last_positions, ["record_key"]
        ).withColumn("key_position", position)
        defaults = {"log_offset": col("key_position"), "partition_no": lit(0)}
        output_df = output_df.withColumns(
            {
                column: value
                for column, value in defaults.items()
                if column not in records.columns
            }
        )
        version = int(snapshots[-1].partition("-")[0]) + 1 if snapshots else 0

        def write_commit(staging_dir: str) -> None:
            _write_in_order(
                output_df.orderBy(*order).select(
                    StructType.fromDDL(_STORED_RECORDS).names
                ),
                staging_dir,
            )
            new_positions = self.spark.read.schema(_POSITIONS).parquet(
                f"{staging_dir}/part-*"
            )
            max_positions = _get_max_key_positions(last_positions.union(new_positions))
            files.write_once(
                self.spark,
                f"{self.folder}/{_KEY_ENDS}/{version:012d}-{name}",
                max_positions.write.parquet,
            )

        files.write_once(self.spark, f"{self.folder}/{name}", write_commit)

    def _key_ends(self, snapshots: list[str]) -> DataFrame:
        """Return each key's last position from the latest committed snapshot, falling back to a full scan."""
        for snapshot in reversed(snapshots):
            if files.exists(self.spark, f"{self.folder}/{snapshot.partition('-')[2]}"):
                return self.spark.read.schema(_POSITIONS).parquet(
                    f"{self.folder}/{_KEY_ENDS}/{snapshot}"
                )
        return _get_max_key_positions(self.read())


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's ``spark-sql-kafka`` package.

    Kafka assigns the offsets. Delivery is at least once, so a retried write may produce duplicates.
    """

    spark: SparkSession
    servers: str
    topic: str
    records_per_batch: int = 5_000_000

    def read(self) -> DataFrame:
        """Read all records published so far."""
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self) -> DataFrame:
        """Stream from the earliest record in size-limited micro-batches, preserving per-key order."""
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", self.records_per_batch
        )
        return from_kafka(reader.options(**self.read_options()).load())

    def publish(self, records: DataFrame, order: Sequence[str], name: str) -> None:
        """Send ``records`` to Kafka, sorted by ``order`` within each key."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
            "topic": self.topic,
        }
        to_kafka(records, order).write.format("kafka").options(**options).save()

    def read_options(self) -> dict[str, str]:
        """Return the connector options for reading this topic from the earliest offset."""
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
        }
        return source_options | {
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port...]/name``, or a file topic for any other location."""
    if location.startswith("kafka://"):
        url = urlsplit(location)
        return KafkaTopic(spark, url.netloc, url.path.strip("/"))
    return FileTopic(spark, location)


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka rows to records, using Kafka's timestamp if the timestamp header is missing or invalid."""
    ts_header = get(
        F.filter("headers", lambda header: header["key"] == _TIME_HEADER), 0
    )
    original_ts = timestamp_micros(ts_header["value"].cast("string").try_cast("bigint"))
    return messages.select(
        col("offset").alias("log_offset"),
        col("partition").alias("partition_no"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("record_value"),
        coalesce(original_ts, "timestamp").alias("record_ts"),
    )


def to_kafka(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Convert records to rows for the Kafka sink.

    Kafka only guarantees order per producer and partition, so a key cannot be split across tasks.
    Records with a null key need no ordering and are distributed across tasks.
    """
    partition_key = when(col("record_key").isNull(), xxhash64(*order)).otherwise(
        xxhash64("record_key")
    )
    sorted_df = records.repartition(partition_key).sortWithinPartitions(*order)
    encoded_ts = unix_micros("record_ts").cast("string").cast("binary")
    headers = array(struct(lit(_TIME_HEADER).alias("key"), encoded_ts.alias("value")))
    return sorted_df.select("record_key", "record_value", headers).toDF(
        "key", "value", "headers"
    )


def append_in_order(sorted_df: DataFrame, folder: str, name: str) -> None:
    """Append sorted rows to a log directory so that a file stream reads them in order. Idempotent by ``name``."""
    files.write_once(
        sorted_df.sparkSession,
        f"{folder}/{name}",
        lambda staging_dir: _write_in_order(sorted_df, staging_dir),
    )


def _write_in_order(sorted_df: DataFrame, staging_dir: str) -> None:
    """Stage the files and set their modification times before commit, since a file stream reads in that order."""
    spark = sorted_df.sparkSession
    sorted_df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).parquet(staging_dir)
    files.touch_in_order(
        spark,
        staging_dir,
        sorted(files.list_folder(spark, staging_dir), key=place_in_write),
    )


def _get_max_key_positions(records: DataFrame) -> DataFrame:
    return records.groupBy("record_key").agg(
        F.max("key_position").alias("key_position")
    )


def place_in_write(file: str) -> tuple[int, int]:
    """Parse a part file name into a (task index, file index) sort key. Sorting by name breaks at 100,000 tasks."""
    task_index, file_index = re.match(r"part-(\d+)-.*[-.]c(\d+)\.", file).groups()
    return int(task_index), int(file_index)


def replay(
    df: DataFrame, folder: str, order: Sequence[str], name: str = "replay"
) -> DataFrame:
    """Append the rows of ``df`` unchanged to a log directory and stream them back in ``order``."""
    num_partitions = max(
        get_parallelism(df.sparkSession), math.ceil(df.count() / _REPLAYED_PER_TASK)
    )
    append_in_order(
        df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order),
        folder,
        name,
    )
    return stream_log(df.sparkSession, folder, df.schema)


def stream_log(
    spark: SparkSession, folder: str, schema: StructType | str, bounded: bool = True
) -> DataFrame:
    """Stream the Parquet files under ``folder``, oldest first, in size-limited micro-batches.

    Pass ``bounded=False`` if the consumer needs ordered rows but the files were not written in order. Each
    micro-batch then includes all new files, as it also does when files cannot be ordered by modification time.
    """
    files.make_folder(spark, folder)
    reader = files.file_stream_reader(
        spark, bounded and files.keeps_modified_times(spark, folder)
    )
    return reader.schema(schema).parquet(folder, recursiveFileLookup=True)
