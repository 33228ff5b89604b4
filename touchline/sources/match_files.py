"""Read and write a folder of match files as rows of :data:`touchline.schemas.DOCUMENTS_SCHEMA`."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    replace,
    struct,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from touchline.session import (
    cpu_intensive_settings,
    listing_settings,
    clone_session,
    small_file_settings,
    temporary_settings,
)
from touchline.sources import files

_MANIFEST_SCHEMA = "document_id bigint, match_id string, delivered_at timestamp"
_DOCUMENT_ID_PATTERN = r"/document_id=(-?\d+)(\.json|/[^/]*)$"
_SPARK_PART_FILE_PATTERN = r"/document_id=-?\d+/part-[^/]*$"
_FILE_STEM_PATTERN = r"([^/]*?)(\.[^./]*)?$"

# Use enough sub-folders that Spark lists an export in parallel on the executors.
_NUM_EXPORT_FOLDERS = 64


@dataclass(frozen=True)
class MatchFolder:
    """A source that recursively reads match files under ``folder``, with one JSON document per file.

    Documents do not contain their match id. It comes from ``manifest``, a Parquet table of
    ``document_id``, ``match_id`` and ``delivered_at`` for files named ``document_id=<n>.json`` (or the single
    file in a ``document_id=<n>`` folder), or from the file name if ``match_from_name`` is set. Other files
    get a null match id, a document id derived from their path, and their modification time as ``delivered_at``.

    Files are read in whole-text mode and parsed by :func:`touchline.operators.documents.parse_documents`,
    so that a rejected file can be quarantined with its raw text. Apply :meth:`label` after parsing to keep
    the raw text out of the manifest join.
    """

    spark: SparkSession
    folder: str
    manifest: str | None = None
    match_from_name: bool = False

    @classmethod
    def export(cls, documents: DataFrame, location: str) -> "MatchFolder":
        """Export ``documents`` as files and a manifest. Duplicate rows produce a single file."""
        spark = documents.sparkSession
        match_folder = cls(spark, f"{location}/files", f"{location}/manifest")
        bodies = documents.select("document_id", "body")
        write = (
            _write_to_mounted_fs
            if files.mounted_path(spark, location)
            else _write_partitioned
        )
        files.write_once(
            spark, match_folder.manifest, documents.drop("body").write.parquet
        )
        files.write_once(
            spark, match_folder.folder, lambda staging_path: write(bodies, staging_path)
        )
        return match_folder

    def read(self) -> DataFrame:
        """Read the current files as a batch, excluding :meth:`empty_files`."""
        with temporary_settings(self.spark, listing_settings(self.spark)):
            return self._documents(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream each file once as it arrives, in size-limited batches, excluding :meth:`empty_files`."""
        return self._documents(
            files.file_stream_reader(
                clone_session(self.spark, small_file_settings(self.spark))
            )
        )

    def empty_files(self) -> DataFrame:
        """Return one row per zero-byte file. This is a separate job because it needs a full recursive listing."""
        paths = pa.table(
            {"path": pa.array(files.empty_files(self.spark, self.folder), pa.string())}
        )
        return self.spark.createDataFrame(paths).select(
            self._columns(col("path"), current_timestamp(), lit(""))
        )

    def label(self, documents: DataFrame) -> DataFrame:
        """Set ``match_id`` and ``delivered_at`` from each document's earliest entry in the current manifest."""
        if self.manifest is None:
            return documents
        manifest_df = documents.sparkSession.read.schema(_MANIFEST_SCHEMA).parquet(
            self.manifest
        )
        earliest_df = manifest_df.groupBy("document_id").agg(
            F.min(struct("delivered_at", "match_id")).alias("listed")
        )
        resolved_columns = {
            name: coalesce(f"listed.{name}", name)
            for name in ("match_id", "delivered_at")
        }
        return (
            documents.join(earliest_df, "document_id", "left")
            .withColumns(resolved_columns)
            .drop("listed")
        )

    def _documents(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        raw_df = reader.schema("body string").text(
            self.folder, wholetext=True, recursiveFileLookup=True
        )
        path = col("_metadata.file_path")
        text = col("body")
        # Spark's text writer appends a trailing newline that is not part of the document.
        trimmed_text = (
            text.cast("binary").substr(lit(1), octet_length(text) - 1).cast("string")
        )
        body = when(
            path.rlike(_SPARK_PART_FILE_PATTERN) & text.endswith("\n"), trimmed_text
        ).otherwise(text)
        return raw_df.select(
            self._columns(path, col("_metadata.file_modification_time"), body)
        )

    def _columns(self, path: Column, modified_at: Column, body: Column) -> list[Column]:
        parsed_id = regexp_extract(path, _DOCUMENT_ID_PATTERN, 1).try_cast("bigint")
        file_stem = url_decode(
            replace(regexp_extract(path, _FILE_STEM_PATTERN, 1), lit("+"), lit("%2B"))
        )
        return [
            coalesce(parsed_id, xxhash64(path)).alias("document_id"),
            when(lit(self.match_from_name), file_stem).alias("match_id"),
            modified_at.alias("delivered_at"),
            body.alias("body"),
        ]


def _write_partitioned(bodies: DataFrame, folder: str) -> None:
    """Write one partition folder per document using Spark's writer, which supports any file system."""
    spark = bodies.sparkSession
    with temporary_settings(spark, cpu_intensive_settings(spark)):
        bodies.dropDuplicates(["document_id"]).write.partitionBy("document_id").text(
            folder
        )


def _write_to_mounted_fs(bodies: DataFrame, folder: str) -> None:
    """Write one file per document directly from the task that reads it. Duplicates and retries replace it atomically.

    This bypasses Spark's writer, which on a mounted file system may spawn three processes per document to set
    permissions, after which the driver moves every file into place.
    """
    spark = bodies.sparkSession
    files.make_folder(spark, folder)
    root = files.mounted_path(spark, folder)

    def write_partition(rows: Iterable[Row]) -> None:
        temp_name = f".{uuid.uuid4().hex}"
        for relative_path, content in rows:
            file_path = Path(root, relative_path)
            file_path.parent.mkdir(exist_ok=True)
            file_path.with_name(temp_name).write_bytes(content)
            file_path.with_name(temp_name).replace(file_path)

    # Readers return no rows for zero-byte files, so store an empty body as Spark would: a newline-only part file.
    has_text = octet_length("body") > 0
    bucket = pmod(xxhash64("document_id"), _NUM_EXPORT_FOLDERS).cast("string")
    stem = concat(lit("document_id="), col("document_id").cast("string"))
    relative_path = when(has_text, format_string("%s/%s.json", bucket, stem)).otherwise(
        format_string("%s/part-0", stem)
    )
    content = when(has_text, col("body")).otherwise("\n").cast("binary")
    bodies.select(
        relative_path.alias("name"), content.alias("content")
    ).foreachPartition(write_partition)
