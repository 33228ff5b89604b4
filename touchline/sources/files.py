"""Utilities for the cluster's shared file system.

Stored results are never overwritten. Each write goes to a hidden staging folder that is renamed on
completion, so writes are atomic. They are also idempotent: a write is skipped if its target exists.
Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from touchline.session import get_max_batch_bytes

CHECKPOINT_DIR = "spark.checkpoint.dir"

_HIDDEN = ("_", ".")
_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or _get_context_checkpoint_dir(spark)
    folder = f"{root.rstrip('/')}/touchline-{label}-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block so that long-running jobs do not leak them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, path = _resolve_hadoop_path(spark, folder)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, to truncate its lineage and survive executor loss."""
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, label)
    frame.write.mode("append").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def write_once(spark: SparkSession, target: str, write: Callable[[str], None]) -> None:
    """Call ``write`` with a staging path and atomically rename it to ``target``, unless ``target`` exists."""
    if not exists(spark, target):
        staging_path = new_staging_path(target.rpartition("/")[0])
        write(staging_path)
        rename(spark, staging_path, target)


def write_table_version(
    spark: SparkSession, table: str, write: Callable[[str], None]
) -> None:
    """Write a new version of ``table`` to a numbered folder that becomes current once it is complete.

    Earlier versions are no longer read and may be deleted.
    """
    versions = [int(name.removeprefix("build-")) for name in list_folder(spark, table)]
    write_once(spark, f"{table}/build-{max(versions, default=0) + 1:06d}", write)


def get_latest_version_path(spark: SparkSession, table: str) -> str:
    """Return the path of the latest version written by :func:`write_table_version`."""
    return f"{table}/{list_folder(spark, table)[-1]}"


def write_partitions_once(
    frame: DataFrame, table: str, partition_column: str, part_name: str
) -> None:
    """Append ``frame`` to ``table`` as ``partition_column=value/part_name`` folders, skipping any that exist."""
    spark = frame.sparkSession
    staging_path = new_staging_path(table)
    frame.write.partitionBy(partition_column).parquet(staging_path)
    for partition in list_folder(spark, staging_path):
        if not exists(spark, f"{table}/{partition}/{part_name}"):
            make_folder(spark, f"{table}/{partition}")
            rename(
                spark, f"{staging_path}/{partition}", f"{table}/{partition}/{part_name}"
            )
    fs, path = _resolve_hadoop_path(spark, staging_path)
    fs.delete(path, True)


def new_staging_path(parent: str) -> str:
    """Return a unique staging path under ``parent`` that Spark's readers ignore."""
    return f"{parent}/_staging-{uuid.uuid4().hex}"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def file_stream_reader(spark: SparkSession, bounded: bool = True) -> DataStreamReader:
    """Return a reader that processes every file once. By default, Spark skips files a week older than the newest.

    Files are read in modification-time order, in size-limited batches if ``bounded``, or else all new files at once.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
        if bounded
        else reader
    )


def empty_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the URIs of zero-byte files under ``folder``. Spark's readers return no rows for them."""
    fs, path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatusIterator(path)
    while statuses.hasNext():
        status = statuses.next()
        if status.getPath().getName().startswith(_HIDDEN):
            continue
        if status.isDirectory():
            yield from empty_files(spark, status.getPath().toString())
        elif status.getLen() == 0:
            yield status.getPath().toUri().toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    if not statuses:
        return []
    # Fetching all paths as a single string, "{parent/a,parent/b}", saves three JVM calls per path.
    apache = spark._jvm.org.apache
    joined_paths = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    names = f",{joined_paths[1:-1]}".split(
        f",{statuses[0].getPath().getParent().toString().rstrip('/')}/"
    )[1:]
    return sorted(name for name in names if not name.startswith(_HIDDEN))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, raising ``OSError`` if the rename is rejected."""
    fs, path = _resolve_hadoop_path(spark, source)
    if not fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def touch_in_order(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Set increasing modification times on files, which Spark's file streams use to order their input.

    Blocks until all assigned timestamps are in the past, so files touched later also sort later.
    """
    fs, parent = _resolve_hadoop_path(spark, folder)
    mtime_ms = 0
    for name in names:
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        fs.setTimes(parent.suffix(f"/{name}"), mtime_ms, -1)
    time.sleep(max(0.0, (mtime_ms + 1) / 1000 - time.time()))


def keeps_modified_times(spark: SparkSession, folder: str) -> bool:
    """Return whether the file system of ``folder`` supports :func:`touch_in_order`. Object stores ignore it."""
    return get_filesystem_scheme(spark, folder) in ("file", "hdfs", "viewfs", "webhdfs")


def get_filesystem_scheme(spark: SparkSession, location: str) -> str:
    """Return the file system scheme of ``location``, such as ``file`` or ``hdfs``."""
    return _resolve_hadoop_path(spark, location)[0].getUri().getScheme()


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the absolute local path of ``location``, or ``None`` if it is not on a mounted file system."""
    fs, path = _resolve_hadoop_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_context_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="touchline-")
