"""Skew-resistant DataFrame utilities, built entirely on native Spark SQL operations."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from touchline.session import filter_unset_settings, temporary_settings
from touchline.sources.files import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Only the top N keys are salted. Any other key accounts for less than 1/N of the rows.
_MAX_SALTED_KEYS = 1024
_ROWS_PER_SALT = 200


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted after each action rather than on garbage collection."""
    return temporary_settings(
        spark, filter_unset_settings(spark, _SHUFFLE_CLEANUP_CONF)
    )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as a new Parquet table and read it back."""
    with eager_shuffle_cleanup(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` to a shared scratch table, which truncates its lineage and survives executor loss."""
    return write_table(
        frame, f"{create_scratch_folder(frame.sparkSession, label)}/rows"
    )


def store_bucketed(frame: DataFrame, key: str, label: str) -> DataFrame:
    """Like :func:`store`, but bucket large rows by ``key`` so that a join on it shuffles only the other side.

    Spark reads bucketing metadata from the catalog, so the table is registered only until it has been loaded.
    """
    spark = frame.sparkSession
    table_name = f"touchline_{uuid.uuid4().hex}"
    options = {
        "path": f"{create_scratch_folder(spark, label)}/rows",
        "compression": "zstd",
    }
    with eager_shuffle_cleanup(spark):
        frame.write.bucketBy(get_shuffle_partitions(frame), key).saveAsTable(
            table_name, "parquet", **options
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def store_with_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope(spark):
        return write_table(compute(), f"{folder}/rows")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda inside ``body`` references it."""
    return transform(array(value), body)[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which unlike ``/`` stays exact beyond 2^53."""
    return call_function("div", dividend, lit(divisor))


def with_first_occurrence(
    frame: DataFrame, key: str, order_by: str, min_rows: int = 1
) -> DataFrame:
    """Add ``first``, the minimum ``order_by`` value for each ``key``.

    Rows whose key is null or occurs fewer than ``min_rows`` times are dropped. Keys are salted by ``order_by``,
    so the final aggregation sees at most one partial result per key and shuffle partition. ``frame`` is read twice.
    """
    salted = frame.withColumn(
        "_salt", pmod(xxhash64(order_by), get_shuffle_partitions(frame))
    )
    partials = salted.groupBy(key, "_salt").agg(
        F.min(order_by).alias("first"), count("*").alias("_rows")
    )
    window = Window.partitionBy(key)
    groups = partials.withColumns(
        {"first": F.min("first").over(window), "_rows": F.sum("_rows").over(window)}
    )
    return salted.join(groups.filter(col("_rows") >= min_rows), [key, "_salt"]).drop(
        "_salt", "_rows"
    )


def salted_join(
    frame: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``frame`` to a ``lookup`` table with one row per ``key``, salting hot keys by ``salt_by``.

    Pass ``counts``, with the columns ``key`` and ``count``, to avoid counting ``frame``. Only the 1,024 most
    frequent keys are broadcast, and only their ``lookup`` rows are replicated.
    """
    counts = frame.groupBy(key).count() if counts is None else counts
    hot_keys = (
        counts.filter(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(_MAX_SALTED_KEYS)
    )
    salts_needed = least(
        ceil(col("count") / _ROWS_PER_SALT), lit(get_shuffle_partitions(frame))
    ).cast("int")
    hot_keys = broadcast(hot_keys.select(key, salts_needed.alias("_salts")))
    num_salts = coalesce("_salts", lit(1))
    left = frame.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(F.hash(salt_by), num_salts)
    )
    right = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def with_cumulative_offset(
    frame: DataFrame,
    weight: Column,
    row_id: Column,
    seed: int,
    within: Sequence[str] = (),
    tier: Column | None = None,
) -> DataFrame:
    """Add ``offset``, the cumulative ``weight`` of all preceding rows in each ``within`` group.

    Rows are ordered by ``tier``, which must have low cardinality, and then pseudo-randomly, based only on ``seed``
    and the unique ``row_id``. The ordering is split into ranges that are summed separately, so no task processes
    a whole group. ``frame`` is read twice.
    """
    sort_hash = xxhash64(lit(seed), row_id)
    hash_range = shiftright(sort_hash, 62 - get_shuffle_partitions(frame).bit_length())
    bucket = struct(
        *within,
        (lit(0) if tier is None else tier).alias("_tier"),
        hash_range.alias("_range"),
    )
    bucketed = frame.withColumn("_cell", bucket)

    bucket_window = Window.partitionBy(
        *(col("_cell")[name] for name in within)
    ).orderBy("_cell")
    totals = bucketed.groupBy("_cell").agg(F.sum(weight).alias("_total"))
    base_offsets = totals.select(
        "_cell", (F.sum("_total").over(bucket_window) - col("_total")).alias("_base")
    )
    row_window = (
        Window.partitionBy("_cell")
        .orderBy(sort_hash, row_id)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("_base") + F.sum(weight).over(row_window) - weight
    return (
        bucketed.join(base_offsets, "_cell")
        .withColumn("offset", offset)
        .drop("_cell", "_base")
    )


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's shuffle partition count, used as a proxy for data size."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
