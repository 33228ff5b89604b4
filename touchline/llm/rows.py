"""Helpers for passing input rows through an operator.

Input columns are packed into a single ``row`` struct to avoid name collisions with intermediate columns.
A row's ``key`` combines its ``doc_id`` with a content hash. The key is never null and sorts by ``doc_id``, nulls
first, so operators can distinguish rows even when IDs are missing or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from touchline.llm.frames import salted_join, get_shuffle_partitions

# Maximum number of duplicates of one row to process in a single batch.
_DUPLICATES_PER_RUN = 1024


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack all columns of ``docs`` into a ``row`` struct and add the derived ``columns``."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(frame: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``results``. A result replaces any column with the same name."""
    names = frame.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in names
    } | results
    return frame.select(*(column.alias(name) for name, column in columns.items()))


def content_hash(docs: DataFrame) -> Column:
    """Return a hash of all columns in a row."""
    columns = [col(f"`{name.replace('`', '``')}`") for name in docs.columns]
    return xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )


def row_key(docs: DataFrame) -> Column:
    """Build the row key, which is shared only by exact duplicate rows."""
    return struct(col("doc_id").alias("doc_id"), content_hash(docs).alias("content"))


def assign_node_ids(docs: DataFrame, **columns: Column) -> DataFrame:
    """Return ``columns`` for each row, with a unique ``node`` ID made of the row key and a duplicate index.

    Duplicates are counted before the shuffle and numbered in batches, so no task has to process all copies of a row.
    """
    keyed_df = pack_rows(docs, key=row_key(docs), **columns)
    key_counts = keyed_df.groupBy("key").agg(
        count("*").alias("_rows"), *(F.min(name).alias(name) for name in columns)
    )
    batches = key_counts.withColumn(
        "_first", explode(sequence(lit(1), "_rows", lit(_DUPLICATES_PER_RUN)))
    )
    # An explicit partition count stops AQE from coalescing the batches, each of which may explode into many rows.
    batches = batches.repartition(get_shuffle_partitions(docs), "key", "_first")
    duplicate_index = explode(
        sequence("_first", least("_rows", col("_first") + _DUPLICATES_PER_RUN - 1))
    )
    return batches.withColumn("repeat", duplicate_index).select(
        struct("key", "repeat").alias("node"), *columns
    )


def join_source_rows(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each ``node`` to its source ``row``. Salting shuffles the texts twice, so it is only used under key skew."""
    rows = pack_rows(docs, key=row_key(docs)).dropDuplicates(["key"])
    keyed_df = nodes.withColumn("key", col("node.key"))
    if nodes.filter(col("node.repeat") > _DUPLICATES_PER_RUN).count():
        return salted_join(keyed_df, rows, "key", col("node"))
    return keyed_df.join(rows, "key")


def join_edits(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Left join ``edits`` onto ``rows`` by ``key``.

    Edits grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return rows.join(edits.hint("shuffle_hash"), "key", "left")
