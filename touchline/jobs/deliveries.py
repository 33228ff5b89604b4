"""Validate delivered match files and upsert each match's current events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode_outer, struct, when

from touchline.functions import wire
from touchline.operators.documents import (
    filter_accepted,
    parse_documents,
    get_rejected_documents,
    get_validation_results,
    clear_accepted_body,
)
from touchline.schemas import EVENT_FIELDS
from touchline.session import cpu_intensive_settings, temporary_settings
from touchline.sources import files
from touchline.sources.keyed_table import KeyedTable

_DELIVERY_COLUMNS = ("match_id", "delivered_at", "document_id")
_CURRENT_EVENTS_SCHEMA = f"match_id string, delivered_at timestamp, document_id bigint, seq bigint, {EVENT_FIELDS}"

LabelTransform = Callable[[DataFrame], DataFrame]


def as_given(parsed: DataFrame) -> DataFrame:
    """Return ``parsed`` unchanged, for documents that already have ``match_id`` and ``delivered_at``."""
    return parsed


def parse_keyed_documents(
    documents: DataFrame, label: LabelTransform = as_given
) -> DataFrame:
    """Deduplicate, parse and materialize the documents, rejecting those without a ``match_id`` as ``unnamed``."""
    is_missing_match_id = (col("status") == wire.OK) & col("match_id").isNull()
    parsed = label(parse_documents(documents.dropDuplicates(["document_id"])))
    parsed = parsed.withColumn(
        "status", when(is_missing_match_id, "unnamed").otherwise(col("status"))
    )
    return _materialize(clear_accepted_body(parsed))


def validate_documents(
    documents: DataFrame,
    quarantine_path: str,
    load_id: str,
    label: LabelTransform = as_given,
) -> DataFrame:
    """Validate each document and write rejected ones, with their raw text, to ``<quarantine_path>/load=<load_id>``."""
    parsed = parse_documents(documents.dropDuplicates(["document_id"]))
    results = _materialize(label(get_validation_results(clear_accepted_body(parsed))))
    rejected = results.filter(col("status") != wire.OK)
    files.write_once(
        documents.sparkSession,
        f"{quarantine_path}/load={load_id}",
        rejected.write.parquet,
    )
    return results.drop("delivered_at", "body")


def merge_documents(
    documents: DataFrame,
    table: str,
    quarantine_path: str,
    load_id: str,
    label: LabelTransform = as_given,
) -> None:
    """Upsert one load into the current events table. A match's latest delivery replaces all its events.

    Rejected documents and those without a ``match_id`` are written to ``<quarantine_path>/load=<load_id>``.
    Loads may arrive out of order, and the merge is idempotent, so an interrupted or repeated load is safe to rerun.
    """
    spark = documents.sparkSession
    target = _event_table(spark, table)
    parsed = parse_keyed_documents(documents, label)
    files.write_once(
        spark,
        f"{quarantine_path}/load={load_id}",
        get_rejected_documents(parsed).write.parquet,
    )

    incoming = filter_accepted(parsed).select(
        *_DELIVERY_COLUMNS, lit(False).alias("is_stored")
    )
    existing = target.read(keys_of=incoming).select(
        *_DELIVERY_COLUMNS, lit(True).alias("is_stored")
    )
    latest = F.max(struct("delivered_at", "document_id", "is_stored")).alias("latest")
    updates = (
        incoming.union(existing)
        .groupBy("match_id")
        .agg(latest)
        .select("latest.*")
        .filter(~col("is_stored"))
    )
    # Keep a placeholder row for a delivery with no events, so that it still supersedes older deliveries.
    exploded = parsed.join(updates, "document_id", "semi").select(
        *_DELIVERY_COLUMNS, posexplode_outer("events.event").alias("seq", "event")
    )
    target.replace(exploded.select(*_DELIVERY_COLUMNS, "seq", "event.*"))


def read_current_events(spark: SparkSession, table: str) -> DataFrame:
    """Read the non-null events from each match's latest delivery."""
    return _event_table(spark, table).read().filter(col("event_index").isNotNull())


def _materialize(parsed: DataFrame) -> DataFrame:
    """Materialize the parsed documents using all cores, so that downstream steps do not reparse them."""
    with temporary_settings(
        parsed.sparkSession, cpu_intensive_settings(parsed.sparkSession)
    ):
        return files.materialize(parsed, "documents")


def _event_table(spark: SparkSession, table: str) -> KeyedTable:
    return KeyedTable(spark, table, ("match_id",), _CURRENT_EVENTS_SCHEMA)
