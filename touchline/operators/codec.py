"""Serialization and deserialization of topic records. These operators are stateless, so they also work on streams."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    assert_true,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    posexplode_outer,
    when,
)

from touchline.functions import wire
from touchline.functions.events import subtype_names
from touchline.operators.evaluation import evaluate_once
from touchline.schemas import EVENT_JSON_KEYS, INSIGHT_JSON_KEYS


def decode_events(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``status``, the typed event columns, ``subtypes_shape`` and ``corrupt_record`` to each record.

    The event columns are null unless the status is ``ok``. With ``strict``, a corrupt record fails
    the job.
    """
    field_paths = {name: f"event.{name}" for name in EVENT_JSON_KEYS} | {
        "subtypes_shape": "subtypes_shape"
    }
    return _decode(records, wire.decode_event, field_paths, strict)


def decode_insights(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``status``, the four insight columns and ``corrupt_record`` to each record.

    The match ID is read from the record value, never from the key. With ``strict``, a corrupt record
    fails the job.
    """
    return _decode(
        records,
        wire.decode_insight,
        {name: f"insight.{name}" for name in INSIGHT_JSON_KEYS},
        strict,
    )


def filter_readable(decoded: DataFrame) -> DataFrame:
    """Keep the records that were successfully decoded into an event or an insight."""
    return decoded.filter(col("status") == wire.OK)


def corrupt(decoded: DataFrame) -> DataFrame:
    """Return corrupt records with their raw payload, partition and offset, in the quarantine table schema."""
    corrupt_records = decoded.filter(col("status") == wire.CORRUPT)
    return corrupt_records.select(
        "partition_no", "log_offset", "record_key", "record_ts", "corrupt_record"
    )


def find_corrupt_events(records: DataFrame) -> DataFrame:
    """Return the :func:`corrupt` records of a raw topic. Records in the producer's own format skip parsing."""
    return corrupt(
        decode_events(records.filter(~wire.is_plain_event(col("record_value"))))
    )


def to_event_log(decoded: DataFrame) -> DataFrame:
    """Project valid records onto the typed event log schema that downstream operators expect."""
    return filter_readable(decoded).select(
        col("log_offset").alias("seq"),
        "partition_no",
        col("record_key").alias("match_id"),
        col("record_ts").alias("published_at"),
        *EVENT_JSON_KEYS,
    )


def decode_topic_events(records: DataFrame, mentioning: str | None = None) -> DataFrame:
    """Decode a raw topic into events.

    If only one type or subtype is needed, pass its uppercase name as ``mentioning``. Records that
    cannot contain that name are then filtered out before parsing.
    """
    if mentioning:
        records = records.filter(wire.may_contain(col("record_value"), mentioning))
    return to_event_log(decode_events(records))


def flat_event_columns() -> list[Column]:
    """Return expressions that flatten the nested event columns for export and inspection."""

    def flatten_struct(struct_col: str, prefix: str, *fields: str) -> list[Column]:
        return [
            col(f"{struct_col}.{field}").alias(f"{prefix}_{field}") for field in fields
        ]

    return [
        col("event_index"),
        col("period_no"),
        *flatten_struct("team", "team", "id", "name"),
        *flatten_struct("event_type", "type", "id", "name"),
        subtype_names(),
        *flatten_struct("start_loc", "start", "frame", "time", "x", "y"),
        *flatten_struct("end_loc", "end", "frame", "time", "x", "y"),
        *flatten_struct("from_player", "from", "id", "name"),
        *flatten_struct("to_player", "to", "id", "name"),
    ]


def normalize_subtypes(records: DataFrame) -> DataFrame:
    """Explode valid records into one row per subtype, numbered from 1. A record without subtypes gets number 0."""
    subtypes = filter_readable(decode_events(records)).select(
        "partition_no",
        "log_offset",
        col("subtypes_shape").alias("shape"),
        array_size("subtypes").alias("subtype_count"),
        posexplode_outer("subtypes").alias("position", "subtype"),
    )
    return subtypes.select(
        "partition_no",
        "log_offset",
        coalesce(col("position") + 1, lit(0)).alias("subtype_no"),
        "shape",
        "subtype_count",
        col("subtype.id").alias("subtype_id"),
        col("subtype.name").alias("subtype_name"),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize events to JSON records keyed by match ID, ready to publish."""
    return events.select(
        col("seq").alias("log_offset"),
        col("match_id").alias("record_key"),
        wire.event_json().alias("record_value"),
        col("published_at").alias("record_ts"),
    )


def encode_insights(insights: DataFrame) -> DataFrame:
    """Set ``record_key`` to each insight's match ID and ``record_value`` to its JSON payload."""
    return insights.withColumns(
        {"record_key": col("match_id"), "record_value": wire.insight_json()}
    )


def standardize_insights(records: DataFrame) -> DataFrame:
    """Re-encode an insight topic in the canonical format. Null records stay null; corrupt ones are dropped."""
    encoded = encode_insights(
        decode_insights(records).filter(col("status") != wire.CORRUPT)
    )
    value = when(col("status") == wire.OK, col("record_value"))
    return encoded.select("log_offset", "record_key", value.alias("record_value"))


def _decode(
    records: DataFrame,
    decoder: Callable[[str], str],
    field_paths: dict[str, str],
    strict: bool,
) -> DataFrame:
    decoded = evaluate_once(records, "_decoded", expr(decoder("record_value")))
    is_corrupt = col("_decoded.status") == wire.CORRUPT
    if strict:
        error_message = format_string(
            "corrupt record at offset %d: %s", "log_offset", "record_value"
        )
        decoded = decoded.filter(assert_true(~is_corrupt, error_message).isNull())
    columns = {
        name: col(f"_decoded.{path}")
        for name, path in {"status": "status", **field_paths}.items()
    }
    columns["corrupt_record"] = when(is_corrupt, col("record_value"))
    return decoded.withColumns(columns).drop("_decoded")
