"""Parsing and validation of match files: JSON objects whose ``data`` field lists a match's events in order.

A file is accepted or rejected as a whole. Each file is parsed and validated within a single row, so no
shuffle is needed.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    col,
    expr,
    nullifzero,
    posexplode,
    when,
)

from touchline.functions import wire
from touchline.functions.events import match_key
from touchline.operators.evaluation import evaluate_once
from touchline.rules import DEFAULT_MATCH
from touchline.schemas import DOCUMENTS_SCHEMA, EVENT_FIELDS, EVENT_JSON_KEYS

PARSED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, status string, events array<struct<status: string, event: struct<{EVENT_FIELDS}>>>"

# Sentinel field name, randomized so that no input file can contain it.
_END_MARKER = f"end_{uuid.uuid4().hex}"

# Matches the start of a JSON string that may be an array element and could be mistaken for an object or a null.
_AMBIGUOUS_STRING_PATTERN = r'[\[,]\s*+"\s*+(?:[{\\]|n[ul\\]{3}|nu?\\)'


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document, adding its ``status`` and an ``events`` array of decoded elements.

    The status is ``not_json``, ``no_data`` (no array or object under ``data``), ``bad_event`` (an
    element is corrupt) or ``ok``. Each element has its own ``status`` and the typed ``event``.
    """
    parsed = evaluate_once(documents, "_content", expr(_content()))
    status = (
        when(col("_content").isNull(), "not_json")
        .when(col("_content.events").isNull(), "no_data")
        .when(array_contains("_content.events.status", wire.CORRUPT), "bad_event")
        .otherwise(wire.OK)
    )
    return parsed.withColumns(
        {"status": status, "events": col("_content.events")}
    ).drop("_content")


def get_validation_results(parsed: DataFrame) -> DataFrame:
    """Return each parsed document's raw body, status, and counts of null and corrupt elements."""
    statuses = col("events.status")

    def count_with_status(status: str) -> Column:
        return array_size(F.filter(statuses, lambda x: x == status)).cast("bigint")

    return parsed.select(
        "document_id",
        "match_id",
        "status",
        array_size(statuses).cast("bigint").alias("elements"),
        count_with_status(wire.NULL).alias("null_events"),
        count_with_status(wire.CORRUPT).alias("bad_events"),
        (nullifzero(array_position(statuses, wire.CORRUPT)) - 1).alias("first_bad_seq"),
        "delivered_at",
        "body",
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Keep the documents that passed validation and can be published."""
    return parsed.filter(col("status") == wire.OK)


def get_rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return :func:`get_validation_results` for rejected documents, in the quarantine table schema."""
    return get_validation_results(parsed.filter(col("status") != wire.OK))


def clear_accepted_body(parsed: DataFrame) -> DataFrame:
    """Set ``body`` to null for accepted documents, since ``events`` already holds the required data."""
    return parsed.withColumn("body", when(col("status") != wire.OK, col("body")))


def explode_document_events(
    parsed: DataFrame, default_match: str = DEFAULT_MATCH
) -> DataFrame:
    """Explode accepted documents into one row per element, with its position in the file as ``seq``."""
    elements = filter_accepted(parsed).select(
        "document_id",
        match_key(default_match),
        "delivered_at",
        posexplode("events").alias("seq", "element"),
    )
    return elements.select(
        "document_id",
        col("seq").cast("bigint"),
        "match_id",
        "delivered_at",
        (col("element.status") == wire.NULL).alias("is_null"),
        *(f"element.event.{name}" for name in EVENT_JSON_KEYS),
    )


def _content() -> str:
    """Build SQL that parses ``body`` into a struct of its decoded ``events``, if any. Malformed JSON yields null.

    A single streaming parse splits a typical file into raw element strings. Only atypical files are parsed again.
    """
    # When parsed as a string, an object is indistinguishable from a string containing one. Inserting a space
    # after every quote makes all strings and field names start with a space without changing the structure.
    padded_body = """replace(body, '"', '" ')"""
    padded_elements = f"{wire.parse(padded_body, '` data` array<string>')}.` data`"
    masked_elements = f"zip_with(document.data, {padded_elements}, (text, twin) -> if(startswith(twin, ' '), '', text))"
    elements = f"if(body RLIKE r'{_AMBIGUOUS_STRING_PATTERN}', {masked_elements}, document.data)"
    fast_path = _single_json_value_sql(
        f"struct<data: array<string>, {_END_MARKER}: int>",
        f"marker.{_END_MARKER} = 0",
        elements,
    )

    has_single_object = (
        f"startswith({wire.parse(padded_body, '` data` string')}.` data`, '{{')"
    )
    singleton_array = f"if({has_single_object}, array({wire.parse('body', 'data string')}.data), NULL)"
    fallback = _single_json_value_sql(
        "string", f"contains(marker, '{_END_MARKER}')", singleton_array
    )

    events = f"transform(found.texts, element -> {wire.decode_event('element')})"
    return wire.let(
        "found",
        f"coalesce({fast_path}, {fallback})",
        f"if(found IS NULL, NULL, struct({events} AS events))",
    )


def _single_json_value_sql(
    data_type: str, marker_condition: str, elements_sql: str
) -> str:
    """Build SQL for a struct with a ``texts`` field, or null unless ``body`` is one JSON value of ``data_type``.

    ``elements_sql`` computes ``texts`` and can refer to the parsed value as ``document``. The parser stops after
    the first value, so the body is wrapped in an array with a sentinel ``marker`` to detect trailing content.
    """
    wrapped_body = (
        f"""concat('{{"{_END_MARKER}":[', body, ',{{"{_END_MARKER}":0}}]}}')"""
    )
    is_single_value = (
        f"size(pair) = 2 AND {wire.let('marker', 'get(pair, 1)', marker_condition)}"
    )
    result = wire.let("document", "pair[0]", f"struct({elements_sql} AS texts)")
    pair = (
        f"{wire.parse(wrapped_body, f'{_END_MARKER} array<{data_type}>')}.{_END_MARKER}"
    )
    return wire.let("pair", pair, f"if({is_single_value}, {result}, NULL)")
