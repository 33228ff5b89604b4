"""Builders for synthetic test events and records."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline import schemas

START = datetime(2025, 9, 1, 23, 59, tzinfo=UTC)
HOME = {"id": "FIFATMA", "name": "Team A"}
AWAY = {"id": "AWAY", "name": "Team B"}


def item(name: str | None) -> dict:
    return {"id": name, "name": name}


def make_location(
    time: float | None = 0.0, x: float | None = 0.5, y: float | None = 0.5
) -> dict:
    return {"frame": 1, "time": time, "x": x, "y": y}


def event(
    kind: str | None = "PASS",
    team: dict | None = HOME,
    x: float | None = 0.8,
    ms: float = 0,
    **overrides
) -> dict:
    """Build a first-half event for match ``M``, published ``ms`` milliseconds after :data:`START`.

    By default the event starts in the home team's zone.
    """
    return {
        "match_id": "M",
        "published_at": START + timedelta(milliseconds=ms),
        "event_index": 1,
        "period_no": 1,
        "team": team,
        "event_type": kind and item(kind),
        "subtypes": None,
        "start_loc": make_location(x=x),
        "end_loc": make_location(),
        "from_player": None,
        "to_player": None,
    } | overrides


def goal(team: dict | None = HOME, **overrides) -> dict:
    return event("SHOT", team, subtypes=[item("GOAL")], **overrides)


def numbered(events: Iterable[dict]) -> list[dict]:
    """Return the events with any missing ``seq`` set to the event's 1-based position."""
    return [{"seq": seq} | row for seq, row in enumerate(events, start=1)]


def to_event_payload(row: dict) -> dict:
    return {
        json_key: row[column] for column, json_key in schemas.EVENT_JSON_KEYS.items()
    }


def record(
    offset: int,
    value: str | None,
    key: str | None = "M",
    sent: datetime = START,
    partition: int = 0,
) -> dict:
    position = {"log_offset": offset, "partition_no": partition}
    return position | {"record_key": key, "record_value": value, "record_ts": sent}


def as_record(row: dict) -> dict:
    return record(
        row["seq"],
        json.dumps(to_event_payload(row)),
        row["match_id"],
        row["published_at"],
    )


def table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def create_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return frame(spark, numbered(events), schemas.EVENTS_SCHEMA)


def create_records_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return frame(spark, records, schemas.RECORDS_SCHEMA)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, sorted by those columns."""
    return [tuple(row) for row in df.orderBy(*columns).select(*columns).collect()]
