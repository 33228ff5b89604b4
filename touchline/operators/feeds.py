"""Stateless feeds that work on both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from touchline.functions import messages
from touchline.functions.clock import clock_seconds, match_clock
from touchline.functions.events import (
    is_type,
    has_type,
    log_order_columns,
    match_key,
    name_or_unknown,
    alias_columns,
)
from touchline.rules import UNKNOWN_ALERT_MATCH


def default_identifiers(events: DataFrame) -> DataFrame:
    """Select each event's match ID and team, filling missing values with defaults.

    ``match_id`` is used for score and pressure; ``alert_match_id`` is used for shots and cards.
    """
    return events.select(
        *log_order_columns(events),
        match_key(),
        match_key(UNKNOWN_ALERT_MATCH).alias("alert_match_id"),
        "event_index",
        "period_no",
        col("event_type.name").alias("type_name"),
        name_or_unknown("team").alias("team"),
    )


def typed_events(events: DataFrame) -> DataFrame:
    """Keep the events that have a type, as consumers require, and apply :func:`default_identifiers`."""
    return default_identifiers(events.filter(has_type()))


def clock_labels(events: DataFrame) -> DataFrame:
    """Return each event's end time in whole seconds and as a formatted match clock."""
    return events.select(
        *log_order_columns(events),
        "match_id",
        clock_seconds().alias("seconds"),
        match_clock(),
    )


def shot_alerts(events: DataFrame, **extra: Column) -> DataFrame:
    """Build an alert for every shot, including goals, with any ``extra`` event columns."""
    return _build_team_notices(events.filter(is_type("SHOT")), messages.SHOT, extra)


def card_alerts(events: DataFrame, **extra: Column) -> DataFrame:
    """Build an alert for every card, regardless of colour, with any ``extra`` event columns."""
    return _build_team_notices(events.filter(is_type("CARD")), messages.CARD, extra)


def pass_commentary(events: DataFrame) -> DataFrame:
    """Build a commentary message for every pass."""
    passes = events.filter(is_type("PASS")).select(
        *log_order_columns(events),
        "match_id",
        name_or_unknown("from_player").alias("passer"),
        name_or_unknown("to_player").alias("receiver"),
        match_clock(),
    )
    return passes.withColumn("message", messages.render_message(messages.PASS))


def insight_feed(insights: DataFrame) -> DataFrame:
    """Add a human-readable ``message`` to each insight."""
    return insights.withColumn(
        "message", messages.render_message(messages.INSIGHT_TEMPLATE)
    )


def _build_team_notices(
    events: DataFrame, template: str, extra: dict[str, Column]
) -> DataFrame:
    match_id = match_key(UNKNOWN_ALERT_MATCH)
    team = name_or_unknown("team").alias("team")
    alerts = events.select(
        *log_order_columns(events), match_id, team, match_clock(), *alias_columns(extra)
    )
    return alerts.withColumn("message", messages.render_message(template))
