"""Goals and scores. A goal is credited to the side that shot, and resent goals are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from touchline.functions import messages
from touchline.functions.clock import match_clock
from touchline.functions.events import (
    is_goal,
    is_home,
    has_type,
    log_order_columns,
    match_key,
    alias_columns,
    side,
)
from touchline.operators.ordered import KeyOrder, RunningAggregate, match_order, total
from touchline.rules import HOME_TEAM_ID


def goal_events(
    events: DataFrame, home_team_id: str = HOME_TEAM_ID, **extra: Column
) -> DataFrame:
    """Return every goal with its scoring side and any ``extra`` event columns."""
    columns = [
        match_key(),
        side(is_home(home_team_id)),
        match_clock(),
        *alias_columns(extra),
    ]
    return events.filter(is_goal()).select(*log_order_columns(events), *columns)


def goal_counts(home_team_id: str = HOME_TEAM_ID) -> list[Column]:
    """Return the ``goals_home`` and ``goals_away`` aggregate expressions for a group of events."""
    home = is_home(home_team_id)
    return [
        count_if(is_goal() & home).alias("goals_home"),
        count_if(is_goal() & ~home).alias("goals_away"),
    ]


def match_score(events: DataFrame, home_team_id: str = HOME_TEAM_ID) -> DataFrame:
    """Compute the score of every match that has a typed event, including goalless matches."""
    return (
        events.filter(has_type()).groupBy(match_key()).agg(*goal_counts(home_team_id))
    )


def running_score(
    events: DataFrame,
    home_team_id: str = HOME_TEAM_ID,
    order: KeyOrder | None = None,
    **extra: Column,
) -> DataFrame:
    """Return the score after each goal, with its feed message and any ``extra`` event columns."""
    order = order or match_order(events, only=is_goal())
    return format_score_feed(
        with_running_score(
            order.prepared(goal_events(events, home_team_id, **extra)), order
        ),
        *extra,
    )


def with_running_score(
    df: DataFrame, order: KeyOrder, **aggregates: RunningAggregate
) -> DataFrame:
    """Add ``goals_home`` and ``goals_away`` as running row counts per ``side``, plus other running ``aggregates``."""
    counts = {f"goals_{name}": total(col("side") == name) for name in ("home", "away")}
    return order.scan(df, **counts, **aggregates)


def format_score_feed(scores: DataFrame, *extra: str) -> DataFrame:
    """Format goals and their running scores as score feed rows."""
    feed = scores.select(
        *log_order_columns(scores),
        "match_id",
        "match_clock",
        "goals_home",
        "goals_away",
        *extra,
    )
    return feed.withColumn("message", messages.render_message(messages.GOAL))
