"""Batch queries for each stage of the pressure detector, from input actions to alerts."""

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    zeroifnull,
)

from touchline.functions.clock import CLOCKS, clock_seconds, format_clock
from touchline.functions.events import (
    log_order_columns,
    match_key,
    name_or_unknown,
    alias_columns,
)
from touchline.functions.pitch import in_attacking_third, is_action
from touchline.operators.ordered import KeyOrder, match_order
from touchline.operators.pressure.handover import detect_across_slices
from touchline.operators.pressure.scan import (
    raises_alert,
    select_timed_actions,
    window_ticks,
)
from touchline.rules import DEFAULT_RULE, PRESSURE_INSIGHT, PressureRule

# Sentinel window_ms value in sweep results for a window that never expires.
NO_EXPIRY = -1


def on_ball_actions(
    events: DataFrame, rule: PressureRule = DEFAULT_RULE, **extra: Column
) -> DataFrame:
    """Select the passes, shots and carries that have an x coordinate, with any ``extra`` event columns."""
    return events.filter(is_action(rule)).select(
        *log_order_columns(events),
        match_key(),
        name_or_unknown("team").alias("team"),
        col("event_type.name").alias("type_name"),
        "period_no",
        col("start_loc.x").alias("x"),
        *alias_columns(extra),
    )


def attacking_third(events: DataFrame, rule: PressureRule = DEFAULT_RULE) -> DataFrame:
    """Return the on-ball actions, with ``in_zone`` flagging those that start in their team's attacking third."""
    return on_ball_actions(events, rule, in_zone=in_attacking_third(rule))


def select_streak_actions(
    events: DataFrame,
    rule: PressureRule,
    order: KeyOrder | None = None,
    stride: int = 1,
    **extra: Column,
) -> DataFrame:
    """Select every ``stride``-th action of each streak, with its ``clock``, detector state and ``extra`` columns."""
    actions = select_timed_actions(events, rule, *alias_columns(extra))
    return detect_across_slices(
        actions, order or match_order(events), [window_ticks(rule)], [stride]
    ).filter(raises_alert(stride))


def pressure_windows(events: DataFrame, rule: PressureRule = DEFAULT_RULE) -> DataFrame:
    """Return each attacking-third action with its window's first action and the time elapsed since then."""
    elapsed = _ticks_to_millis(col("clock") - col("window_clock"), rule).alias(
        "elapsed_ms"
    )
    return select_streak_actions(events, rule).select(
        *log_order_columns(events), "match_id", "team", "window_seq", elapsed
    )


def pressure_streaks(events: DataFrame, rule: PressureRule = DEFAULT_RULE) -> DataFrame:
    """Return each attacking-third action with its window, streak and position in that streak."""
    columns = ["match_id", "team", "window_seq", "streak_seq", "streak_pos"]
    return select_streak_actions(events, rule).select(
        *log_order_columns(events), *columns
    )


def pressure_alerts(
    events: DataFrame,
    rule: PressureRule = DEFAULT_RULE,
    order: KeyOrder | None = None,
    **extra: Column,
) -> DataFrame:
    """Return one insight per action that raises an alert, with any ``extra`` event columns."""
    alerts = select_streak_actions(
        events, rule, order, rule.min_actions, seconds=clock_seconds(), **extra
    )
    return to_insights(alerts, *extra)


def to_insights(alerts: DataFrame, *extra: Column | str) -> DataFrame:
    """Format alert rows as insights. ``alerts`` must have a ``seconds`` column with the time to display."""
    label = lit(PRESSURE_INSIGHT).alias("insight")
    return alerts.select(
        *log_order_columns(alerts),
        "match_id",
        "team",
        label,
        format_clock(col("seconds")),
        *extra,
    )


def rule_sweep(
    events: DataFrame,
    windows_ms: Sequence[int | None] = (5_000, 10_000, 30_000, None),
    thresholds: Sequence[int] = (5, 10, 15),
    rule: PressureRule = DEFAULT_RULE,
) -> DataFrame:
    """Count the alerts for each combination of window length and threshold, shuffling the actions once."""
    ms_by_ticks = {
        window_ticks(replace(rule, window_ms=ms)): NO_EXPIRY if ms is None else ms
        for ms in windows_ms
    }
    exploded_thresholds = explode(lit(sorted(set(thresholds))))
    per_match = (
        detect_across_slices(
            select_timed_actions(events, rule),
            match_order(events),
            list(ms_by_ticks),
            thresholds,
        )
        .withColumn("min_actions", exploded_thresholds)
        .filter(raises_alert(col("min_actions")))
        .groupBy("length", "min_actions", "match_id")
        .agg(
            count("*").alias("alerts"),
            count_if(col("team") == rule.home_team).alias("home_alerts"),
        )
    )
    totals = per_match.groupBy("length", "min_actions").agg(
        F.sum("alerts").alias("alerts"),
        F.sum("home_alerts").alias("home_alerts"),
        count("*").alias("matches"),
    )
    settings = events.sparkSession.createDataFrame(
        pa.table({"length": [*ms_by_ticks], "window_ms": [*ms_by_ticks.values()]})
    )
    counts = [
        zeroifnull(name).alias(name) for name in ("alerts", "home_alerts", "matches")
    ]
    return (
        settings.withColumn("min_actions", exploded_thresholds)
        .join(totals, ["length", "min_actions"], "left")
        .select("window_ms", "min_actions", *counts)
    )


def _ticks_to_millis(ticks: Column, rule: PressureRule) -> Column:
    return call_function("div", ticks, lit(CLOCKS[rule.clock].ticks_per_ms))
