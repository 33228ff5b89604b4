"""Batch queries that detect sustained attacking pressure in stored match events."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.clock import CLOCKS
from touchline.operators import pressure
from touchline.rules import MATCH_TIME_RULE
from touchline.sources.tables import read_events


def on_ball_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passes, shots and carries that have a position. These are the detector's only input."""
    return pressure.on_ball_actions(read_events(spark, data_dir))


def attacking_third(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-ball actions, flagging those that start in the team's attacking third."""
    return pressure.attacking_third(read_events(spark, data_dir))


def pressure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each attacking-third action to a ten-second window anchored at the window's first action."""
    return pressure.pressure_windows(read_events(spark, data_dir))


def pressure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the consecutive attacking-third actions within each window."""
    return pressure.pressure_streaks(read_events(spark, data_dir))


def pressure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a team has ten consecutive attacking-third actions within one ten-second window."""
    return pressure.pressure_alerts(read_events(spark, data_dir))


def pressure_alerts_match_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts using a 150-second match-time window, so results do not depend on the publish rate."""
    clock_ms = CLOCKS[MATCH_TIME_RULE.clock].read()
    return pressure.pressure_alerts(
        read_events(spark, data_dir), MATCH_TIME_RULE, clock_ms=clock_ms
    )


def pressure_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts for each combination of four window lengths and three thresholds, to tune the detector."""
    return pressure.rule_sweep(read_events(spark, data_dir))
