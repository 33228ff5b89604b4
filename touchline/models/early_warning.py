"""Predict from a streak's first actions whether it will trigger a pressure alert."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, log1p, tanh, when

from touchline.functions.events import is_type
from touchline.functions.pitch import LENGTH_M, distance_to_goal_line_m
from touchline.models.training import (
    HOLDOUT_FROM,
    class_probability,
    clamp,
    fit_classifier,
)
from touchline.operators.pressure.alerts import select_streak_actions
from touchline.operators.pressure.scan import window_ticks
from touchline.rules import DEFAULT_RULE, PressureRule
from touchline.sources.files import materialize

WARNING_STREAK_POSITION = 3
FEATURES = ("slack", "has_time", "metres_out", "has_shot")


def build_streak_features(
    events: DataFrame,
    rule: PressureRule = DEFAULT_RULE,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Return each streak's point-in-time features as of its third action, with the ``becomes_alert`` label."""
    actions = select_streak_actions(
        events,
        rule,
        is_test=col("published_at") >= lit(holdout_from),
        metres_out=clamp(distance_to_goal_line_m(), 0.0, LENGTH_M),
        is_shot=is_type("SHOT"),
    )
    position = col("streak_pos")

    def value_at(target_position: int, column: str) -> Column:
        return F.max(when(position == target_position, col(column)))

    time_left = window_ticks(rule) - (
        value_at(WARNING_STREAK_POSITION, "clock")
        - value_at(WARNING_STREAK_POSITION, "window_clock")
    ).cast("double")
    ticks_per_action = (
        value_at(WARNING_STREAK_POSITION, "clock") - value_at(1, "clock")
    ) / (WARNING_STREAK_POSITION - 1)
    time_needed = greatest(
        ticks_per_action * (rule.min_actions - WARNING_STREAK_POSITION), lit(0.0)
    )
    slack = clamp(log1p(time_left) - log1p(time_needed), -3.0, 3.0)
    return (
        actions.filter(
            (position <= WARNING_STREAK_POSITION) | (position == rule.min_actions)
        )
        .groupBy("match_id", "team", "streak_seq")
        .agg(
            *(
                value_at(WARNING_STREAK_POSITION, name).alias(name)
                for name in ("seq", "is_test", "metres_out")
            ),
            bool_or(position == rule.min_actions).alias("becomes_alert"),
            slack.alias("slack"),
            tanh(4 * slack).alias("has_time"),
            bool_or(col("is_shot") & (position <= WARNING_STREAK_POSITION))
            .cast("double")
            .alias("has_shot"),
        )
        .filter(col("seq").isNotNull())
    )


def predict_early_warnings(
    events: DataFrame,
    rule: PressureRule = DEFAULT_RULE,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Train on streaks before ``holdout_from``, then predict every streak's alert probability at its third action."""
    streak_features = materialize(
        build_streak_features(events, rule, holdout_from), "openings"
    )
    model = fit_classifier(streak_features, FEATURES, col("becomes_alert"))
    columns = ["seq", "match_id", "team", "becomes_alert", "is_test"]
    return model.transform(streak_features).select(
        *columns, class_probability(1).alias("probability")
    )
