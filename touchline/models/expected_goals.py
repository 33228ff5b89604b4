"""Expected goals (xG): the probability that a shot scores, given its location and whether it was a header."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import atan2, col, hypot, lit, log1p, when

from touchline.functions.events import (
    has_subtype,
    is_goal,
    is_type,
    log_order_columns,
    alias_columns,
)
from touchline.functions.pitch import (
    GOAL_WIDTH_M,
    has_grid_position,
    lateral_offset_m,
    distance_to_goal_line_m,
)
from touchline.models.training import HOLDOUT_FROM, class_probability, fit_classifier
from touchline.operators.feeds import shot_alerts

FEATURES = ("distance_m", "log_distance", "goal_angle", "is_header")

HIGH_DANGER_FROM, MEDIUM_DANGER_FROM = 0.3, 0.1


def build_shot_features(
    events: DataFrame, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Return the outcome and point-in-time features of each shot with a grid position. Supports streaming input."""
    return events.filter(is_type("SHOT") & has_grid_position()).select(
        *log_order_columns(events),
        is_goal().alias("is_goal"),
        (col("published_at") >= lit(holdout_from)).alias("is_test"),
        *alias_columns(_feature_columns()),
    )


def fit_expected_goals(shots: DataFrame) -> PipelineModel:
    """Fit the model on the training rows from :func:`build_shot_features`. Call ``save`` on it to persist it."""
    return fit_classifier(shots, FEATURES, col("is_goal"), penalty=0.01)


def rate_shots(shots: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict ``xg`` for each row from :func:`build_shot_features`. Supports streaming input."""
    columns = [*log_order_columns(shots), "is_goal", "is_test", "distance_m"]
    return model.transform(shots).select(*columns, class_probability(1).alias("xg"))


def rate_shot_alerts(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Return an alert for every shot, with its ``xg`` and ``danger`` level. Supports streaming input.

    Shots without a grid position are ``unrated``, with null ``distance_m`` and ``xg``.
    """
    features = {
        name: when(has_grid_position(), value).otherwise(0.0)
        for name, value in _feature_columns().items()
    }
    alerts = shot_alerts(
        events, is_goal=is_goal(), is_rated=has_grid_position(), **features
    )
    xg = col("xg")
    danger = (
        when(xg >= HIGH_DANGER_FROM, "high")
        .when(xg >= MEDIUM_DANGER_FROM, "medium")
        .when(xg > 0, "low")
    )
    rated_alerts = model.transform(alerts).select(
        *log_order_columns(events),
        "match_id",
        "team",
        "match_clock",
        "message",
        "is_goal",
        when(col("is_rated"), col("distance_m")).alias("distance_m"),
        when(col("is_rated"), class_probability(1)).alias("xg"),
    )
    return rated_alerts.withColumn("danger", danger.otherwise("unrated"))


def _feature_columns() -> dict[str, Column]:
    dx = distance_to_goal_line_m()
    dy = lateral_offset_m()
    distance = hypot(dx, dy)
    angle = atan2(dy + GOAL_WIDTH_M / 2, dx) - atan2(dy - GOAL_WIDTH_M / 2, dx)
    values = (distance, log1p(distance), angle, has_subtype("HEAD").cast("double"))
    return dict(zip(FEATURES, values, strict=True))
