"""In-play probabilities of a home win, a draw and an away win."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    get,
    inline,
    lit,
    sign,
    sqrt,
    struct,
)

from touchline.functions.events import is_goal, is_home, is_type, has_type, match_key
from touchline.functions.pitch import in_attacking_third, is_action
from touchline.models.training import (
    HOLDOUT_FROM,
    class_probability,
    clamp,
    fit_classifier,
)
from touchline.operators.score import goal_counts
from touchline.sources.files import materialize

MINUTES = (15, 30, 45, 60, 75)
RESULTS = ("away", "draw", "home")

_FULL_TIME_MINUTES = 90


def build_match_states(
    events: DataFrame,
    minutes: Sequence[int] = MINUTES,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Compute each side's totals before each of ``minutes``. ``label`` is the result's index in :data:`RESULTS`."""
    metric_filters = {
        "goals": is_goal(),
        "shots": is_type("SHOT"),
        "zone": is_action() & in_attacking_third(),
    }
    end_time = col("end_loc.time")

    def build_state(minute: int) -> Column:
        before_cutoff = (end_time >= 0) & (end_time < 60 * minute)
        counts = [
            count_if(before_cutoff & metric_filter & side_filter).alias(
                f"{metric}_{side}"
            )
            for metric, metric_filter in metric_filters.items()
            for side, side_filter in (("home", is_home()), ("away", ~is_home()))
        ]
        return struct(lit(minute).alias("match_minute"), *counts)

    matches = events.groupBy(match_key()).agg(
        bool_or(has_type()).alias("has_score"),
        (F.min("published_at") >= lit(holdout_from)).alias("is_test"),
        array(*map(build_state, minutes)).alias("states"),
        *goal_counts(),
    )
    label = (sign(col("goals_home") - col("goals_away")) + 1).cast("int").alias("label")
    return matches.filter("has_score").select(
        "match_id", "is_test", label, inline("states")
    )


def predict_win_probabilities(
    events: DataFrame, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Train on matches before ``holdout_from`` and predict every match's outcome at 15-minute intervals."""
    elapsed_fraction = col("match_minute") / _FULL_TIME_MINUTES
    goal_diff = clamp(col("goals_home") - col("goals_away"), -3, 3)
    # The potential change in score scales with the square root of the time remaining.
    time_factor = sqrt(1 - elapsed_fraction)
    features = {
        "lead": goal_diff / time_factor,
        "margin": F.abs(goal_diff) / time_factor,
        "shot_edge": _smoothed_home_advantage("shots", 4) * time_factor,
        "zone_edge": _smoothed_home_advantage("zone", 20) * time_factor,
    }
    states = materialize(
        build_match_states(events, holdout_from=holdout_from).withColumns(features),
        "states",
    )
    model = fit_classifier(
        states, list(features), col("label"), classes=len(RESULTS), penalty=0.01
    )
    return model.transform(states).select(
        "match_id",
        "match_minute",
        "goals_home",
        "goals_away",
        get(lit(list(RESULTS)), "label").alias("result"),
        "is_test",
        *(
            class_probability(RESULTS.index(result)).alias(f"p_{result}")
            for result in reversed(RESULTS)
        ),
    )


def _smoothed_home_advantage(metric: str, smoothing: int) -> Column:
    """Return the home advantage in ``metric``, from -1 to 1. Totals below ``smoothing`` shrink it towards 0."""
    home = col(f"{metric}_home")
    away = col(f"{metric}_away")
    return (home - away) / (home + away + smoothing)
