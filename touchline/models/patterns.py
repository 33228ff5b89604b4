"""Mine short sequences of play that lead to a shot significantly more often than the base rate."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from touchline.functions.events import is_type, match_key, name_or_unknown
from touchline.functions.pitch import (
    LENGTH_M,
    in_regular_time,
    lateral_offset_m,
    on_pitch,
    distance_to_goal_line_m,
)
from touchline.models.training import HOLDOUT_FROM
from touchline.operators.ordered import match_order, previous_row
from touchline.operators.possession import is_same_possession
from touchline.rules import ACTION_TYPES
from touchline.sources.files import materialize

STEP_TYPES = ("RECOVERY", "RESTART", *ACTION_TYPES)

# Half the width of the penalty area.
_WING_THRESHOLD_M = 20.16

# Minimum z-score above the base rate. Set high to limit false positives, as thousands of patterns are tested.
_CONFIDENCE_Z = 3.0


def count_patterns(
    events: DataFrame, max_length: int = 3, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Count each sequence of up to ``max_length`` consecutive steps by one team, and how often its next step was a shot.

    A step is an event type paired with a pitch zone. The empty pattern matches every step.
    """
    steps = events.filter(is_type(*STEP_TYPES) & in_regular_time()).select(
        "seq",
        match_key(),
        name_or_unknown("team").alias("team"),
        "period_no",
        is_type("SHOT").alias("is_shot"),
        (col("published_at") >= lit(holdout_from)).alias("is_test"),
        array(_step_label()).alias("step"),
    )
    order = match_order(events)
    steps = (
        order.backward()
        .scan(steps, after=previous_row("team", "period_no", "is_shot"))
        .withColumn("run", col("step"))
    )
    for _ in range(max_length - 1):
        extended_run = when(
            is_same_possession("before"), concat("before.run", "step")
        ).otherwise(col("step"))
        steps = (
            order.scan(steps, before=previous_row("team", "period_no", "run"))
            .withColumn("run", extended_run)
            .drop("before")
        )
    led_to_shot = is_same_possession("after") & col("after.is_shot")
    is_test = col("is_test")
    suffix = F.slice("run", array_size("run") - col("length") + 1, col("length"))
    return (
        steps.withColumn("length", explode(sequence(lit(0), array_size("run"))))
        .groupBy(array_join(suffix, " > ").alias("pattern"), "length")
        .agg(
            count_if(~is_test).alias("occurrences"),
            count_if(~is_test & led_to_shot).alias("shots"),
            count_if(is_test).alias("test_occurrences"),
            count_if(is_test & led_to_shot).alias("test_shots"),
        )
    )


def discover_patterns(
    events: DataFrame,
    max_length: int = 3,
    min_shots: int = 3,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Return the patterns whose shot rate is significantly above the base rate across all steps.

    Patterns are selected on the training set only. ``lift`` is the ratio of the shot rate to the base rate on
    the training set, and ``test_lift`` is the same ratio on the holdout set.
    """
    rates = {
        "shot_rate": try_divide("shots", "occurrences"),
        "test_shot_rate": try_divide("test_shots", "test_occurrences"),
    }
    counts = materialize(
        count_patterns(events, max_length, holdout_from), "patterns"
    ).withColumns(rates)
    base_rate, test_base_rate = (
        lit(rate)
        for rate in counts.filter(col("length") == 0).agg(*map(F.max, rates)).first()
    )
    is_significant = _wilson_lower_bound(col("shots"), col("occurrences")) > base_rate
    return counts.filter((col("shots") >= min_shots) & is_significant).withColumns(
        {
            "lift": try_divide("shot_rate", base_rate),
            "test_lift": try_divide("test_shot_rate", test_base_rate),
        }
    )


def _step_label() -> Column:
    distance_ratio = distance_to_goal_line_m() / LENGTH_M
    band = (
        when(distance_ratio <= 1 / 6, "box")
        .when(distance_ratio <= 1 / 3, "attack")
        .when(distance_ratio <= 2 / 3, "middle")
        .otherwise("defence")
    )
    lane = when(lateral_offset_m() > _WING_THRESHOLD_M, "wing").otherwise("centre")
    zone = when(on_pitch("start_loc"), concat_ws("-", band, lane)).otherwise("unplaced")
    return concat_ws("@", "event_type.name", zone)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _CONFIDENCE_Z * sqrt(
        successes * try_divide(trials - successes, trials) + _CONFIDENCE_Z**2 / 4
    )
    return (successes + _CONFIDENCE_Z**2 / 2 - margin) / (trials + _CONFIDENCE_Z**2)
