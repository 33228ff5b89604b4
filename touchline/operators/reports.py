"""Per-match reports that combine the score, shot, card and pressure feeds.

Alerts are unioned with the events rather than joined to them. Each alert row sorts immediately
before the action that triggered it and goes through the same window or aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    try_divide,
    when,
)

from touchline.functions.clock import match_clock
from touchline.functions.counts import count_flags, event_flags
from touchline.functions.events import (
    is_goal,
    is_home,
    is_type,
    has_type,
    match_key,
    name_or_unknown,
    side,
)
from touchline.functions.pitch import in_attacking_third, is_action
from touchline.operators.ordered import match_order, running_row_number, total
from touchline.operators.pressure import pressure_alerts
from touchline.operators.score import with_running_score
from touchline.rules import DEFAULT_RULE, HOME_TEAM, UNKNOWN_NAME, PressureRule

_MAX_MATCH_SECONDS = 3 * 3600


def match_report(events: DataFrame, rule: PressureRule = DEFAULT_RULE) -> DataFrame:
    """Compute each team's match totals and its share of the match's attacking-third actions.

    Events are pre-aggregated by team, so each window partition has only one row per team.
    """
    metrics = ("events", "passes", "carries", "shots", "goals", "cards", "zone_actions")
    typed = events.filter(has_type())
    flagged = typed.select(
        match_key(),
        name_or_unknown("team").alias("team"),
        *event_flags(*metrics, rule=rule)
    )
    alerts = pressure_alerts(events, rule).select(
        "match_id", "team", lit(True).alias("alerts")
    )
    team_totals = (
        flagged.unionByName(alerts, allowMissingColumns=True)
        .groupBy("match_id", "team")
        .agg(*count_flags(*metrics, "alerts"))
    )
    match_zone_actions = F.sum("zone_actions").over(Window.partitionBy("match_id"))
    return team_totals.withColumn(
        "zone_share", try_divide("zone_actions", match_zone_actions)
    )


def match_timeline(events: DataFrame, rule: PressureRule = DEFAULT_RULE) -> DataFrame:
    """List each match's goals, shots, cards and pressure alerts in order, with the running score."""
    order = match_order(events)
    plays = events.filter(is_type("SHOT", "CARD")).select(
        "seq",
        match_key(),
        name_or_unknown("team").alias("team"),
        match_clock(),
        when(is_goal(), "goal")
        .when(is_type("SHOT"), "shot")
        .otherwise("card")
        .alias("kind"),
        when(is_goal(), side(is_home())).alias("side"),
    )
    alerts = (
        pressure_alerts(events, rule, order)
        .drop("insight")
        .withColumn("kind", lit("pressure"))
    )
    entries = order.prepared(plays.unionByName(alerts, allowMissingColumns=True))
    entries = entries.withColumn("is_play", col("kind") != "pressure")
    timeline = with_running_score(
        entries, order.then_by("is_play"), moment_no=running_row_number()
    )
    return timeline.select(
        "match_id",
        "moment_no",
        "seq",
        "kind",
        "team",
        "match_clock",
        "goals_home",
        "goals_away",
    )


def game_state_splits(
    events: DataFrame, rule: PressureRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each side's totals while leading, level and trailing. A goal counts towards the state before it."""
    order = match_order(events)
    metrics = ("events", "passes", "shots", "goals", "cards")
    plays = events.filter(has_type()).select(
        "seq", match_key(), is_home().alias("is_home"), *event_flags(*metrics)
    )
    alerts = order.prepared(pressure_alerts(events, rule, order, is_home=is_home()))
    alerts = alerts.select(
        "seq", "match_id", "is_home", *(lit(False).alias(name) for name in metrics)
    )
    combined = plays.unionByName(alerts).withColumn("alerts", ~col("events"))

    side_sign = when(col("is_home"), 1).otherwise(-1)
    goal_increment = col("goals").cast("int")
    with_home_lead = order.then_by("events").scan(
        combined, home_lead=total(side_sign * goal_increment)
    )
    lead = side_sign * col("home_lead") - goal_increment
    state = (
        when(lead > 0, "leading")
        .when(lead == 0, "level")
        .otherwise("trailing")
        .alias("game_state")
    )
    return with_home_lead.groupBy("match_id", side(col("is_home")), state).agg(
        *count_flags(*metrics, "alerts")
    )


def attack_momentum(events: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Compute the rolling difference between home and away attacking-third actions for each minute of play.

    Actions are pre-aggregated by minute, so each window partition has at most 180 rows.
    """
    time = col("start_loc.time")
    is_home_team = name_or_unknown("team") == HOME_TEAM
    per_minute = (
        events.filter(
            is_action()
            & in_attacking_third()
            & (time >= 0)
            & (time < _MAX_MATCH_SECONDS)
        )
        .groupBy(match_key(), floor(time / 60).cast("int").alias("minute"))
        .agg(
            count_if(is_home_team).alias("home_actions"),
            count_if(~is_home_team).alias("away_actions"),
        )
        .withColumn(
            "quiet_from",
            lag("minute", 1, -1).over(Window.partitionBy("match_id").orderBy("minute"))
            + 1,
        )
        .withColumn("match_minute", explode(sequence("quiet_from", "minute")))
    )
    is_gap = col("match_minute") < col("minute")
    counts = [
        when(is_gap, 0).otherwise(col(name)).alias(name)
        for name in ("home_actions", "away_actions")
    ]
    rolling_window = (
        Window.partitionBy("match_id")
        .orderBy("match_minute")
        .rowsBetween(1 - window_minutes, 0)
    )
    momentum = F.sum(col("home_actions") - col("away_actions")).over(rolling_window)
    return per_minute.select("match_id", "match_minute", *counts).withColumn(
        "momentum", momentum
    )


def insight_digest(insights: DataFrame) -> DataFrame:
    """Aggregate decoded insights by match, team and label, counting distinct match clocks to exclude resends."""
    return (
        insights.filter(col("insight").isNotNull())
        .groupBy(
            match_key(), coalesce("team", lit(UNKNOWN_NAME)).alias("team"), "insight"
        )
        .agg(
            count("*").alias("records"),
            count_distinct("match_clock").alias("moments"),
            min_by("match_clock", "log_offset").alias("first_clock"),
            max_by("match_clock", "log_offset").alias("last_clock"),
        )
    )
