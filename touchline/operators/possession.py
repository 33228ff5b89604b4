"""Possessions (consecutive events by one team in one period) and their outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from touchline.functions.events import is_goal, is_type, match_key, name_or_unknown
from touchline.functions.pitch import in_attacking_third
from touchline.operators.ordered import (
    KeyOrder,
    latest,
    match_order,
    running_row_number,
    previous_row,
    total,
)
from touchline.operators.pressure import on_ball_actions, pressure_alerts
from touchline.rules import ACTION_TYPES, DEFAULT_RULE, PressureRule


def is_same_possession(struct_column: str) -> Column:
    """Check whether ``struct_column`` has the current row's team and period. False if the struct is null."""
    same_team, same_period = (
        col(struct_column)[name].eqNullSafe(col(name)) for name in ("team", "period_no")
    )
    return same_team & same_period


def possession_chains(events: DataFrame) -> DataFrame:
    """Sessionize each match's actions into possession chains by team and period, and aggregate each chain."""
    order = match_order(events)
    actions = on_ball_actions(
        events,
        in_zone=in_attacking_third(),
        is_goal=is_goal(),
        start_time=col("start_loc.time"),
        end_time=col("end_loc.time"),
    )
    with_previous = order.scan(actions, before=previous_row("team", "period_no"))
    with_chain_no = order.scan(
        with_previous, chain_no=total(~is_same_possession("before"))
    )
    return with_chain_no.groupBy("match_id", "chain_no", "team", "period_no").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        count("*").alias("actions"),
        count_if(_has_type_name("PASS")).alias("passes"),
        count_if(_has_type_name("SHOT")).alias("shots"),
        count_if("is_goal").alias("goals"),
        count_if("in_zone").alias("zone_actions"),
        (max_by("end_time", "seq") - min_by("start_time", "seq")).alias("duration_s"),
    )


def goal_buildups(events: DataFrame) -> DataFrame:
    """Summarize the uninterrupted sequence of passes and carries before each goal, including the assist."""
    plays = _select_plays(
        events,
        ACTION_TYPES,
        col("from_player.id").alias("player"),
        col("to_player.id").alias("to"),
    )
    sequences = _filter_shot_sequences(
        plays, match_order(events), lit(False), "is_goal", "player"
    ).filter("shot.is_goal")
    goal_keys = [
        col("shot.seq").alias("goal_seq"),
        "match_id",
        "team",
        col("shot.player").alias("scorer_id"),
    ]
    buildups = sequences.groupBy(*goal_keys).agg(
        F.max(when(_has_type_name("PASS"), struct("seq", "player", "to"))).alias(
            "last_pass"
        ),
        count_if(_has_type_name("PASS")).alias("passes"),
        count_if(_has_type_name("CARRY")).alias("carries"),
        count_distinct("player").alias("players"),
    )
    assist = when(
        col("last_pass.to") == col("scorer_id"), col("last_pass.player")
    ).alias("assist_id")
    return buildups.select(
        col("goal_seq").alias("seq"),
        "match_id",
        "team",
        "scorer_id",
        assist,
        "passes",
        "carries",
        "players",
    )


def counter_attacks(events: DataFrame, within_seconds: float = 60) -> DataFrame:
    """Find recoveries that lead to a same-team shot within the time limit, through passes and carries only."""
    plays = _select_plays(
        events, ("RECOVERY", *ACTION_TYPES), col("start_loc.time").alias("time")
    )
    sequences = _filter_shot_sequences(
        plays, match_order(events), _has_type_name("RECOVERY"), "is_goal", "time"
    )
    attacks = sequences.filter(_has_type_name("RECOVERY")).select(
        col("shot.seq").alias("shot_seq"),
        col("seq").alias("recovery_seq"),
        "match_id",
        "team",
        (col("rows_left") - col("shot.rows_left") - 1).alias("moves"),
        (col("shot.time") - col("time")).alias("seconds"),
        col("shot.is_goal").alias("is_goal"),
    )
    return attacks.filter(col("seconds").between(0, within_seconds))


def alert_outcomes(events: DataFrame, rule: PressureRule = DEFAULT_RULE) -> DataFrame:
    """Summarize each pressure alert's outcome, from its triggering action to the end of the possession.

    The ranges of several alerts can overlap, so their totals are computed as differences of running
    totals. This takes one pass regardless of how many alerts a possession has.
    """
    order = match_order(events)
    key_columns = ["seq", "match_id", "team", "period_no"]
    metrics = {"actions": lit(True), "shots": is_type("SHOT"), "goals": is_goal()}
    actions = on_ball_actions(events, rule, **metrics).select(*key_columns, *metrics)
    alerts = order.prepared(
        pressure_alerts(events, rule, order, period_no=col("period_no")).select(
            *key_columns
        )
    )
    # Union each alert in as a zero-count marker row that sorts just before its triggering action.
    combined = actions.unionByName(
        alerts.withColumns(dict.fromkeys(metrics, lit(False)))
    )
    reverse_order = order.then_by("actions").backward()
    with_remaining = reverse_order.scan(
        combined,
        after=previous_row("team", "period_no"),
        next_shot=latest(when(col("shots"), col("seq"))),
        **{f"{name}_left": total(col(name)) for name in metrics},
    )
    counts_after = struct(
        *((col(f"{name}_left") - col(name).cast("int")).alias(name) for name in metrics)
    )
    with_offsets = reverse_order.scan(
        with_remaining, beyond=latest(when(~is_same_possession("after"), counts_after))
    )
    totals = [
        (col(f"{name}_left") - col(f"beyond.{name}")).alias(name) for name in metrics
    ]
    outcomes = with_offsets.filter(~col("actions")).select(
        "seq", "match_id", "team", *totals, "next_shot"
    )
    has_shot = col("shots") > 0
    return outcomes.withColumns(
        {
            "first_shot_seq": when(has_shot, col("next_shot")),
            "outcome": when(col("goals") > 0, "goal")
            .when(has_shot, "shot")
            .otherwise("none"),
        }
    ).drop("next_shot")


def _select_plays(
    events: DataFrame, event_types: tuple[str, ...], *extra: Column
) -> DataFrame:
    return events.filter(is_type(*event_types)).select(
        "seq",
        match_key(),
        name_or_unknown("team").alias("team"),
        "period_no",
        col("event_type.name").alias("type_name"),
        is_goal().alias("is_goal"),
        *extra,
    )


def _filter_shot_sequences(
    plays: DataFrame, order: KeyOrder, is_start: Column, *shot_columns: str
) -> DataFrame:
    """Keep the rows of sequences that end in a shot, adding that shot to each as the struct ``shot``.

    A sequence covers one team and one period. It ends with a shot, or before a row where ``is_start`` is true.
    """
    reverse_order = order.backward()
    with_next = reverse_order.scan(
        plays,
        after=previous_row("team", "period_no", is_start.alias("starts_move")),
        rows_left=running_row_number(),
    )
    is_end = (
        _has_type_name("SHOT") | ~is_same_possession("after") | col("after.starts_move")
    )
    end_row = struct(
        "seq", "rows_left", _has_type_name("SHOT").alias("is_shot"), *shot_columns
    )
    return reverse_order.scan(with_next, shot=latest(when(is_end, end_row))).filter(
        "shot.is_shot"
    )


def _has_type_name(type_name: str) -> Column:
    return col("type_name") == type_name
