"""Action heatmaps and expected threat (xT) on the pitch grid."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    try_divide,
    when,
)

from touchline.functions.counts import count_flags, event_flags
from touchline.functions.events import is_goal, is_type
from touchline.functions.pitch import (
    CELLS,
    cell_x,
    cell_y,
    grid_cell,
    has_grid_position,
    on_pitch,
)
from touchline.operators.ordered import match_order, previous_row
from touchline.operators.possession import is_same_possession
from touchline.operators.pressure import on_ball_actions
from touchline.sources.files import materialize

THREAT_HORIZON = 10


def action_heatmap(events: DataFrame) -> DataFrame:
    """Count actions, shots and goals by start cell, with all teams normalized to the same attacking direction."""
    actions = events.filter(has_grid_position()).select(
        grid_cell("start_loc").alias("cell"),
        lit(True).alias("actions"),
        *event_flags("shots", "goals"),
    )
    all_cells = events.sparkSession.range(0, CELLS, numPartitions=1).select(
        col("id").cast("int").alias("cell")
    )
    metrics = ("actions", "shots", "goals")
    per_cell = (
        actions.unionByName(all_cells, allowMissingColumns=True)
        .groupBy("cell")
        .agg(*count_flags(*metrics))
    )
    return per_cell.select(
        cell_x(), cell_y(), *metrics, try_divide("goals", "shots").alias("conversion")
    )


def expected_threat_grid(events: DataFrame, horizon: int = THREAT_HORIZON) -> DataFrame:
    """Estimate the probability that possession in each cell leads to a goal within ``horizon`` actions."""
    grid = events.sparkSession.createDataFrame(
        _run_value_iteration(_count_cell_transitions(events), horizon)
    )
    return grid.select(cell_x(), cell_y(), "actions", "goals", "kept_moves", "threat")


def player_threat_added(events: DataFrame, horizon: int = THREAT_HORIZON) -> DataFrame:
    """Sum the expected threat each player gained and lost through passes and carries that retained possession."""
    transitions = materialize(
        _count_cell_transitions(
            events, player_id=col("from_player.id"), is_pass=is_type("PASS")
        ),
        "moves",
    )
    threat = lit(_run_value_iteration(transitions, horizon)["threat"].to_numpy())
    threat_delta = col("actions") * (get(threat, "end_cell") - get(threat, "cell"))

    def sum_positive(value: Column) -> Column:
        return F.sum(greatest(value, lit(0.0)))

    return (
        transitions.filter(col("player_id").isNotNull() & col("end_cell").isNotNull())
        .groupBy("player_id")
        .agg(
            F.sum("actions").alias("kept_moves"),
            sum_positive(when(col("is_pass"), threat_delta)).alias("pass_threat"),
            sum_positive(when(~col("is_pass"), threat_delta)).alias("carry_threat"),
            sum_positive(-threat_delta).alias("threat_given_up"),
        )
    )


def _count_cell_transitions(events: DataFrame, **group_columns: Column) -> DataFrame:
    """Count actions with a grid position by ``cell`` and ``end_cell`` (null unless possession was retained)."""
    is_move = is_type("PASS", "CARRY") & on_pitch("end_loc")
    actions = on_ball_actions(
        events,
        cell=when(has_grid_position(), grid_cell("start_loc")),
        target=when(is_move, grid_cell("end_loc")),
        is_goal=is_goal(),
        **group_columns,
    )
    return (
        match_order(events)
        .backward()
        .scan(actions, after=previous_row("team", "period_no"))
        .filter(col("cell").isNotNull())
        .groupBy(
            "cell",
            when(is_same_possession("after"), col("target")).alias("end_cell"),
            *group_columns,
        )
        .agg(count("*").alias("actions"), count_if("is_goal").alias("goals"))
    )


def _run_value_iteration(transitions: DataFrame, horizon: int) -> pa.Table:
    """Run value iteration on the driver. The transition count matrix is 96 by 97 regardless of input size."""
    lost_state = CELLS
    totals = transitions.groupBy("cell", coalesce("end_cell", lit(lost_state))).agg(
        F.sum("actions"), F.sum("goals")
    )
    transition_counts = np.zeros((CELLS, CELLS + 1), np.int64)
    goals = np.zeros(CELLS, np.int64)
    cell, end_cell, action_count, goal_count = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    transition_counts[cell, end_cell] = action_count
    np.add.at(goals, cell, goal_count)
    actions = transition_counts.sum(axis=1)
    successful_moves = transition_counts[:, :lost_state]
    threat = np.zeros(CELLS)
    for _ in range(horizon):
        threat = (goals + successful_moves @ threat) / np.maximum(actions, 1)
    columns = {
        "actions": actions,
        "goals": goals,
        "kept_moves": successful_moves.sum(axis=1),
        "threat": threat,
    }
    return pa.table({"cell": np.arange(CELLS), **columns})
