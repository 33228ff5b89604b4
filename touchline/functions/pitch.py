"""Pitch geometry. Coordinates are normalized to [0, 1], and teams switch ends at half-time."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, hypot, isnan, least, lit, when

from touchline.functions.events import is_type, name_or_unknown
from touchline.rules import DEFAULT_RULE, HOME_TEAM, PressureRule

LENGTH_M = 105.0
WIDTH_M = 68.0
GOAL_WIDTH_M = 7.32

GRID_COLUMNS = 12
GRID_ROWS = 8
CELLS = GRID_COLUMNS * GRID_ROWS


def in_regular_time() -> Column:
    """Return whether the event is in the first or second half, the only periods with a known attack direction."""
    return col("period_no").isin(1, 2)


def attacks_high_end(home_team: str = HOME_TEAM) -> Column:
    """Return whether the event's team attacks towards ``x = 1``. Only valid in regular time."""
    return (name_or_unknown("team") == home_team) == (col("period_no") == 1)


def is_action(rule: PressureRule = DEFAULT_RULE) -> Column:
    """Return whether the event is an on-ball action with a non-null start ``x`` coordinate."""
    return is_type(*rule.action_types) & col("start_loc.x").isNotNull()


def in_attacking_third(rule: PressureRule = DEFAULT_RULE) -> Column:
    """Return whether the event starts in its team's attacking third. The result is never null.

    ``x`` is compared directly with each threshold, because mirroring it would introduce floating-point
    error at the boundaries. Spark treats NaN as greater than any number, so NaN is excluded explicitly.
    """
    x = col("start_loc.x")
    past_threshold = when(attacks_high_end(rule.home_team), x >= rule.high_x).otherwise(
        x <= rule.low_x
    )
    return coalesce(in_regular_time() & ~isnan(x) & past_threshold, lit(False))


def on_pitch(location: str) -> Column:
    """Return whether both coordinates of ``location`` are non-null and within the pitch bounds."""
    in_bounds = col(f"{location}.x").between(0, 1) & col(f"{location}.y").between(0, 1)
    return in_bounds.eqNullSafe(True)


def has_grid_position() -> Column:
    """Return whether the event is an action that can be mapped to the attack-aligned grid."""
    return is_action() & in_regular_time() & on_pitch("start_loc")


def grid_cell(location: str) -> Column:
    """Return the grid cell index of an on-pitch ``location``, normalized so every team attacks to the right."""
    column = least(floor(col(f"{location}.x") * GRID_COLUMNS), lit(GRID_COLUMNS - 1))
    row = least(floor(col(f"{location}.y") * GRID_ROWS), lit(GRID_ROWS - 1))
    cell = (column * GRID_ROWS + row).cast("int")
    return when(attacks_high_end(), cell).otherwise(CELLS - 1 - cell)


def cell_x(cell: str = "cell") -> Column:
    """Return the cell's grid column, from 0 at the team's own goal to 11."""
    return (col(cell) / GRID_ROWS).cast("int").alias("cell_x")


def cell_y(cell: str = "cell") -> Column:
    """Return the cell's grid row, from 0 to 7."""
    return (col(cell) % GRID_ROWS).cast("int").alias("cell_y")


def length_m() -> Column:
    """Return the Euclidean distance in metres between the event's start and end locations."""
    dx = (col("end_loc.x") - col("start_loc.x")) * LENGTH_M
    dy = (col("end_loc.y") - col("start_loc.y")) * WIDTH_M
    return hypot(dx, dy)


def distance_to_goal_line_m(location: str = "start_loc") -> Column:
    """Return the distance in metres from ``location`` to the opponent's goal line."""
    x = col(f"{location}.x")
    return when(attacks_high_end(), 1 - x).otherwise(x) * LENGTH_M


def lateral_offset_m(location: str = "start_loc") -> Column:
    """Return the distance in metres from ``location`` to the axis through the centres of both goals."""
    return F.abs(col(f"{location}.y") - 0.5) * WIDTH_M
