"""The detector's recurrence, which SQL cannot express: each window's start depends on the previous one's end.

Each row is initialized as if it started a window, with its own ``team`` and clock and a ``streak_pos``
of 1 (outside the attacking third: a null team and 0). The output holds the match's state after that
row. Input and output therefore share a schema, and an output row can serve as a snapshot of all
preceding rows. This is how state is carried between Arrow batches, match slices and micro-batches.

``settled`` flags a state that does not depend on any unseen earlier rows of the match, which holds
from the first change of team onwards.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW_STATE_COLUMNS = ("team", "window_clock", "window_seq")
STATE_COLUMNS = (*WINDOW_STATE_COLUMNS, "streak_seq", "streak_pos")

# Snapshot rows serialize these columns into SAVED as a comma-separated string. It is null on nearly all
# rows, and Spark converts a null string to Arrow much faster than a null array or four null numbers.
NUMERIC_STATE_COLUMNS = STATE_COLUMNS[1:]
SAVED = "saved_state"


class StreakAssignments(NamedTuple):
    """Each row's window start index, streak start index and updated state."""

    opener: np.ndarray
    head: np.ndarray
    streak_pos: np.ndarray
    settled: np.ndarray


def assign_windows_and_streaks(
    is_match_start: np.ndarray,
    team_codes: np.ndarray,
    clock: np.ndarray,
    streak_pos: np.ndarray,
    settled: np.ndarray,
    window_length: int,
) -> StreakAssignments:
    """Assign ordered rows to windows and streaks.

    ``is_match_start`` flags the first row of each match. ``team_codes`` is negative for rows with no team.
    """
    match_start = _last_marked_index(is_match_start)
    zone_idx = np.flatnonzero(team_codes >= 0)
    is_first_in_zone = _mark_changes(match_start[zone_idx])
    is_reset = settled.copy()
    is_window_start = is_match_start.copy()
    is_reset[zone_idx] |= _mark_changes(team_codes[zone_idx]) & ~is_first_in_zone
    is_window_start[zone_idx] = _mark_window_starts(
        is_first_in_zone | is_reset[zone_idx], clock[zone_idx], window_length
    )
    is_break = streak_pos == 0
    streak_start = _last_marked_index(is_window_start | is_break | np.roll(is_break, 1))
    position = streak_pos[streak_start] + np.arange(len(streak_start)) - streak_start
    return StreakAssignments(
        _last_marked_index(is_window_start),
        streak_start,
        position,
        _last_marked_index(is_reset) >= match_start,
    )


def with_initial_state(table: pa.Table) -> pa.Table:
    """Add the state columns, restoring each row's saved state or else initializing it as a window start."""
    defaults = (table["clock"], table["seq"], table["seq"], table["team"].is_valid())
    state_values = np.stack(
        [column.cast(pa.int64()).fill_null(0).to_numpy() for column in defaults]
    )
    settled = np.zeros(len(table), bool)
    if SAVED in table.column_names:
        settled = table[SAVED].is_valid().to_numpy()
        saved_values = pc.list_flatten(pc.split_pattern(table[SAVED], ",")).cast(
            pa.int64()
        )
        state_values[:, settled] = (
            saved_values.to_numpy().reshape(-1, len(NUMERIC_STATE_COLUMNS)).T
        )
    return pa.table(
        [*table.columns, *state_values, settled],
        [*table.column_names, *NUMERIC_STATE_COLUMNS, "settled"],
    )


def resolve_states(
    table: pa.Table, is_group_start: np.ndarray, window_length: int
) -> pa.Table:
    """Replace the state columns of the sorted ``table`` with the state after each row."""
    team_codes = (
        table["team"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    inputs = [
        table[name].to_numpy() for name in ("window_clock", "streak_pos", "settled")
    ]
    assignments = assign_windows_and_streaks(
        is_group_start, team_codes, *inputs, window_length
    )
    state = {
        **{name: table[name].take(assignments.opener) for name in WINDOW_STATE_COLUMNS},
        "streak_seq": table["streak_seq"].take(assignments.head),
        "streak_pos": assignments.streak_pos,
        "settled": assignments.settled,
    }
    return pa.table(
        {name: state.get(name, table[name]) for name in table.column_names},
        table.schema,
    )


def mark_group_starts(table: pa.Table, group_columns: Sequence[str]) -> np.ndarray:
    """Flag the first row of each group in the sorted ``table``. The ``group_columns`` must be non-null."""
    differences = [
        pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
        for name in group_columns
    ]
    return np.concatenate([[True], np.any(differences, axis=0)])


def is_alert(streak_pos: np.ndarray, min_actions: int) -> np.ndarray:
    """Return a mask of the streak positions that raise an alert."""
    return (streak_pos > 0) & (streak_pos % min_actions == 0)


def find_next_window_starts(
    is_forced_start: np.ndarray, clock: np.ndarray, window_length: int
) -> np.ndarray:
    """For each row, find the next window's start index if that row started a window; ``len(clock)`` if none.

    A window start has a later clock than all preceding rows since the last forced start, so it can be found
    by binary search on the clock's running maximum, even though the clock itself is not monotonic.
    """
    ticks, rank = np.unique(clock, return_inverse=True)
    segment_offset = np.cumsum(is_forced_start) * len(ticks)
    end_rank = np.searchsorted(ticks, clock + window_length, side="right") - 1
    return np.searchsorted(
        np.maximum.accumulate(segment_offset + rank),
        segment_offset + end_rank,
        side="right",
    )


def _mark_window_starts(
    is_forced_start: np.ndarray, clock: np.ndarray, window_length: int
) -> np.ndarray:
    """Flag all window starts reachable from the forced starts by pointer jumping, doubling the stride each pass."""
    is_window_start = np.append(is_forced_start, True)
    jump = np.append(
        find_next_window_starts(is_forced_start, clock, window_length),
        len(is_forced_start),
    )
    while not is_window_start[reached := jump[is_window_start]].all():
        is_window_start[reached] = True
        jump = jump[jump]
    return is_window_start[:-1]


def _mark_changes(codes: np.ndarray) -> np.ndarray:
    return np.diff(codes, prepend=-1) != 0


def _last_marked_index(mask: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), -1))
