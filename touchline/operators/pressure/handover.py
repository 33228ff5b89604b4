"""Propagation of detector state across the slices of skewed matches.

A change of team resets the state, so a first pass over the slices of skewed matches finds nearly
every slice's final state without knowing its initial state. The exception is a slice in which the
same team continues attacking throughout. For those, a second pass builds a transition table with the
final state for each action that could start the slice's first window. A sequential scan of these
summaries, one row per slice, then propagates each slice's final state to the next.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, last, max_by, struct, when

from touchline.operators.ordered import SLICE, KeyOrder
from touchline.operators.pressure.recurrence import (
    SAVED,
    STATE_COLUMNS,
    NUMERIC_STATE_COLUMNS,
    find_next_window_starts,
)
from touchline.operators.pressure.scan import saved_state, scan_slices
from touchline.sources.files import materialize

_PIECE = ["match_id", "length", SLICE]
_EXITS = f"match_id string, length bigint, {SLICE} int, exits binary, tail_seq bigint, tail bigint, whole boolean"


def detect_across_slices(
    actions: DataFrame,
    order: KeyOrder,
    lengths: Sequence[int],
    thresholds: Sequence[int],
) -> DataFrame:
    """Run :func:`scan_slices` with each match's state propagated from slice to slice."""
    if not order.cuts:
        return scan_slices(actions, order.order, lengths, thresholds)
    initial_states = _compute_initial_states(
        order.crowded(actions), order.order, lengths
    ).select(*_PIECE, "team", saved_state())
    # Initial-state rows have null order columns, so they sort before the actions of their slice.
    seeded_actions = order.sliced(actions).unionByName(
        initial_states, allowMissingColumns=True
    )
    return (
        scan_slices(seeded_actions, order.order, lengths, thresholds)
        .filter(col("seq").isNotNull())
        .drop(SLICE)
    )


def _compute_initial_states(
    actions: DataFrame, order: Sequence[str], lengths: Sequence[int]
) -> DataFrame:
    """Compute each slice's initial state. Materialized and broadcast tables have one row per slice and length."""
    required_columns = {"match_id", SLICE, "seq", "team", "clock", SAVED, *order}
    actions = actions.select(
        *(name for name in actions.columns if name in required_columns)
    )
    summaries = materialize(_summarize_slices(actions, order, lengths), "slices")
    dependent_slices = summaries.filter("continues").select(*_PIECE, "guess")
    transitions = (
        actions.join(broadcast(dependent_slices), ["match_id", SLICE])
        .groupBy(*_PIECE)
        .applyInArrow(
            lambda table: _build_transition_table(
                table.sort_by([(name, "ascending") for name in order])
            ),
            _EXITS,
        )
    )
    sorted_summaries = (
        summaries.join(transitions, _PIECE, "left")
        .repartition("match_id", "length")
        .sortWithinPartitions(*_PIECE)
    )
    return materialize(
        sorted_summaries.mapInArrow(
            _propagate_states, summaries.select(*_PIECE, *STATE_COLUMNS).schema
        ),
        "slices",
    )


def _summarize_slices(
    actions: DataFrame, order: Sequence[str], lengths: Sequence[int]
) -> DataFrame:
    """Compute each slice's final state in isolation, and flag whether it depends on earlier slices.

    If it does, the window active at the start of the slice began within one window length of ``guess``.
    """
    final_state = max_by(struct(*STATE_COLUMNS, "settled"), struct(*order))
    summaries = (
        scan_slices(actions, order, lengths, ())
        .groupBy(*_PIECE)
        .agg(final_state.alias("last"))
    )
    slice_window = Window.partitionBy("match_id", "length").orderBy(SLICE)
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    same_team = col("team") == last("team", ignorenulls=True).over(preceding_slices)
    attack_id = count_if(col("team").isNotNull() & ~col("continues")).over(slice_window)
    latest_window = F.max(
        when(col("team").isNotNull(), struct("attack", "window_clock"))
    ).over(preceding_slices)
    return (
        summaries.select(*_PIECE, "last.*")
        .withColumn("continues", ~col("settled") & same_team.eqNullSafe(True))
        .withColumn("attack", attack_id)
        .withColumn("guess", latest_window["window_clock"])
    )


def _build_transition_table(table: pa.Table) -> pa.Table:
    """Build the state transition table for a slice in which only one team attacks.

    ``exits`` is a matrix with one row per action that could start the first window: its clock, then
    the resulting final state. ``tail`` counts the actions after the last interruption, and
    ``whole`` is true if the slice has no interruption.
    """
    length = table["length"][0].as_py()
    estimated_start = table["guess"][0].as_py()
    in_zone = table["team"].is_valid().to_numpy()
    seq = table["seq"].to_numpy()
    zone_idx = np.flatnonzero(in_zone)
    clock = table["clock"].to_numpy()[zone_idx]
    # Use pointer jumping to find, for each action, the slice's last window start if that action starts a window.
    next_start = find_next_window_starts(np.zeros(len(zone_idx), bool), clock, length)
    last_start = np.where(
        next_start < len(zone_idx), next_start, np.arange(len(zone_idx))
    )
    while ((jumped := last_start[last_start]) != last_start).any():
        last_start = jumped
    # An action can start the first window only if it sets a new maximum clock and the active window ends near it.
    max_clocks, max_clock_idx = np.unique(
        np.maximum.accumulate(clock), return_index=True
    )
    low, high = np.searchsorted(
        max_clocks, [estimated_start, estimated_start + 2 * length], side="right"
    )
    candidates = max_clock_idx[low : high + 1]
    window_start = last_start[candidates]
    tail_start = np.flatnonzero(~in_zone).max(initial=-1) + 1
    streak_start = np.maximum(zone_idx[window_start], tail_start)
    transitions = [
        clock[candidates],
        clock[window_start],
        seq[zone_idx[window_start]],
        seq.take(streak_start, mode="clip"),
        len(seq) - streak_start,
    ]
    summary = {
        "exits": [np.column_stack(transitions).astype(np.int64).tobytes()],
        "tail_seq": [seq.take(tail_start, mode="clip")],
        "tail": [len(seq) - tail_start],
        "whole": [tail_start == 0],
    }
    return pa.table({**{name: table[name][:1] for name in _PIECE}, **summary})


def _propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan the sorted summaries and emit each slice's initial state, carried over from the preceding slices."""
    current_key, state = None, None
    for batch in batches:
        initial_states = []
        for summary in batch.to_pylist():
            if current_key != (summary["match_id"], summary["length"]):
                current_key = (summary["match_id"], summary["length"])
                state = None
            if state:
                initial_states.append({name: summary[name] for name in _PIECE} | state)
            state = _state_after_slice(summary, state)
        yield pa.RecordBatch.from_pylist(
            initial_states, batch.select([*_PIECE, *STATE_COLUMNS]).schema
        )


def _state_after_slice(summary: dict, state: dict | None) -> dict | None:
    """Return a slice's final state, given its initial ``state``."""
    if summary["team"] is None:
        return state and state | {"streak_pos": 0}
    if not summary["continues"]:
        return {name: summary[name] for name in STATE_COLUMNS}
    transitions = np.frombuffer(summary["exits"], np.int64).reshape(
        -1, len(STATE_COLUMNS)
    )
    index = np.searchsorted(
        transitions[:, 0], state["window_clock"] + summary["length"], side="right"
    )
    if index < len(transitions):
        return state | dict(
            zip(NUMERIC_STATE_COLUMNS, transitions[index, 1:].tolist(), strict=True)
        )
    if summary["whole"] and state["streak_pos"]:
        return state | {"streak_pos": state["streak_pos"] + summary["tail"]}
    return state | {"streak_seq": summary["tail_seq"], "streak_pos": summary["tail"]}
