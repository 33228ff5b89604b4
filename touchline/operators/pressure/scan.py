"""A single detector pass: repartition the actions by slice, sort them, and stream them through the recurrence."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from touchline.functions.clock import CLOCKS
from touchline.functions.events import log_order_columns, match_key, name_or_unknown
from touchline.functions.pitch import in_attacking_third, is_action
from touchline.operators.ordered import SLICE
from touchline.operators.pressure.recurrence import (
    SAVED,
    NUMERIC_STATE_COLUMNS,
    mark_group_starts,
    is_alert,
    resolve_states,
    with_initial_state,
)
from touchline.rules import PressureRule
from touchline.sources.files import materialize

# Larger than any clock's range, but small enough to add to a clock value twice without int64 overflow.
_UNBOUNDED_WINDOW_TICKS = 2**61


def window_ticks(rule: PressureRule) -> int:
    """Return the window length in ticks of the rule's clock."""
    return (
        _UNBOUNDED_WINDOW_TICKS
        if rule.window_ms is None
        else rule.window_ms * CLOCKS[rule.clock].ticks_per_ms
    )


def select_timed_actions(
    events: DataFrame, rule: PressureRule, *extra: Column | str
) -> DataFrame:
    """Select the detector's input: each action's log position, ``clock`` and ``team`` (null if out of zone)."""
    actions = events.filter(is_action(rule)).select(
        match_key(),
        *log_order_columns(events),
        when(in_attacking_third(rule), name_or_unknown("team")).alias("team"),
        CLOCKS[rule.clock].read().alias("clock"),
        *extra,
    )
    return (
        actions
        if CLOCKS[rule.clock].repeatable or events.isStreaming
        else materialize(actions, "actions")
    )


def schema_with_state(actions: DataFrame) -> StructType:
    """Return the schema of ``actions`` with the state columns appended."""
    state_fields = [StructField(name, LongType()) for name in NUMERIC_STATE_COLUMNS]
    return StructType(
        [*actions.schema, *state_fields, StructField("settled", BooleanType())]
    ).toNullable()


def saved_state() -> Column:
    """Serialize an output row's state so that the detector can resume from it."""
    return concat_ws(",", *NUMERIC_STATE_COLUMNS).alias(SAVED)


def raises_alert(min_actions: int | Column) -> Column:
    """Check whether a row's ``streak_pos`` is a positive multiple of ``min_actions``."""
    return (col("streak_pos") > 0) & (col("streak_pos") % min_actions == 0)


def scan_slices(
    actions: DataFrame,
    order: Sequence[str],
    lengths: Sequence[int],
    thresholds: Sequence[int],
) -> DataFrame:
    """Run the detector on each slice independently, once per window ``length``.

    Returns, with their state, the rows whose streak position is a multiple of a threshold, plus the last
    row of each slice and of each Arrow batch. An input row with a ``length`` applies to that length only.
    Memory use is bounded by one Arrow batch, regardless of match size.
    """
    group_columns = [name for name in ("match_id", SLICE) if name in actions.columns]
    sorted_actions = actions.repartition(*group_columns).sortWithinPartitions(
        *group_columns, *order
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state_rows = {length: [] for length in lengths}
        for batch in batches:
            for length in lengths:
                batch_rows = _filter_by_window_length(
                    pa.Table.from_batches([batch]), length
                )
                if not len(batch_rows):
                    continue
                table = pa.concat_tables(
                    [*state_rows[length], with_initial_state(batch_rows)]
                )
                is_group_start = mark_group_starts(table, group_columns)
                table = resolve_states(table, is_group_start, length)
                output_mask = np.roll(is_group_start, -1)
                for threshold in thresholds:
                    output_mask |= is_alert(table["streak_pos"].to_numpy(), threshold)
                output_mask[: len(state_rows[length])] = False
                state_rows[length] = [table.take([len(table) - 1])]
                yield from table.append_column(
                    "length", pa.repeat(length, len(table))
                ).filter(output_mask).to_batches()

    return sorted_actions.mapInArrow(
        scan_partition,
        schema_with_state(actions.drop("length")).add("length", LongType()),
    )


def _filter_by_window_length(table: pa.Table, length: int) -> pa.Table:
    if "length" not in table.column_names:
        return table
    return table.filter(pc.equal(table["length"], length).fill_null(True)).drop_columns(
        "length"
    )
