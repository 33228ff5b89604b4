"""Skew-resistant running aggregates over each key's ordered rows.

``Window.partitionBy(key).orderBy(...)`` sorts a whole key in one task, and a producer left on its
default match id can account for a third of the log. :class:`KeyOrder` splits such skewed keys into
consecutive slices. The window then runs on each slice, and the aggregate of the preceding slices is
joined from a table with one row per slice. If no key is skewed, the plan is a plain window.

Slice boundaries are estimated from a sample, as in a range partitioner. They affect only which task
gets a row: every row is processed, and any boundaries give the same result.

Large tables are also repartitioned in proportion to their row count. Spark would size tasks by compressed
bytes and cap them at the session's shuffle partitions, leaving each sort with millions of narrow rows.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.functions.events import log_order_columns, match_key
from touchline.operators.joins import join_lookup
from touchline.session import slice_rows
from touchline.sources.files import materialize

SLICE = "_slice"

# Slice size grows once a table needs more slices than this, which bounds the data collected or broadcast.
MAX_SLICES = 2**16

_SAMPLES_PER_SLICE = 32
_SLICES_PER_TASK = 2
_UNCUT = -1


class RunningAggregate(NamedTuple):
    """A running aggregate that can be computed per slice and then merged.

    Attributes:
        value: The input expression for each row.
        within: The window function that computes a row's result within its slice.
        summary: The per-slice aggregate, given the values and a function that selects the last non-null one.
        across: The window function that combines the summaries of the preceding slices.
        merge: Combines the result within the slice with that of the preceding slices, which may be null.
        inclusive: Whether ``within`` is an aggregate over the rows up to and including the current one.
    """

    value: Column
    within: Callable[[Column], Column]
    summary: Callable[[Column, Callable[[Column], Column]], Column]
    across: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = True


def total(value: Column) -> RunningAggregate:
    """Return the running sum of ``value``, including the current row. True counts as 1 and null as 0."""
    return _running_aggregate(
        zeroifnull(value.cast("bigint")),
        F.sum,
        lambda local, offset: local + zeroifnull(offset),
    )


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return total(lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum non-null ``value`` up to and including the current row."""
    return _running_aggregate(value, F.max, greatest)


def latest(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` up to and including the current row (forward fill)."""
    return RunningAggregate(
        value,
        _last_non_null,
        lambda column, last: last(column),
        _last_non_null,
        coalesce,
    )


def previous_row(*columns: Column | str) -> RunningAggregate:
    """Return a struct of ``columns`` from the previous row, or null for the first row of a key."""
    return latest(struct(*columns))._replace(within=lag, inclusive=False)


@dataclass(frozen=True)
class KeyOrder:
    """The row ordering within each key, and the slice boundaries of skewed keys.

    Attributes:
        key: The partition key columns. Null is treated as a regular key value.
        order: Non-null integer columns that order the rows of a key without ties.
        cuts: Maps the hash of each skewed key to its slice start positions, in ascending order.
        descending: Whether rows are scanned from last to first.
        tasks: The number of shuffle partitions for a scan. If None, Spark decides.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: dict[int, list[list[int]]]
    descending: bool = False
    tasks: int | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> "KeyOrder":
        """Detect skewed keys, which fill two or more slices. The result is also valid for any subset of ``df``.

        This counts ``df`` and, if it is large, reads its key and order columns again to sample them.
        """
        unsliced = cls(tuple(key), tuple(order), {})
        row_count = df.count()
        slice_size = max(slice_rows(df.sparkSession), row_count / MAX_SLICES)
        if row_count < 2 * slice_size:
            return unsliced
        # The sample has at most about MAX_SLICES * stride rows. Every stride-th row of a key is a boundary.
        stride = min(_SAMPLES_PER_SLICE, int(slice_size))
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("position"))
        boundaries = (
            df.select(*key, *order)
            .sample(fraction=stride / slice_size, seed=0)
            .select(xxhash64(*key).alias("key"), unsliced._position().alias("position"))
            .withColumn("is_cut", row_number % stride == 0)
            .filter("is_cut")
            .groupBy("key")
            .agg(sort_array(collect_list("position")).alias("cuts"))
            .filter(array_size("cuts") >= 2)
        )
        num_tasks = math.ceil(row_count / (_SLICES_PER_TASK * slice_size))
        is_large = num_tasks > df.sparkSession.sparkContext.defaultParallelism
        return replace(
            unsliced,
            cuts=dict(boundaries.collect()),
            tasks=num_tasks if is_large else None,
        )

    def then_by(self, column: str) -> "KeyOrder":
        """Return this ordering with ``column`` appended as a tiebreaker."""
        return replace(self, order=(*self.order, column))

    def backward(self) -> "KeyOrder":
        """Return the reverse ordering, in which ``previous_row`` reads the next row."""
        return replace(self, descending=not self.descending)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice id :data:`SLICE` by binary search over the boundaries. It is negative for non-skewed keys."""
        if SLICE in df.columns:
            return df
        if not self.cuts:
            return df.withColumn(SLICE, lit(_UNCUT))
        bound_counts = [len(bounds) for bounds in self.cuts.values()]
        end_offsets = list(accumulate(bound_counts))
        offsets = pa.table(
            {
                "_hash": list(self.cuts),
                "_first": [0, *end_offsets[:-1]],
                "_end": end_offsets,
            }
        )
        offsets = df.sparkSession.createDataFrame(
            offsets, "_hash bigint, _first int, _end int"
        )
        flat_bounds = [bound for bounds in self.cuts.values() for bound in bounds]
        bounds_array = from_json(lit(json.dumps(flat_bounds)), "array<array<bigint>>")

        def bisect_step(index: Column, step: Column) -> Column:
            candidate = index + step
            can_advance = (candidate <= col("_end")) & (
                get(bounds_array, candidate - 1) <= self._position()
            )
            return when(can_advance, candidate).otherwise(index)

        steps = lit(
            [2**power for power in reversed(range(max(bound_counts).bit_length()))]
        )
        slice_id = when(col("_first").isNull(), _UNCUT).otherwise(
            aggregate(steps, "_first", bisect_step)
        )
        with_offsets = df.join(
            broadcast(offsets), xxhash64(*self.key) == col("_hash"), "left"
        )
        return with_offsets.select(*df.columns, slice_id.alias(SLICE))

    def crowded(self, df: DataFrame) -> DataFrame:
        """Return only the rows of skewed keys, with their slice ids."""
        return self.sliced(df).filter(xxhash64(*self.key).isin(list(self.cuts)))

    def prepared(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` if any key is skewed, as a scan then reads it twice. Use for small or expensive inputs."""
        return materialize(df, "rows") if self.cuts else df

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate. Consecutive scans reuse the same shuffle."""
        if not self.cuts:
            return self._dealt(df, self.key).withColumns(
                self._within(self.key, aggregates)
            )
        group = (*self.key, SLICE)
        partials = self._dealt(self.sliced(df), group).withColumns(
            self._within(group, aggregates)
        )
        preceding = broadcast(self._earlier_slices(df, aggregates))
        merged = {
            name: agg.merge(col(name), col("_earlier")[name])
            for name, agg in aggregates.items()
        }
        return (
            join_lookup(partials, preceding, group).withColumns(merged).drop("_earlier")
        )

    def _dealt(self, df: DataFrame, group: Sequence[str]) -> DataFrame:
        """Repartition by ``group`` if ``tasks`` is set. Spark skips the shuffle if an earlier scan already did it."""
        return df.repartition(self.tasks, *group) if self.tasks else df

    def _within(
        self, group: Sequence[str], aggregates: dict[str, RunningAggregate]
    ) -> dict[str, Column]:
        window = self._window(group, self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: agg.within(agg.value).over(
                running_window if agg.inclusive else window
            )
            for name, agg in aggregates.items()
        }

    def _earlier_slices(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per slice, with the running aggregates as of the end of the previous slice."""
        last_by = min_by if self.descending else max_by

        def last_value(value: Column) -> Column:
            return last_by(value, when(value.isNotNull(), struct(*self.order)))

        summaries = (
            self.crowded(df)
            .groupBy(*self.key, SLICE)
            .agg(
                *(
                    agg.summary(agg.value, last_value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        preceding_window = self._window(self.key, [SLICE]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding = [
            agg.across(col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        ]
        return materialize(
            summaries.select(*self.key, SLICE, struct(*preceding).alias("_earlier")),
            "slices",
        )

    def _window(self, group: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = desc if self.descending else asc
        return Window.partitionBy(*group).orderBy(*map(direction, order))

    def _position(self) -> Column:
        return array(*(col(name).cast("bigint") for name in self.order))


def match_order(events: DataFrame, only: Column | None = None) -> KeyOrder:
    """Return the log ordering within each match, treating events without a match key as one extra match.

    If ``only`` is given, skew is measured on just the events matching that predicate. The filter is skipped
    if the total row count is too low for skew, which a materialized table reports without a scan.
    """
    order = log_order_columns(events)
    if only is not None:
        if events.count() < 2 * slice_rows(events.sparkSession):
            return KeyOrder(("match_id",), tuple(order), {})
        events = events.filter(only)
    return KeyOrder.measure(events.select(match_key(), *order), ["match_id"], order)


def _running_aggregate(
    value: Column,
    agg_func: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> RunningAggregate:
    return RunningAggregate(
        value, agg_func, lambda column, _: agg_func(column), agg_func, merge
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
