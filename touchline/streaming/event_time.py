"""Event-time pressure detection for out-of-order streams.

Each match has its own watermark, which trails its latest action by a fixed delay. Actions newer than the
watermark are buffered until it passes them, then sent to the detector in publication order. Actions that
arrive behind it go to a late-data table. Spark's built-in watermark is global, so it cannot do this per key.

A bulk-published match can buffer an unbounded number of actions, too many for one state store entry.
The buffer is therefore a table in the job's checkpoint directory, versioned by micro-batch. It also
holds one *state row* per match: the last processed action and the detector state after it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.clock import CLOCKS, clock_seconds
from touchline.operators.joins import join_lookup
from touchline.operators.ordered import KeyOrder, running_max, match_order
from touchline.operators.pressure.alerts import to_insights
from touchline.operators.pressure.handover import detect_across_slices
from touchline.operators.pressure.recurrence import SAVED
from touchline.operators.pressure.scan import (
    raises_alert,
    saved_state,
    select_timed_actions,
    window_ticks,
)
from touchline.rules import DEFAULT_RULE, PressureRule
from touchline.sources.files import materialize
from touchline.sources.keyed_table import KeyedTable
from touchline.streaming.runner import StreamRun
from touchline.streaming.sinks import append_rows, read_rows

JOB_NAME = "event_time_pressure"

_BUFFER_SCHEMA = f"match_id string, seq bigint, team string, clock bigint, seconds int, {SAVED} string"


@dataclass(frozen=True)
class EventTimeMonitor:
    """A pressure monitor for typed events streamed in ``seq`` order, with an allowed lateness of ``lateness_ms``."""

    spark: SparkSession
    run: StreamRun
    rule: PressureRule = DEFAULT_RULE
    lateness_ms: int = 60_000

    def start(self, events: DataFrame) -> StreamingQuery:
        """Start or resume the monitor."""
        if not CLOCKS[self.rule.clock].repeatable:
            raise ValueError(
                f"events cannot be put back in order by the {self.rule.clock} clock"
            )
        actions = select_timed_actions(
            events, self.rule, clock_seconds().alias("seconds")
        )
        # Micro-batches write even versions, reserving the odd version after each one for a flush.
        return self.run.start(
            JOB_NAME,
            actions,
            lambda batch_df, batch_id: self._take_in(batch_df, 2 * batch_id),
        )

    def flush(self) -> None:
        """Process all buffered actions. Call this after the input has ended and the query has terminated.

        If more input arrives afterwards, any action older than a flushed action is treated as late.
        """
        version = self._held.version()
        if version is not None and version % 2 == 0:
            buffered_df = self._held.read()
            self._held.replace(self._release(buffered_df, version + 1), version + 1)

    def alerts(self) -> DataFrame:
        """Read the alerts emitted so far. Alerts are never retracted."""
        schema = "seq bigint, match_id string, team string, match_clock string"
        return read_rows(self.spark, f"{self.run.folder(JOB_NAME)}/alerts", schema)

    def too_late(self) -> DataFrame:
        """Read the late actions, with their clock values and the watermarks they missed."""
        schema = "seq bigint, match_id string, clock bigint, watermark bigint"
        return read_rows(self.spark, f"{self.run.folder(JOB_NAME)}/too_late", schema)

    @property
    def _held(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.run.checkpoint}/{JOB_NAME}/held",
            ("match_id",),
            _BUFFER_SCHEMA,
        )

    def _take_in(self, actions: DataFrame, version: int) -> None:
        df = self._held.read(before=version, keys_of=actions).unionByName(
            actions, allowMissingColumns=True
        )
        clock = col("clock")
        is_state_row = col(SAVED).isNotNull()
        lateness_ticks = self.lateness_ms * CLOCKS[self.rule.clock].ticks_per_ms
        watermark = clock - when(is_state_row, 0).otherwise(lateness_ticks)
        watermarked = match_order(df).scan(df, watermark=running_max(watermark))
        final_watermarks = df.groupBy("match_id").agg(
            F.max(watermark).alias("final_watermark")
        )
        status = (
            when(~is_state_row & (clock < col("watermark")), "late")
            .when(clock <= col("final_watermark"), "due")
            .otherwise("held")
        )
        classified = join_lookup(watermarked, final_watermarks, ["match_id"]).select(
            *df.columns, "watermark", status.alias("fate")
        )
        classified = materialize(classified, "actions")
        late_df, ready_df, buffered_df = (
            classified.filter(col("fate") == label) for label in ("late", "due", "held")
        )
        append_rows(
            late_df.select("seq", "match_id", "clock", "watermark"),
            f"{self.run.folder(JOB_NAME)}/too_late",
            version,
        )
        state_df = self._release(ready_df.select(*df.columns), version)
        self._held.replace(
            state_df.unionByName(buffered_df.select(*df.columns)), version
        )

    def _release(self, ready_df: DataFrame, version: int) -> DataFrame:
        """Run the detector on ``ready_df``, write the alerts, and return each match's new state row."""
        order = KeyOrder.measure(ready_df, ["match_id"], ["clock", "seq"])
        results = materialize(
            detect_across_slices(
                ready_df, order, [window_ticks(self.rule)], [self.rule.min_actions]
            ),
            "released",
        )
        alerts = results.filter(
            raises_alert(self.rule.min_actions) & col(SAVED).isNull()
        )
        append_rows(to_insights(alerts), f"{self.run.folder(JOB_NAME)}/alerts", version)
        latest_state = max_by(struct(*ready_df.columns), struct(*order.order)).alias(
            "marker"
        )
        return (
            results.withColumn(SAVED, saved_state())
            .groupBy("match_id")
            .agg(latest_state)
            .select("marker.*")
        )
