"""Streaming pressure detection.

Spark's state store would shuffle all of a match's actions to one task. Instead, each micro-batch runs through
the batch detector, which splits a skewed match into equal-sized slices. State is carried between batches as
one row per match, stored in a table in the job's checkpoint directory and versioned by micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.clock import CLOCKS, clock_seconds
from touchline.operators.ordered import SLICE, KeyOrder, match_order
from touchline.operators.pressure.alerts import to_insights
from touchline.operators.pressure.handover import detect_across_slices
from touchline.operators.pressure.recurrence import SAVED
from touchline.operators.pressure.scan import (
    raises_alert,
    saved_state,
    select_timed_actions,
    window_ticks,
)
from touchline.rules import PressureRule
from touchline.sources.files import materialize
from touchline.sources.keyed_table import KeyedTable
from touchline.streaming.runner import StreamRun
from touchline.streaming.sinks import append_and_read_rows

_MATCH_STATE_SCHEMA = f"match_id string, team string, {SAVED} string"


def start_detector(
    job_name: str,
    events: DataFrame,
    run: StreamRun,
    rule: PressureRule,
    write_alerts: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start the detector, passing each micro-batch's alerts to ``write_alerts``, which must be idempotent.

    Micro-batches are processed in arrival order, and the events within each one in log order.
    """
    checkpoint_dir = f"{run.checkpoint}/{job_name}"

    def process_batch(actions: DataFrame, batch_id: int) -> None:
        order = match_order(actions)
        if not CLOCKS[rule.clock].repeatable:
            # A retried batch reuses the timestamps stored by its first attempt, so it raises the same alerts.
            actions = append_and_read_rows(
                _add_ordered_timestamps(actions, order, rule),
                f"{checkpoint_dir}/stamped",
                batch_id,
            )
        state_table = KeyedTable(
            actions.sparkSession,
            f"{checkpoint_dir}/matches",
            ("match_id",),
            _MATCH_STATE_SCHEMA,
        )
        # State rows have a null log position, so they sort before their match's actions.
        df = actions.unionByName(
            state_table.read(before=batch_id, keys_of=actions), allowMissingColumns=True
        )
        results = detect_across_slices(
            df, order, [window_ticks(rule)], [rule.min_actions]
        ).filter(col("seq").isNotNull())
        results = materialize(results, "resolved")

        alerts = results.filter(raises_alert(rule.min_actions))
        if alerts.count():
            write_alerts(
                to_insights(alerts, timestamp_micros("sent_at").alias("published_at")),
                batch_id,
            )
        latest_state = max_by(
            struct("team", saved_state()), struct(*order.order)
        ).alias("last")
        state_table.replace(
            results.groupBy("match_id").agg(latest_state).select("match_id", "last.*"),
            batch_id,
        )

    payload_cols = [
        clock_seconds().alias("seconds"),
        unix_micros("published_at").alias("sent_at"),
    ]
    return run.start(
        job_name, select_timed_actions(events, rule, *payload_cols), process_batch
    )


def _add_ordered_timestamps(
    actions: DataFrame, order: KeyOrder, rule: PressureRule
) -> DataFrame:
    """Timestamp each match's actions in log order, regardless of input file order."""
    sorted_df = (
        order.sliced(actions)
        .repartition("match_id", SLICE)
        .sortWithinPartitions("match_id", *order.order)
    )
    return sorted_df.withColumn("clock", CLOCKS[rule.clock].read()).drop(SLICE)
