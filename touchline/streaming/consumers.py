"""Consumers of the raw event topic and the insight topic.

Each consumer is a streaming query with its own checkpoint and output directory, so it sees every record
and can stop and resume independently. Corrupt records never fail a query: a separate quarantine
consumer stores them with their raw payload.
"""

from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from touchline.models.expected_goals import rate_shot_alerts
from touchline.operators import codec, feeds
from touchline.operators.joins import join_lookup
from touchline.operators.ordered import match_order
from touchline.operators.score import format_score_feed, goal_events, with_running_score
from touchline.rules import DEFAULT_RULE, HOME_TEAM_ID, PressureRule
from touchline.sources.tables import LOG_ORDER
from touchline.sources.topics import Topic
from touchline.streaming.pressure import start_detector
from touchline.streaming.runner import StreamRun, get_idempotency_key
from touchline.streaming.sinks import append_feed, append_rows, start_append_sink

SCORE, SHOTS, CARDS, PRESSURE = CONSUMERS = ("score", "shots", "cards", "pressure")
INSIGHTS = "insights"
RATED_SHOTS = "rated_shots"
EVENT_QUARANTINE = "event_quarantine"
INSIGHT_QUARANTINE = "insight_quarantine"


def start_consumers(
    records: DataFrame,
    run: StreamRun,
    names: Iterable[str] = CONSUMERS,
    home_team_id: str = HOME_TEAM_ID,
    rule: PressureRule = DEFAULT_RULE,
    insights: Topic | None = None,
    quarantine: bool = True,
) -> dict[str, StreamingQuery]:
    """Start the named consumers on a raw topic stream, plus the quarantine consumer if ``quarantine`` is set."""
    query_factories = {
        SCORE: lambda: start_score_feed(records, run, home_team_id),
        SHOTS: lambda: _start_feed(
            SHOTS, feeds.shot_alerts(codec.decode_topic_events(records, "SHOT")), run
        ),
        CARDS: lambda: _start_feed(
            CARDS, feeds.card_alerts(codec.decode_topic_events(records, "CARD")), run
        ),
        PRESSURE: lambda: start_pressure_monitor(records, run, rule, insights),
        EVENT_QUARANTINE: lambda: start_append_sink(
            EVENT_QUARANTINE, codec.find_corrupt_events(records), run
        ),
    }
    selected_names = [*names, EVENT_QUARANTINE] if quarantine else list(names)
    with ExitStack() as cleanup_on_error:
        queries = {}
        for name in selected_names:
            queries[name] = query_factories[name]()
            cleanup_on_error.callback(queries[name].stop)
        cleanup_on_error.pop_all()
    return queries


def start_score_feed(
    records: DataFrame, run: StreamRun, home_team_id: str = HOME_TEAM_ID
) -> StreamingQuery:
    """Start a feed that emits the running score after every goal.

    The streaming aggregation of home and away goals only yields each match's score at the end of a micro-batch.
    The goal events are therefore unioned with it: subtracting them gives the score before the batch, which
    is the starting point for the running score.
    """
    sides = ("home", "away")
    goals = goal_events(codec.decode_topic_events(records, "GOAL"), home_team_id)
    counts = {side: count_if(col("side") == side) for side in sides}
    totals = goals.groupBy("match_id").agg(
        *(counts[side].alias(side) for side in sides)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_goals = batch_df.filter(col("side").isNotNull()).drop(*sides)
        previous_scores = batch_df.groupBy("match_id").agg(
            *((F.max(side) - counts[side]).alias(side) for side in sides)
        )
        joined_df = join_lookup(
            with_running_score(batch_goals, match_order(batch_goals)),
            previous_scores,
            ["match_id"],
        )
        scores = joined_df.withColumns(
            {f"goals_{side}": col(f"goals_{side}") + col(side) for side in sides}
        )
        append_feed(
            _rename_seq_to_log_offset(format_score_feed(scores)),
            run.folder(SCORE),
            batch_id,
        )

    return run.start(
        SCORE,
        goals.unionByName(totals, allowMissingColumns=True),
        write_batch,
        mode="update",
    )


def start_pressure_monitor(
    records: DataFrame,
    run: StreamRun,
    rule: PressureRule = DEFAULT_RULE,
    insights: Topic | None = None,
) -> StreamingQuery:
    """Start pressure detection. Alerts go to the ``insights`` topic if given, otherwise directly to a feed."""

    def write_feed(alerts: DataFrame, batch_id: int) -> None:
        append_feed(
            feeds.insight_feed(_rename_seq_to_log_offset(alerts)),
            run.folder(PRESSURE),
            batch_id,
        )

    def write_topic(alerts: DataFrame, batch_id: int) -> None:
        encoded = codec.encode_insights(_rename_seq_to_log_offset(alerts))
        append_rows(encoded, f"{run.folder(PRESSURE)}/rows", batch_id)
        insight_records = encoded.withColumn("record_ts", col("published_at"))
        insights.publish(
            insight_records, LOG_ORDER, get_idempotency_key(alerts, batch_id)
        )

    return start_detector(
        PRESSURE,
        codec.decode_topic_events(records),
        run,
        rule,
        write_feed if insights is None else write_topic,
    )


def start_rated_shots(
    records: DataFrame, model_path: str, run: StreamRun
) -> dict[str, StreamingQuery]:
    """Start appending shot alerts scored by the expected-goals model saved at ``model_path``.

    The model is used for inference only and is never retrained on the stream. Also starts the quarantine consumer.
    """
    rated = _rename_seq_to_log_offset(
        rate_shot_alerts(
            codec.decode_topic_events(records, "SHOT"), PipelineModel.load(model_path)
        )
    )
    return start_consumers(records, run, []) | {
        RATED_SHOTS: start_append_sink(RATED_SHOTS, rated, run, cache=False)
    }


def start_insight_feed(records: DataFrame, run: StreamRun) -> dict[str, StreamingQuery]:
    """Start the insight topic's consumers: a feed with one line per insight, and a quarantine."""
    decoded = codec.decode_insights(records)
    insights = codec.filter_readable(decoded).drop(
        "status", "record_value", "corrupt_record"
    )
    return {
        INSIGHTS: _start_feed(INSIGHTS, feeds.insight_feed(insights), run),
        INSIGHT_QUARANTINE: start_append_sink(
            INSIGHT_QUARANTINE, codec.corrupt(decoded), run
        ),
    }


def _start_feed(job_name: str, df: DataFrame, run: StreamRun) -> StreamingQuery:
    return run.start(
        job_name,
        _rename_seq_to_log_offset(df),
        lambda batch_df, batch_id: append_feed(
            batch_df, run.folder(job_name), batch_id
        ),
    )


def _rename_seq_to_log_offset(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("seq", "log_offset")
