"""Tables maintained incrementally by streaming jobs: the scoreboard, activity windows and feed sessions.

No watermarks are set, because records must be counted however late they arrive. Each micro-batch upserts
only the keys it changed and uses its batch ID as the table version, so retries are idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.clock import floor_div
from touchline.functions.counts import count_flags, event_flags
from touchline.functions.events import has_type, match_key, record_match_key
from touchline.operators.codec import decode_topic_events
from touchline.operators.joins import join_lookup
from touchline.operators.score import goal_counts
from touchline.rules import AWAY_TEAM, HOME_TEAM
from touchline.sources.keyed_table import KeyedTable
from touchline.streaming.runner import StreamRun

SCOREBOARD = "scoreboard"
ACTIVITY = "activity"
SESSIONS = "sessions"


def scoreboard(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the scoreboard table: one row per match with its clubs, score and event count."""
    schema = "match_id string, home_label string, away_label string, goals_home long, goals_away long, events long"
    return KeyedTable(spark, run.folder(SCOREBOARD), ("match_id",), schema)


def start_scoreboard(
    records: DataFrame, fixtures: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Start updating the :func:`scoreboard` table from a raw topic stream."""
    table = scoreboard(records.sparkSession, run)
    scores = (
        decode_topic_events(records)
        .filter(has_type())
        .groupBy(match_key())
        .agg(*goal_counts(), count("*").alias("events"))
    )
    labels = {
        "home_label": coalesce("home_club", lit(HOME_TEAM)),
        "away_label": coalesce("away_club", lit(AWAY_TEAM)),
    }

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        clubs = (
            fixtures.select("match_id", "home_club", "away_club")
            .join(updates, "match_id", "semi")
            .distinct()
        )
        table.replace(
            join_lookup(updates, clubs, ["match_id"]).withColumns(labels), batch_id
        )

    return run.start(SCOREBOARD, scores, upsert_batch, mode="update")


def activity(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the activity table: one row per match and non-empty sliding window."""
    schema = "match_id string, window_start timestamp, events long, shots long, cards long, zone_actions long"
    return KeyedTable(spark, run.folder(ACTIVITY), ("match_id", "window_start"), schema)


def start_activity(
    events: DataFrame,
    run: StreamRun,
    window_duration: str = "60 seconds",
    slide_duration: str = "30 seconds",
) -> StreamingQuery:
    """Start updating the :func:`activity` table from a stream of typed events."""
    metrics = ("events", "shots", "cards", "zone_actions")
    windowed_counts = (
        events.filter(has_type())
        .select(match_key(), "published_at", *event_flags(*metrics))
        .groupBy(
            "match_id",
            window("published_at", window_duration, slide_duration)["start"].alias(
                "window_start"
            ),
        )
        .agg(*count_flags(*metrics))
    )
    return run.start(
        ACTIVITY,
        windowed_counts,
        activity(events.sparkSession, run).replace,
        mode="update",
    )


def sessions(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the sessions table: one row per period of activity in a match's feed."""
    schema = (
        "match_id string, session_start timestamp, session_end timestamp, records long"
    )
    return KeyedTable(spark, run.folder(SESSIONS), ("match_id",), schema)


def start_sessions(
    records: DataFrame, run: StreamRun, gap: timedelta = timedelta(minutes=10)
) -> StreamingQuery:
    """Sessionize a topic stream into the :func:`sessions` table. A pause of exactly ``gap`` does not end a session.

    Spark's session windows cannot retract a result when a late record bridges two sessions. The table therefore
    serves as the state: each micro-batch is merged with its matches' sessions from the previous table version.
    """
    table = sessions(records.sparkSession, run)
    gap_micros = gap // timedelta(microseconds=1)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Records in the same gap-sized time bucket always share a session, so pre-aggregate them.
        buckets = batch_df.groupBy(
            "match_id", floor_div(unix_micros("record_ts"), gap_micros).alias("slot")
        ).agg(
            F.min("record_ts").alias("session_start"),
            F.max("record_ts").alias("session_end"),
            count("*").alias("records"),
        )
        intervals = table.read(before=batch_id, keys_of=batch_df).unionByName(
            buckets.drop("slot")
        )
        table.replace(_merge_spans(intervals, gap_micros), batch_id)

    return run.start(
        SESSIONS, records.select(record_match_key(), "record_ts"), upsert_batch
    )


def _merge_spans(intervals: DataFrame, gap_micros: int) -> DataFrame:
    """Merge intervals no more than ``gap_micros`` apart. Each match has at most two intervals per time bucket."""
    by_start = Window.partitionBy("match_id").orderBy("session_start")
    max_previous_end = F.max(unix_micros("session_end")).over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "is_apart", unix_micros("session_start") - max_previous_end > gap_micros
        )
        .withColumn("session_no", count_if("is_apart").over(by_start))
        .groupBy("match_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("records").alias("records"),
        )
    )
