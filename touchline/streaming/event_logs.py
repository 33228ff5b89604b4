"""Streaming jobs that build downstream tables from the topics: the archive, deduplicated log and follow-up shots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    explode,
    sequence,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.clock import floor_div, utc_date
from touchline.functions.events import (
    event_digest,
    is_goal,
    is_type,
    has_type,
    match_key,
    name_or_unknown,
)
from touchline.operators import codec
from touchline.schemas import EVENTS_SCHEMA
from touchline.sources.files import materialize, write_partitions_once
from touchline.sources.topics import append_in_order
from touchline.streaming.runner import StreamRun
from touchline.streaming.sinks import (
    append_rows,
    get_batch_partition_name,
    read_rows,
    start_append_sink,
)

ARCHIVE = "archive"
CLEAN_LOG = "clean_log"
FOLLOW_UPS = "follow_ups"


def start_archive(records: DataFrame, run: StreamRun) -> StreamingQuery:
    """Decode a raw topic stream once, writing an event table partitioned by day and a quarantine table."""

    def write_batch(decoded: DataFrame, batch_id: int) -> None:
        events = codec.to_event_log(decoded).withColumn(
            "record_day", utc_date("published_at")
        )
        rebalanced = events.hint("rebalance", "record_day")
        write_partitions_once(
            rebalanced,
            f"{run.folder(ARCHIVE)}/events",
            "record_day",
            get_batch_partition_name(batch_id),
        )
        append_rows(
            codec.corrupt(decoded), f"{run.folder(ARCHIVE)}/quarantine", batch_id
        )

    return run.start(
        ARCHIVE,
        codec.decode_events(records).drop("record_value", "subtypes_shape"),
        write_batch,
    )


def read_archive(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the archived events, usable by any batch operator. Filter on ``record_day`` for partition pruning."""
    return read_rows(
        spark,
        f"{run.folder(ARCHIVE)}/events",
        f"{EVENTS_SCHEMA}, partition_no int, record_day date",
    )


def start_deduplicated_log(events: DataFrame, run: StreamRun) -> StreamingQuery:
    """Deduplicate typed events, keeping the first occurrence by micro-batch and then by ``seq``.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch and shuffle all of them to one
    task. Instead, an aggregation tracks the first occurrence of each event digest, with partial aggregation
    before the shuffle, and only the row matching that occurrence is emitted.
    """
    typed = events.filter(has_type()).withColumn("match", match_key())
    # current_timestamp() is the micro-batch timestamp. Spark checkpoints it, so it is stable across retries.
    by_digest = typed.withColumn("batch", current_timestamp()).groupBy(
        "match", event_digest()
    )
    first_seen = by_digest.agg(F.min(struct("batch", "seq")).alias("first"))
    first_seen = first_seen.filter(col("first.batch") == current_timestamp()).select(
        "match", "first.seq"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing evaluates the whole batch once, as the state store requires, in far less space than caching.
        materialized = materialize(batch_df, "batch")
        if materialized.isEmpty():
            return
        # Reuse the sort the log already needs to pair each event with the aggregate row that has the same seq.
        is_first = count("*").over(Window.partitionBy("seq", "match")) > 1
        flagged = materialized.repartitionByRange("seq", "match").withColumn(
            "is_first", is_first
        )
        deduplicated = flagged.filter(col("is_first") & has_type()).select(
            *events.columns
        )
        append_in_order(
            deduplicated, run.folder(CLEAN_LOG), get_batch_partition_name(batch_id)
        )

    return run.start(
        CLEAN_LOG,
        typed.unionByName(first_seen, allowMissingColumns=True),
        write_batch,
        mode="update",
        cache=False,
    )


def read_deduplicated_log(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the deduplicated events with all their columns."""
    return read_rows(spark, run.folder(CLEAN_LOG), EVENTS_SCHEMA)


def join_shots_after_insights(
    insight_records: DataFrame, event_records: DataFrame, within_ms: int = 10_000
) -> DataFrame:
    """Join each insight to its team's shots in the next ``within_ms``. Accepts batch or streaming input.

    The join key includes a time bucket. This spreads a skewed match across the cluster and compares
    each insight with the shots in at most two buckets rather than every shot in the match.
    """
    window_micros = within_ms * 1000
    ts_micros = unix_micros("record_ts")
    insights = codec.filter_readable(codec.decode_insights(insight_records)).select(
        col("log_offset").alias("insight_offset"),
        "match_id",
        "team",
        ts_micros.alias("insight_at"),
        explode(
            sequence(
                floor_div(ts_micros, window_micros + 1),
                floor_div(ts_micros + window_micros, window_micros + 1),
            )
        ).alias("slot"),
    )
    shots = (
        codec.decode_topic_events(event_records, "SHOT")
        .filter(is_type("SHOT"))
        .select(
            "partition_no",
            col("seq").alias("log_offset"),
            match_key(),
            name_or_unknown("team").alias("team"),
            is_goal().alias("is_goal"),
            unix_micros("published_at").alias("shot_at"),
        )
        .withColumn("slot", floor_div(col("shot_at"), window_micros + 1))
    )
    delay_micros = col("shot_at") - col("insight_at")
    pairs = insights.join(shots, ["match_id", "team", "slot"]).filter(
        delay_micros.between(0, window_micros)
    )
    delay_ms = floor_div(delay_micros, 1000).alias("delay_ms")
    return pairs.select(
        "insight_offset",
        "partition_no",
        "log_offset",
        "match_id",
        "team",
        delay_ms,
        "is_goal",
    )


def start_follow_ups(
    insight_records: DataFrame, event_records: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Append each :func:`join_shots_after_insights` row exactly once, regardless of arrival order or lateness."""
    return start_append_sink(
        FOLLOW_UPS, join_shots_after_insights(insight_records, event_records), run
    )


def read_follow_ups(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the insight-shot pairs written so far."""
    schema = """
        insight_offset bigint, partition_no int, log_offset bigint,
        match_id string, team string, delay_ms bigint, is_goal boolean
    """
    return read_rows(spark, run.folder(FOLLOW_UPS), schema)
