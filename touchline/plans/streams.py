"""Streaming jobs that consume the stored topics to the end and return their output as DataFrames.

Order-sensitive jobs replay their source table through a log in offset order. The others stream
the table directly.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from touchline.functions.events import match_key, record_match_key
from touchline.models.expected_goals import fit_expected_goals, build_shot_features
from touchline.operators.codec import flat_event_columns
from touchline.operators.joins import join_lookup
from touchline.operators.ordered import KeyOrder, running_row_number
from touchline.rules import DEFAULT_RULE, PressureRule
from touchline.schemas import RECORDS_SCHEMA
from touchline.session import BROKERS_KEY
from touchline.sources.files import materialize, create_scratch_folder, scratch_scope
from touchline.sources.match_files import MatchFolder
from touchline.sources.tables import (
    LOG_ORDER,
    TOPIC_TABLES,
    read_events,
    read_fixtures,
    read_table,
    stream_table,
)
from touchline.sources.topics import FileTopic, open_topic, replay
from touchline.streaming import consumers, event_logs, live_tables, topology
from touchline.streaming.consumers import (
    CARDS,
    CONSUMERS,
    INSIGHTS,
    PRESSURE,
    SCORE,
    SHOTS,
    start_consumers,
)
from touchline.streaming.event_time import EventTimeMonitor
from touchline.streaming.runner import StreamRun, await_queries
from touchline.streaming.sinks import (
    list_feed_batch_ids,
    read_feed,
    read_lines,
    read_rows,
    start_append_sink,
)

_POSITION = "partition_no int, log_offset bigint, match_id string"
_NOTICE = f"{_POSITION}, team string, match_clock string, message string"
_SCORE = f"{_POSITION}, match_clock string, goals_home bigint, goals_away bigint"


def stream_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw topic to a log, consume it from the earliest offset, and return the records."""
    folder, run = _create_scratch_run(spark)
    topic = FileTopic(spark, f"{folder}/events")
    topic.publish(read_table(spark, data_dir, "event_records"), LOG_ORDER, "all")
    await_queries([start_append_sink("subscriber", topic.stream(), run, cache=False)])
    return read_rows(spark, run.folder("subscriber"), RECORDS_SCHEMA)


def broker_topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both stored topics, then consume each independently from its earliest offset.

    Uses Kafka if ``spark.touchline.brokers`` is set, and file-backed topics otherwise.
    """
    folder, run = _create_scratch_run(spark)
    brokers = spark.conf.get(BROKERS_KEY, None)
    prefix = (
        f"kafka://{brokers}/{folder.rpartition('/')[2]}-" if brokers else f"{folder}/"
    )
    topics = {name: open_topic(spark, prefix + name) for name in TOPIC_TABLES}
    for name, topic in topics.items():
        topic.publish(read_table(spark, data_dir, TOPIC_TABLES[name]), LOG_ORDER, "all")
    await_queries(
        start_append_sink(name, topic.stream(), run, cache=False)
        for name, topic in topics.items()
    )
    return _union_with_label(
        "topic",
        {name: read_rows(spark, run.folder(name), RECORDS_SCHEMA) for name in topics},
    )


def stream_running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the score consumer, which emits the match's running score for every goal."""
    _, run = _create_scratch_run(spark)
    with _replay_as_stream(read_table(spark, data_dir, "event_records")) as records:
        await_queries(start_consumers(records, run, [SCORE]).values())
    return read_feed(spark, run.folder(SCORE), f"{_SCORE}, message string")


def stream_shot_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shot consumer, which emits an alert for every shot on the raw topic."""
    return read_feed(
        spark, _run_notice_consumers(spark, data_dir, SHOTS).folder(SHOTS), _NOTICE
    )


def stream_rated_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a danger rating to each live shot alert, using an expected-goals model fitted on the stored log."""
    folder, run = _create_scratch_run(spark)
    fit_expected_goals(
        materialize(build_shot_features(read_events(spark, data_dir)), "shots")
    ).save(f"{folder}/model")
    await_queries(
        consumers.start_rated_shots(
            stream_table(spark, data_dir, "event_records"), f"{folder}/model", run
        ).values()
    )
    schema = f"{_NOTICE}, is_goal boolean, distance_m double, xg double, danger string"
    return read_rows(spark, run.folder(consumers.RATED_SHOTS), schema)


def stream_card_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the card consumer, which emits a notice for every card on the raw topic."""
    return read_feed(
        spark, _run_notice_consumers(spark, data_dir, CARDS).folder(CARDS), _NOTICE
    )


def stream_feed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shot and card consumers and return one row per line of their text output."""
    run = _run_notice_consumers(spark, data_dir, SHOTS, CARDS)
    return _union_with_label(
        "feed", {name: read_lines(spark, run.folder(name)) for name in (SHOTS, CARDS)}
    )


def stream_pressure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the match monitor and return each pressure alert with the record published to the insight log."""
    return _run_monitor(spark, data_dir, DEFAULT_RULE)


def stream_pressure_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the match monitor with a processing-time window, reading the cluster's clock for each action."""
    return _run_monitor(spark, data_dir, PressureRule(clock="wall"))


def stream_insight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the insight consumer, which emits a readable message for every insight on the insight topic."""
    _, run = _create_scratch_run(spark)
    await_queries(
        consumers.start_insight_feed(
            stream_table(spark, data_dir, "insight_records"), run
        ).values()
    )
    schema = "log_offset bigint, match_id string, team string, insight string, match_clock string, message string"
    return read_feed(spark, run.folder(INSIGHTS), schema)


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one topic to the score, shot, card and pressure consumers."""
    _, run = _create_scratch_run(spark)
    with _replay_as_stream(read_table(spark, data_dir, "event_records")) as records:
        await_queries(start_consumers(records, run).values())
    schema = f"{_POSITION}, message string"
    return _union_with_label(
        "feed", {name: read_feed(spark, run.folder(name), schema) for name in CONSUMERS}
    )


def stream_insight_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two chained stages: one publishes pressure alerts to the insight log, the other formats them."""
    folder, run = _create_scratch_run(spark)
    with _replay_as_stream(read_table(spark, data_dir, "event_records")) as records:
        topology.run_insight_chain(records, FileTopic(spark, f"{folder}/insights"), run)
    schema = "match_id string, key_position bigint, team string, match_clock string, message string"
    feed = read_feed(spark, run.folder(INSIGHTS), schema).withColumnRenamed(
        "key_position", "insight_no"
    )
    return feed.withColumn("insight_no", col("insight_no") + 1)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the score and pressure consumers halfway through every match, then restart them twice.

    The second run consumes the rest of the topic and the third has no new input. ``run_no`` identifies
    the run that wrote each row.
    """
    _, run = _create_scratch_run(spark)
    batch_runs_by_feed = {SCORE: {}, PRESSURE: {}}
    with scratch_scope(spark):
        replay_folder = create_scratch_folder(spark, "replay")
        input_splits = _split_matches_in_half(
            read_table(spark, data_dir, "event_records")
        )
        for run_no in (1, 2, 3):
            if input_splits:
                records = replay(
                    input_splits.pop(0), replay_folder, LOG_ORDER, f"delivery-{run_no}"
                )
            await_queries(
                start_consumers(
                    records, run, batch_runs_by_feed, quarantine=False
                ).values()
            )
            for feed, run_no_by_batch in batch_runs_by_feed.items():
                for batch_id in list_feed_batch_ids(spark, run.folder(feed)):
                    run_no_by_batch.setdefault(batch_id, run_no)

    def read_feed_with_run_no(feed: str) -> DataFrame:
        run_no_map = create_map(
            *map(lit, chain.from_iterable(batch_runs_by_feed[feed].items()))
        ).cast("map<bigint, int>")
        feed_df = read_feed(spark, run.folder(feed), f"{_SCORE}, batch bigint")
        return feed_df.withColumn("run_no", run_no_map[col("batch")]).drop("batch")

    return _union_with_label(
        "feed", {feed: read_feed_with_run_no(feed) for feed in batch_runs_by_feed}
    )


def documents_to_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from match files through the raw and insight logs to the four feeds."""
    folder, run = _create_scratch_run(spark)
    inbox = MatchFolder.export(
        read_table(spark, data_dir, "match_documents"), f"{folder}/inbox"
    )
    topology.run_system(
        inbox,
        FileTopic(spark, f"{folder}/events"),
        FileTopic(spark, f"{folder}/insights"),
        run,
    )
    job_by_feed = {SCORE: SCORE, SHOTS: SHOTS, CARDS: CARDS, PRESSURE: INSIGHTS}
    schema = "match_id string, log_offset bigint, message string"
    return _union_with_label(
        "feed",
        {
            feed: read_feed(spark, run.folder(job), schema)
            for feed, job in job_by_feed.items()
        },
    )


def stream_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into a typed event table partitioned by day, decoding each record once."""
    _, run = _create_scratch_run(spark)
    await_queries(
        [event_logs.start_archive(stream_table(spark, data_dir, "event_records"), run)]
    )
    id_columns = ["partition_no", "log_offset", "match_id", "record_day"]
    events = event_logs.read_archive(spark, run).withColumnRenamed("seq", "log_offset")
    detail_columns = [
        "event_index",
        "period_no",
        "team_name",
        "type_name",
        "subtype_names",
        "start_x",
        "end_time",
    ]
    return events.select(*id_columns, *flat_event_columns()).select(
        *id_columns, *detail_columns
    )


def stream_scoreboard_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live scoreboard and return one current row per match, labelled with club names."""
    _, run = _create_scratch_run(spark)
    records = stream_table(spark, data_dir, "event_records")
    await_queries(
        [live_tables.start_scoreboard(records, read_fixtures(spark, data_dir), run)]
    )
    return live_tables.scoreboard(spark, run).read()


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event log, dropping duplicates caused by retries and republished matches."""
    _, run = _create_scratch_run(spark)
    with _replay_as_stream(read_events(spark, data_dir), ["seq"]) as events:
        await_queries([event_logs.start_deduplicated_log(events, run)])
    type_name = col("event_type.name").alias("type_name")
    return event_logs.read_deduplicated_log(spark, run).select(
        "seq", match_key(), "event_index", type_name
    )


def stream_pressure_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-time pressure alerts, reordering actions up to a minute late and excluding later ones."""
    _, run = _create_scratch_run(spark)
    monitor = EventTimeMonitor(spark, run)
    with _replay_as_stream(
        read_events(spark, data_dir).drop("subtypes", "from_player", "to_player"),
        ["seq"],
    ) as events:
        await_queries([monitor.start(events)])
    monitor.flush()
    return monitor.alerts()


def stream_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each match's events, shots, cards and attacking-third actions in one-minute sliding windows."""
    _, run = _create_scratch_run(spark)
    await_queries(
        [live_tables.start_activity(stream_table(spark, data_dir, "match_events"), run)]
    )
    return live_tables.activity(spark, run).read()


def stream_match_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each match's feed to reveal stalls, breaks and republications."""
    _, run = _create_scratch_run(spark)
    await_queries(
        [
            live_tables.start_sessions(
                stream_table(spark, data_dir, "event_records"), run
            )
        ]
    )
    return live_tables.sessions(spark, run).read()


def stream_shots_after_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream join of insights to the same team's shots in the next ten seconds."""
    _, run = _create_scratch_run(spark)
    insights, events = (
        stream_table(spark, data_dir, table)
        for table in ("insight_records", "event_records")
    )
    await_queries([event_logs.start_follow_ups(insights, events, run)])
    return event_logs.read_follow_ups(spark, run)


def _create_scratch_run(spark: SparkSession) -> tuple[str, StreamRun]:
    folder = create_scratch_folder(spark, "stream")
    return folder, StreamRun.under(folder)


@contextmanager
def _replay_as_stream(
    table: DataFrame, order: Sequence[str] = LOG_ORDER
) -> Iterator[DataFrame]:
    """Replay ``table`` as a stream sorted by ``order``, using a temporary log that is deleted on exit."""
    with scratch_scope(table.sparkSession):
        yield replay(table, create_scratch_folder(table.sparkSession, "replay"), order)


def _run_notice_consumers(spark: SparkSession, data_dir: str, *names: str) -> StreamRun:
    _, run = _create_scratch_run(spark)
    await_queries(
        start_consumers(
            stream_table(spark, data_dir, "event_records"), run, names
        ).values()
    )
    return run


def _run_monitor(spark: SparkSession, data_dir: str, rule: PressureRule) -> DataFrame:
    folder, run = _create_scratch_run(spark)
    insight_topic = FileTopic(spark, f"{folder}/insights")
    with _replay_as_stream(read_table(spark, data_dir, "event_records")) as records:
        await_queries(
            start_consumers(
                records, run, [PRESSURE], rule=rule, insights=insight_topic
            ).values()
        )
    return read_feed(
        spark,
        run.folder(PRESSURE),
        f"{_POSITION}, team string, match_clock string, record_value string",
    )


def _split_matches_in_half(records: DataFrame) -> list[DataFrame]:
    """Split ``records`` into two DataFrames: the first half of each match's records, and the remainder."""
    keyed_df = records.withColumn("match_id", record_match_key())
    numbered_df = KeyOrder.measure(keyed_df, ["match_id"], LOG_ORDER).scan(
        keyed_df, number=running_row_number()
    )
    with_counts_df = join_lookup(
        numbered_df, keyed_df.groupBy("match_id").count(), ["match_id"]
    )
    is_early = (2 * col("number") <= col("count") + 1).alias("is_early")
    flagged_df = materialize(
        with_counts_df.select(*records.columns, is_early), "halves"
    )
    return [
        flagged_df.filter(col("is_early") == flag).drop("is_early")
        for flag in (True, False)
    ]


def _union_with_label(
    label_column: str, dfs_by_name: dict[str, DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias(label_column), "*")
            for name, df in dfs_by_name.items()
        ),
    )
