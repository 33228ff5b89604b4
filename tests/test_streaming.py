"""Tests that streaming results match batch results across micro-batches, restarts and failures."""

import os
import random
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    AWAY,
    START,
    as_record,
    event,
    create_events_df,
    frame,
    goal,
    item,
    make_location,
    numbered,
    record,
    create_records_df,
    table,
    values,
)
from tests.comparison import assert_same_table, queries_with_sql, run_sql
from tests.pressure_model import (
    attack,
    case_alerts,
    case_events,
    generate_random_matches,
    expected_streaks,
)
from touchline.models.expected_goals import (
    fit_expected_goals,
    rate_shots,
    build_shot_features,
)
from touchline.operators.pressure import handover
from touchline.rules import PressureRule
from touchline.schemas import EVENTS_SCHEMA, FIXTURES_SCHEMA
from touchline.session import BATCH_BYTES_KEY, SLICE_ROWS_KEY
from touchline.sources import files, topics
from touchline.sources.tables import stream_table
from touchline.sources.topics import FileTopic, replay, stream_log
from touchline.streaming import event_logs, live_tables
from touchline.streaming.consumers import (
    CARDS,
    EVENT_QUARANTINE,
    INSIGHT_QUARANTINE,
    INSIGHTS,
    PRESSURE,
    RATED_SHOTS,
    SCORE,
    SHOTS,
    start_consumers,
    start_insight_feed,
    start_rated_shots,
)
from touchline.streaming.event_time import EventTimeMonitor
from touchline.streaming.runner import StreamRun, await_queries
from touchline.streaming.sinks import append_feed, read_feed, read_lines, read_rows


@pytest.fixture
def run(tmp_path):
    return StreamRun.under(str(tmp_path))


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends a batch to a log, in arbitrary row order, and returns the log's stream."""

    def append_batch(df, log="log"):
        folder = f"{tmp_path}/{log}"
        return replay(
            df,
            folder,
            [df[0].desc()],
            f"delivery-{len(files.list_folder(spark, folder))}",
        )

    return append_batch


@pytest.fixture
def crashing(monkeypatch):
    """Provide a function that runs a job and injects a failure right after its first output is committed."""

    def run_with_crash(start_queries):
        original_rename = files.rename

        def rename_then_fail(*args):
            original_rename(*args)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(files, "rename", rename_then_fail)
            await_queries(start_queries())

    return run_with_crash


def consume(records, run, name, **options):
    return start_consumers(records, run, [name], quarantine=False, **options).values()


def test_pressure_boundaries_hold_across_restarts(spark, run, deliver):
    for low, high in ((0, 7), (7, 10), (10, 14), (14, 99)):
        records = [as_record(row) for row in case_events() if low < row["seq"] <= high]
        await_queries(
            consume(deliver(create_records_df(spark, records)), run, PRESSURE)
        )
    alerts = read_feed(
        spark, run.folder(PRESSURE), "match_id string, log_offset bigint"
    )
    assert values(alerts, "match_id", "log_offset") == case_alerts()


def test_pressure_matches_brute_force_and_publishes_exactly_once_after_crash(
    spark, run, deliver, crashing, tmp_path
):
    events = generate_random_matches(seed=5, length=150)
    insights = FileTopic(spark, f"{tmp_path}/insights")
    options = {"rule": PressureRule(min_actions=4), "insights": insights}
    for low, high in ((0, 61), (61, 150)):
        batch = [
            as_record(row) for i, row in enumerate(events) if low <= i % 150 < high
        ]
        records = deliver(create_records_df(spark, batch))
        if low:
            crashing(lambda: consume(records, run, PRESSURE, **options))
        await_queries(consume(records, run, PRESSURE, **options))
    published = values(insights.read(), "log_offset", "record_key", "key_position")
    assert [offset for offset, *_ in published] == [
        seq for seq, *_, pos in expected_streaks(events) if pos % 4 == 0
    ]
    for key in {key for _, key, _ in published}:
        positions = [
            position for _, record_key, position in published if record_key == key
        ]
        assert positions == list(range(len(positions)))


@pytest.mark.parametrize("spacing", [1, 10**6])
def test_skewed_one_sided_match_is_split_into_bounded_slices(
    spark, run, deliver, configure, monkeypatch, spacing
):
    configure({SLICE_ROWS_KEY: 100})
    max_slice_sizes = []
    original_scan_slices = handover.scan_slices

    def scan_slices_spy(actions, *args):
        max_slice_sizes.append(
            max(
                row["count"]
                for row in actions.groupBy("match_id", "_slice").count().collect()
            )
        )
        return original_scan_slices(actions, *args)

    monkeypatch.setattr(handover, "scan_slices", scan_slices_spy)
    events = [event(seq=spacing * step, ms=90 * step) for step in range(2_400)]
    for batch in (events[:1_205], events[1_205:]):
        await_queries(
            consume(
                deliver(create_records_df(spark, map(as_record, batch))), run, PRESSURE
            )
        )
    alerts = values(
        read_feed(spark, run.folder(PRESSURE), "log_offset bigint"), "log_offset"
    )
    assert alerts == [
        (seq,) for seq, *_, position in expected_streaks(events) if position % 10 == 0
    ]
    assert max(max_slice_sizes) < 200


def test_wall_clock_ignores_record_timestamps_and_advances_between_batches(
    spark, run, deliver
):
    rule = PressureRule(window_ms=3_000, clock="wall")
    records = [
        as_record(row) for row in numbered(event(ms=10**6 * step) for step in range(28))
    ]
    await_queries(
        consume(
            deliver(create_records_df(spark, records[:19])), run, PRESSURE, rule=rule
        )
    )
    time.sleep(3)
    await_queries(
        consume(
            deliver(create_records_df(spark, records[19:])), run, PRESSURE, rule=rule
        )
    )
    assert values(
        read_feed(spark, run.folder(PRESSURE), "log_offset bigint"), "log_offset"
    ) == [(10,)]


def test_wall_clock_closes_windows_mid_batch_and_retry_reuses_timestamps(
    spark, run, deliver, crashing
):
    rule = PressureRule(window_ms=1, min_actions=7, clock="wall")
    records = deliver(
        create_records_df(spark, map(as_record, numbered(attack(10_000))))
    )
    crashing(lambda: consume(records, run, PRESSURE, rule=rule))
    timestamps = values(
        spark.read.parquet(f"{run.checkpoint}/{PRESSURE}/stamped"), "seq", "clock"
    )
    await_queries(consume(records, run, PRESSURE, rule=rule))
    expected = expected_streaks(
        [
            event(seq=seq, ms=10 * (micros - timestamps[0][1]))
            for seq, micros in timestamps
        ]
    )
    alerts = values(
        read_feed(spark, run.folder(PRESSURE), "log_offset bigint"), "log_offset"
    )
    assert alerts == [(seq,) for seq, *_, position in expected if position % 7 == 0]
    assert [micros for _, micros in timestamps] == sorted(
        micros for _, micros in timestamps
    )
    assert alerts and len({window for _, window, *_ in expected}) > 1


@pytest.mark.parametrize("reader", ["log", "table"])
def test_activity_includes_eight_day_old_file_after_restart(
    spark, run, tmp_path, reader
):
    folder = tmp_path / "match_events.parquet"
    folder.mkdir()
    on_time = [
        event(ms=0),
        event("SHOT", x=0.5, ms=29_999),
        event("CARD", ms=30_000),
        event(None),
    ]
    for age_days, events in (
        (0, on_time),
        (8, [event(ms=-1), event(match_id=None, ms=60_000)]),
    ):
        pq.write_table(
            table(numbered(events), EVENTS_SCHEMA), folder / f"{age_days}.parquet"
        )
        os.utime(folder / f"{age_days}.parquet", (time.time() - age_days * 86_400,) * 2)
        readers = {
            "log": stream_log(spark, str(folder), EVENTS_SCHEMA),
            "table": stream_table(spark, tmp_path, folder.stem),
        }
        await_queries([live_tables.start_activity(readers[reader], run)])
    windows = [
        tuple(row.values())
        for row in live_tables.activity(spark, run).read().toArrow().to_pylist()
    ]
    assert sorted(
        (match_id, (start - START).total_seconds(), *counts)
        for match_id, start, *counts in windows
    ) == [
        ("Game_Unknown", 30, 1, 0, 0, 1),
        ("Game_Unknown", 60, 1, 0, 0, 1),
        ("M", -60, 1, 0, 0, 1),
        ("M", -30, 3, 1, 0, 2),
        ("M", 0, 3, 1, 1, 1),
        ("M", 30, 1, 0, 1, 0),
    ]


def test_newline_escaping_keeps_messages_distinct(spark, tmp_path):
    messages = [(1, 0, "a\nb\r"), (2, 0, r"a\nb\r")]
    append_feed(
        spark.createDataFrame(
            messages, "log_offset long, partition_no int, message string"
        ),
        str(tmp_path),
        0,
    )
    assert values(read_lines(spark, str(tmp_path)), "message") == [
        (r"a\\nb\\r",),
        (r"a\nb\r",),
    ]


def test_score_recovers_from_crash_and_writes_each_line_exactly_once(
    spark, run, deliver, crashing
):
    records = [
        as_record(row)
        for row in numbered([goal(), goal(AWAY), goal(match_id=None), goal(), goal()])
    ]
    await_queries(consume(deliver(create_records_df(spark, records[:3])), run, SCORE))
    stream = deliver(create_records_df(spark, records[3:]))
    crashing(lambda: consume(stream, run, SCORE))
    await_queries(consume(stream, run, SCORE))
    feed = read_feed(
        spark,
        run.folder(SCORE),
        "log_offset long, goals_home long, goals_away long, message string",
    )
    assert values(feed, *feed.columns[:3]) == [
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 0),
        (4, 2, 1),
        (5, 3, 1),
    ]
    assert values(read_lines(spark, run.folder(SCORE)), "message") == values(
        feed, "message"
    )


def test_score_is_persisted_in_state_store(spark, run, deliver):
    records = [
        as_record(row)
        for row in numbered([goal(), goal(match_id=None), goal(AWAY), goal()])
    ]
    for batch in (records[:2], records[2:]):
        await_queries(consume(deliver(create_records_df(spark, batch)), run, SCORE))
    state = spark.read.format("statestore").load(f"{run.checkpoint}/{SCORE}").collect()
    assert sorted((*row.key, *row.value) for row in state) == [
        ("Game_Unknown", 1, 0),
        ("M", 2, 1),
    ]


@pytest.mark.parametrize(
    "name", ["stream_fanout", "stream_dedupe_events", "stream_shots_after_insights"]
)
def test_state_is_not_applied_twice_when_cached_batch_is_lost(
    spark, configure, monkeypatch, hostile_dir, name
):
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda batch: batch)
    configure({BATCH_BYTES_KEY: 100_000})
    query, sql = queries_with_sql()[name]
    assert_same_table(query(spark, hostile_dir), run_sql(sql, hostile_dir))


def test_consumer_stops_and_resumes_independently(spark, tmp_path, deliver):
    run = StreamRun(
        f"{tmp_path}/output", f"{tmp_path}/checkpoint", interval="100 milliseconds"
    )
    records = [
        as_record(row)
        for row in numbered([event("SHOT"), event("CARD", item("two\nlines"))] * 2)
    ]
    stream = deliver(create_records_df(spark, records[:2]))
    queries = start_consumers(stream, run, [SHOTS, CARDS])

    def process_and_count_lines():
        for query in queries.values():
            query.processAllAvailable()
        return [read_lines(spark, run.folder(name)).count() for name in (SHOTS, CARDS)]

    try:
        assert process_and_count_lines() == [1, 1]
        queries.pop(CARDS).stop()
        # The last record is intentionally malformed.
        deliver(
            create_records_df(
                spark,
                [*records[2:], record(8, None), record(9, '{"type": {"name": "SHOT"')],
            )
        )
        assert process_and_count_lines() == [2, 1]
        queries |= start_consumers(stream, run, [CARDS], quarantine=False)
        assert process_and_count_lines() == [2, 2]
    finally:
        for query in queries.values():
            query.stop()
    quarantined = read_rows(
        spark, run.folder(EVENT_QUARANTINE), "log_offset bigint, corrupt_record string"
    )
    assert values(quarantined, *quarantined.columns) == [
        (9, '{"type": {"name": "SHOT"')
    ]


def test_checkpoint_mismatch_raises_and_leaves_no_active_queries(
    spark, run, deliver, tmp_path
):
    stream = deliver(
        create_records_df(spark, [as_record(row) for row in numbered([event("SHOT")])])
    )
    await_queries(consume(stream, run, SHOTS))
    with pytest.raises(ValueError, match="another checkpoint"):
        start_consumers(
            stream,
            StreamRun(run.output, f"{tmp_path}/elsewhere", "1 second"),
            [CARDS, SHOTS],
        )
    assert not spark.streams.active


def test_monitor_reorders_events_and_separates_those_behind_watermark(
    spark, run, deliver, crashing
):
    other_match = attack(ms=10**9, match_id="other")
    first_batch = attack(8) + attack(ms=60_000, x=0.5) + other_match
    second_batch = attack(ms=-1, x=0.5) + attack(2) + attack(10, 100_000)
    events = numbered(first_batch + second_batch + attack(ms=99_999))
    monitor = EventTimeMonitor(spark, run)
    await_queries([monitor.start(deliver(create_events_df(spark, events[:10])))])
    stream = deliver(create_events_df(spark, events[10:-1]))
    crashing(lambda: [monitor.start(stream)])
    await_queries([monitor.start(stream)])
    assert values(monitor.alerts(), "seq") == [(13,)]
    monitor.flush()
    monitor.flush()
    await_queries([monitor.start(deliver(create_events_df(spark, events[-1:])))])
    assert values(monitor.alerts(), "seq") == [(13,), (23,)]
    assert values(monitor.too_late(), "seq") == [(11,), (24,)]


def test_scoreboard_does_not_double_count_retried_batch(spark, run, deliver, crashing):
    fixtures = frame(
        spark, [{"match_id": "M", "home_club": " Reds"}] * 2, FIXTURES_SCHEMA
    )
    records = [
        as_record(row)
        for row in numbered(
            [goal(), event(match_id="quiet"), goal(AWAY), goal(match_id=None)]
        )
    ]
    await_queries(
        [
            live_tables.start_scoreboard(
                deliver(create_records_df(spark, records[:2])), fixtures, run
            )
        ]
    )
    stream = deliver(create_records_df(spark, records[2:]))
    crashing(lambda: [live_tables.start_scoreboard(stream, fixtures, run)])
    await_queries([live_tables.start_scoreboard(stream, fixtures, run)])
    scoreboard = live_tables.scoreboard(spark, run).read()
    assert values(scoreboard, *scoreboard.columns) == [
        ("Game_Unknown", "Team A", "Team B", 1, 0, 1),
        ("M", " Reds", "Team B", 1, 1, 2),
        ("quiet", "Team A", "Team B", 0, 0, 1),
    ]


def test_late_record_merges_two_sessions(spark, run, deliver):
    def ingest_and_get_session_sizes(*minutes):
        records = [
            record(n, None, sent=START + timedelta(minutes=minute))
            for n, minute in enumerate(minutes)
        ]
        await_queries(
            [
                live_tables.start_sessions(
                    deliver(create_records_df(spark, records)), run
                )
            ]
        )
        return [
            count
            for _, count in values(
                live_tables.sessions(spark, run).read(), "session_start", "records"
            )
        ]

    assert ingest_and_get_session_sizes(0, 0, 20, 30.001) == [2, 1, 1]
    assert ingest_and_get_session_sizes(10) == [4, 1]


def test_deduplication_keeps_first_occurrence_and_drops_late_duplicates(
    spark, run, deliver
):
    nan_event = event(start_loc=make_location(float("nan"), 0.0))
    distinct = [
        nan_event,
        event(subtypes=[]),
        event(subtypes=[None]),
        event(subtypes=[item(None)]),
        event(match_id=None),
    ]
    duplicates = [
        *distinct,
        event(start_loc=make_location(float("nan"), -0.0)),
        event(match_id="Game_Unknown", ms=10**10),
    ]
    events = numbered(
        [
            *distinct,
            *random.Random(0).choices(duplicates, k=60),
            event(None),
            *duplicates,
            event(team=None),
        ]
    )
    for batch in (events[:40], events[40:]):
        await_queries(
            [
                event_logs.start_deduplicated_log(
                    deliver(create_events_df(spark, batch)), run
                )
            ]
        )
    assert values(event_logs.read_deduplicated_log(spark, run), "seq") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (len(events),),
    ]


def test_deduplication_drops_late_duplicate_with_lower_seq(spark, run, deliver):
    for batch in (
        [event(seq=5), goal(seq=6)],
        [event(seq=1), goal(seq=6), goal(AWAY, seq=2)],
    ):
        await_queries(
            [
                event_logs.start_deduplicated_log(
                    deliver(create_events_df(spark, batch)), run
                )
            ]
        )
    assert values(event_logs.read_deduplicated_log(spark, run), "seq") == [
        (2,),
        (5,),
        (6,),
    ]


def test_deduplication_supports_per_match_sequence_numbers(spark, run, deliver):
    duplicates = numbered([event(match_id="A")] * 2)
    distinct = numbered([event(match_id="B"), goal(match_id="B")])
    await_queries(
        [
            event_logs.start_deduplicated_log(
                deliver(create_events_df(spark, duplicates + distinct)), run
            )
        ]
    )
    assert values(event_logs.read_deduplicated_log(spark, run), "match_id", "seq") == [
        ("A", 1),
        ("B", 1),
        ("B", 2),
    ]


def test_deduplication_does_not_cache_event_batches(spark, run, deliver, monkeypatch):
    cached = []
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda batch: cached.append(batch) or batch
    )
    events = create_events_df(spark, [goal(), event(), goal()])
    await_queries([event_logs.start_deduplicated_log(deliver(events), run)])
    assert (
        values(event_logs.read_deduplicated_log(spark, run), *events.columns)
        == values(events, *events.columns)[:2]
    )
    assert not cached


def test_replay_sort_parallelism_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "_REPLAYED_PER_TASK", 100, raising=False)
    row_count = 400 * spark.sparkContext.defaultParallelism
    replay(spark.range(row_count), str(tmp_path), ["id"])
    paths_by_mtime = sorted(
        tmp_path.glob("replay/*.parquet"), key=lambda path: path.stat().st_mtime_ns
    )
    ids_per_file = [pq.read_table(path)["id"].to_pylist() for path in paths_by_mtime]
    assert sum(ids_per_file, []) == list(range(row_count))
    assert max(map(len, ids_per_file)) < 200


def test_archive_is_complete_after_crash_between_daily_partitions(
    spark, run, deliver, crashing
):
    records = [as_record(row) for row in numbered([event(), event(None, ms=60_000)])]
    stream = deliver(
        create_records_df(
            spark, [*records, record(3, "null"), record(4, "made-up junk")]
        )
    )
    crashing(lambda: [event_logs.start_archive(stream, run)])
    await_queries([event_logs.start_archive(stream, run)])
    days = [
        (seq, str(day))
        for seq, day in values(event_logs.read_archive(spark, run), "seq", "record_day")
    ]
    assert days == [(1, "2025-09-01"), (2, "2025-09-02")]
    assert values(
        spark.read.parquet(f"{run.folder(event_logs.ARCHIVE)}/quarantine"), "log_offset"
    ) == [(4,)]


def test_shots_join_insights_regardless_of_arrival_order(spark, run, deliver):
    shots = [
        as_record(row)
        for row in numbered(
            event("SHOT", ms=ms) for ms in (-0.001, 0, 10_000, 10_000.001)
        )
    ]
    for offset, batch in enumerate((shots[:2], shots[2:])):
        insight = record(offset, '{"matchId": "M", "team": "Team A"}')
        streams = deliver(create_records_df(spark, [insight]), "insights"), deliver(
            create_records_df(spark, batch)
        )
        await_queries([event_logs.start_follow_ups(*streams, run)])
    pairs = event_logs.read_follow_ups(spark, run)
    assert values(pairs, "insight_offset", "delay_ms") == [
        (0, 0),
        (0, 10_000),
        (1, 0),
        (1, 10_000),
    ]


def test_insight_quarantine_keeps_corrupt_payloads_and_skips_nulls(spark, run, deliver):
    # All but the first three records are intentionally malformed.
    payloads = [
        '{"matchId": "M"}',
        None,
        "null",
        '{"team": {}}',
        '{"matchId": "cut',
        "",
    ]
    records = deliver(
        create_records_df(
            spark, [record(offset, payload) for offset, payload in enumerate(payloads)]
        )
    )
    await_queries(start_insight_feed(records, run).values())
    schema = "log_offset long, record_key string, corrupt_record string"
    quarantined = read_rows(spark, run.folder(INSIGHT_QUARANTINE), schema)
    assert values(quarantined, *quarantined.columns) == [
        (offset, "M", payloads[offset]) for offset in (3, 4, 5)
    ]
    assert read_lines(spark, run.folder(INSIGHTS)).count() == 1


def test_saved_model_scores_streaming_shots_across_crash(
    spark, run, deliver, crashing, tmp_path
):
    train_df = build_shot_features(
        create_events_df(
            spark,
            [goal(x=0.95), event("SHOT", x=0.95), *[event("SHOT", x=0.6)] * 8] * 9,
        )
    )
    model = fit_expected_goals(train_df)
    model.save(f"{tmp_path}/model")
    near, far = values(
        rate_shots(train_df, model).dropDuplicates(["xg"]), "distance_m", "xg"
    )
    events = [
        goal(x=0.95),
        event(),
        event("SHOT", x=None),
        event("SHOT", x=0.95),
        goal(x=0.6),
        goal(period_no=3),
    ]
    records = [as_record(row) for row in numbered(events)]
    await_queries(
        start_rated_shots(
            deliver(create_records_df(spark, records[:3])), f"{tmp_path}/model", run
        ).values()
    )
    stream = deliver(create_records_df(spark, records[3:]))
    crashing(lambda: start_rated_shots(stream, f"{tmp_path}/model", run).values())
    await_queries(start_rated_shots(stream, f"{tmp_path}/model", run).values())
    predictions = spark.read.parquet(run.folder(RATED_SHOTS))
    assert values(
        predictions, "log_offset", "is_goal", "distance_m", "xg", "danger"
    ) == [
        (1, True, *near, "high"),
        (3, False, None, None, "unrated"),
        (4, False, *near, "high"),
        (5, True, *far, "low"),
        (6, True, None, None, "unrated"),
    ]
