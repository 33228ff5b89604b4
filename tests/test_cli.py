"""End-to-end CLI tests, from match files to feeds and tables."""

import json
import os

import pytest

from tests.builders import (
    event,
    to_event_payload,
    create_events_df,
    goal,
    numbered,
    values,
)
from tests.pressure_model import attack
from touchline.cli import main
from touchline.session import BATCH_BYTES_KEY
from touchline.streaming import sinks, topology
from touchline.streaming.sinks import read_lines


@pytest.fixture
def touchline(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def inbox(tmp_path):
    """Create an input directory with one valid, one truncated and one empty match file."""
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "first.json").write_text(
        json.dumps({"data": [to_event_payload(row) for row in [*attack(2), goal()]]})
    )
    (folder / "broken.json").write_text('{"data": [')
    (folder / "nothing é 100%.json").touch()
    return folder


def test_system_processes_each_file_once_and_keeps_match_state_across_runs(
    spark, touchline, inbox, tmp_path
):
    command = """system --input @inbox --topic @events --insight-topic @insights --default-match Final
        --min-actions 5 --output @out --checkpoint @state"""
    touchline(command)
    (inbox / "second.json").write_text((inbox / "first.json").read_text())
    os.utime(inbox / "second.json", (10**9, 10**9))
    touchline(command)
    scores = values(read_lines(spark, f"{tmp_path}/out/score"), "message")
    assert [line.split("PLACAR: ")[1] for (line,) in scores] == [
        "Team A 1 x 0 Team B",
        "Team A 2 x 0 Team B",
    ]
    assert values(read_lines(spark, f"{tmp_path}/out/insights"), "message") == [
        (
            "[INSIGHT | Final | Tempo: [00:00]] Pressão ofensiva alta detectada da equipe: Team A!",
        )
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/out/producer/quarantine"), "body"
    ) == [('{"data": [',)]
    touchline(
        "empty-files --input @inbox --match-from-name --quarantine @empty --load first"
    )
    assert values(spark.read.parquet(f"{tmp_path}/empty"), "match_id", "body") == [
        ("nothing é 100%", "")
    ]


def test_consume_runs_selected_consumers_with_options(
    spark, touchline, inbox, tmp_path
):
    path_args = "--topic @events --output @out --checkpoint @state"
    touchline(f"publish --input @inbox --match-from-name {path_args}")
    touchline(f"consume --only score --home-team-id OTHER --no-quarantine {path_args}")
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "producer",
        "score",
    ]
    assert values(read_lines(spark, f"{tmp_path}/out/score"), "message") == [
        ("GOOOOOOOOOOOOOOOOL! [first | Tempo: [00:00]] -- PLACAR: Team A 0 x 1 Team B",)
    ]


def test_query_writes_result_to_table(spark, touchline, data_root, tmp_path):
    touchline(f"query action_heatmap --data {data_root}/sf0.001 --table @heatmap")
    assert spark.read.parquet(f"{tmp_path}/heatmap").count() == 96


def test_watch_prints_every_line_in_order(
    spark, touchline, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(sinks, "_LINES_PER_FETCH", 700)
    for batch_id, offsets in enumerate((spark.range(1_500), spark.range(1_500, 2_500))):
        batch_df = offsets.selectExpr(
            "id AS log_offset", "0 AS partition_no", "'line ' || id AS message"
        ).repartition(3)
        sinks.append_feed(batch_df, f"{tmp_path}/feed", batch_id)
    touchline("watch @feed")
    assert capsys.readouterr().out.splitlines() == [
        f"line {offset}" for offset in range(2_500)
    ]


def test_order_dependent_jobs_handle_unordered_files_at_any_batch_size(
    spark, touchline, configure, tmp_path
):
    configure({BATCH_BYTES_KEY: 1})
    events = numbered([*attack(10), event(x=0.5, ms=10**6)])
    for chunk in (events[8:], events[4:8], events[:4]):
        create_events_df(spark, chunk).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/events"
        )
    touchline("event-time --events @events --flush --output @out --checkpoint @state")
    touchline("dedupe --events @events --output @out --checkpoint @state")
    assert values(
        spark.read.parquet(f"{tmp_path}/out/event_time_pressure/alerts"), "seq"
    ) == [(10,)]
    assert values(spark.read.parquet(f"{tmp_path}/out/clean_log"), "seq") == [
        (1,),
        (11,),
    ]


@pytest.mark.parametrize(
    ("topic", "clock"),
    [("@events", "replay"), ("kafka://nowhere:1/events", "published")],
)
def test_windows_use_record_timestamp_for_kafka_topics(
    touchline, monkeypatch, topic, clock
):
    rules = []
    monkeypatch.setattr(topology, "run_system", lambda *args: rules.append(args[-1]))
    touchline(
        f"system --input @inbox --topic {topic} --insight-topic @insights --output @out --checkpoint @state"
    )
    assert [rule.clock for rule in rules] == [clock]
