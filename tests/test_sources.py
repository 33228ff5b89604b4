"""Tests for filesystem helpers, topics and keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import current_timestamp, lit

from tests.builders import (
    START,
    create_events_df,
    goal,
    record,
    create_records_df,
    values,
)
from touchline.jobs.backfill import read_feed_table, rebuild_feeds
from touchline.session import BATCH_BYTES_KEY, SLICE_ROWS_KEY
from touchline.sources import files
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.tables import LOG_ORDER
from touchline.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    place_in_write,
    to_kafka,
)
from touchline.streaming.runner import StreamRun, await_queries


def mock_session(spark, master, checkpoint_dir):
    """Mock a session with the given settings, which Spark does not allow changing at runtime."""
    return SimpleNamespace(
        conf=SimpleNamespace(get=lambda name, default: checkpoint_dir),
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )


def test_scratch_folder_uses_checkpoint_dir_on_cluster(spark, tmp_path):
    assert (
        Path(
            files.create_scratch_folder(mock_session(spark, "yarn", str(tmp_path)), "x")
        ).parent
        == tmp_path
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.create_scratch_folder(mock_session(spark, "yarn", None), "x")


def test_scratch_scope_removes_only_its_own_folders(spark):
    outside = files.create_scratch_folder(spark, "outside")
    with files.scratch_scope(spark):
        inside = files.create_scratch_folder(spark, "inside")
    assert files.exists(spark, outside) and not files.exists(spark, inside)


def test_write_once_is_atomic_and_idempotent(spark, tmp_path):
    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        files.write_once(spark, f"{tmp_path}/part", write_then_fail)
    assert files.list_folder(spark, str(tmp_path)) == []
    for count in (1, 2):
        files.write_once(spark, f"{tmp_path}/part", spark.range(count).write.parquet)
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 1


def test_list_folder_preserves_special_characters(spark, tmp_path):
    names = ["a,b", "{c}", "d é=%20,"]
    for name in (*names, "_hidden", ".hidden"):
        (tmp_path / "x, y" / name).mkdir(parents=True)
    assert files.list_folder(spark, f"{tmp_path}/x, y/") == sorted(names)


def test_keyed_table_reads_correct_snapshot_for_each_version(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), ("key",), schema)
    state = {}
    snapshots = {}
    for step in range(7):
        version, key = 3 * step, [None, "a", "b"][step % 3]
        state[key] = [(key, step + i) for i in range(2 - step % 2)]
        snapshots[version] = {row for rows in state.values() for row in rows}
        table.replace(spark.createDataFrame(state[key], schema), version)
    table.replace(spark.createDataFrame([("repeat", 0)], schema), 18)
    assert set(table.read().collect()) == snapshots[18]
    for version in (3, 9, 15):
        assert set(table.read(before=version + 1).collect()) == snapshots[version]
    keys_df = spark.createDataFrame([(None,), ("b",)], "key string")
    assert values(table.read(keys_of=keys_df), "value") == [(5,), (6,), (7,)]
    assert table.read(keys_of=keys_df.limit(0)).isEmpty()
    assert table.superseded() == [
        f"{tmp_path}/batch={version}" for version in (0, 3, 6)
    ]


def test_keyed_table_writes_incremental_batches_as_plain_parquet(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("id",), "id bigint")
    assert table.superseded() == []
    for key in range(11):
        table.replace(spark.range(key, key + 1))
    assert values(spark.read.parquet(str(tmp_path)), "batch", "id") == [
        (key, key) for key in range(11)
    ]
    assert table.version() == 10 and table.superseded() == []


def test_large_key_filter_is_applied_before_version_resolution(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("id",), "id bigint, value int")
    for version, step in enumerate((1, 2)):
        table.replace(spark.range(0, 20_000, step).withColumn("value", lit(version)))
    result = table.read(keys_of=spark.range(5_000))
    assert values(result, "id", "value") == [(key, 1 - key % 2) for key in range(5_000)]
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.index("Join LeftOuter") < plan.index("Join LeftSemi") < plan.index("INSET")
    )
    assert plan.count("INSET") == plan.count("Relation")


def test_publish_reads_only_latest_key_position_snapshot(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path))
    for i in range(47):
        (tmp_path / f"addition-{i}").mkdir()
        positions = pa.table({"record_key": ["M", f"key {i}"], "key_position": [i, 0]})
        pq.write_table(positions, tmp_path / f"addition-{i}" / "records.parquet")
    for i in (47, 48):
        topic.publish(
            create_records_df(spark, [record(0, "old")]), LOG_ORDER, f"addition-{i}"
        )
    latest_snapshot = max((tmp_path / "_key_ends").iterdir())
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("*.parquet")
        if path.parent != latest_snapshot
    }
    for path in other_files:
        # Corrupt all other files so that reading any of them fails the test.
        path.write_bytes(b"unreadable")
    topic.publish(
        create_records_df(spark, [record(1, "new"), record(2, "new", "key 0")]),
        LOG_ORDER,
        "fiftieth",
    )
    for path, content in other_files.items():
        path.write_bytes(content)
    assert values(
        topic.read().filter("record_value = 'new'"), "log_offset", "key_position"
    ) == [(1, 49), (2, 1)]
    assert [path.name for path in tmp_path.glob("_*")] == ["_key_ends"]


def test_key_positions_from_uncommitted_publish_are_ignored(
    spark, tmp_path, monkeypatch
):
    topic = FileTopic(spark, str(tmp_path))
    original_rename = files.rename

    def fail_before_commit(session, source, target):
        if target == f"{tmp_path}/retried":
            raise RuntimeError("power cut")
        original_rename(session, source, target)

    topic.publish(create_records_df(spark, [record(1, "a")]), LOG_ORDER, "first")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(files, "rename", fail_before_commit)
        topic.publish(create_records_df(spark, [record(3, "c")]), LOG_ORDER, "retried")
    for name, offsets in (
        ("other", [2]),
        ("retried", [3]),
        ("empty", []),
        ("last", [4]),
    ):
        topic.publish(
            create_records_df(spark, [record(offset, "c") for offset in offsets]),
            LOG_ORDER,
            name,
        )
    assert values(topic.read(), "log_offset", "key_position") == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
    ]


def test_publish_continues_key_positions_without_rewriting_files(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path))
    topic.publish(
        create_records_df(
            spark, [record(5, "b"), record(2, "a"), record(3, None, None)]
        ),
        LOG_ORDER,
        "first",
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    next_batch = create_records_df(
        spark, [record(7, "c"), record(8, "", None), record(9, "d", "")]
    )
    for _ in range(2):
        topic.publish(next_batch, LOG_ORDER, "next")
    assert values(topic.read(), "log_offset", "key_position") == [
        (2, 0),
        (3, 0),
        (5, 1),
        (7, 2),
        (8, 1),
        (9, 0),
    ]
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


@pytest.mark.parametrize("keeps_times", [True, False])
def test_key_spanning_many_files_is_streamed_in_order(
    spark, configure, tmp_path, monkeypatch, keeps_times
):
    if not keeps_times:
        monkeypatch.setattr(files, "keeps_modified_times", lambda *_: False)
        monkeypatch.setattr(files, "touch_in_order", lambda *_: None)
    configure(
        {
            SLICE_ROWS_KEY: 50,
            BATCH_BYTES_KEY: 1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    topic = FileTopic(spark, f"{tmp_path}/topic")
    batches = []
    for start in (0, 300):
        topic.publish(
            create_records_df(spark, [record(start + n, "v") for n in range(300)]),
            LOG_ORDER,
            f"from-{-start}",
        )

    def collect_positions(batch, batch_id):
        batches.append([position for (position,) in values(batch, "key_position")])

    await_queries(
        [
            StreamRun.under(str(tmp_path)).start(
                "reader", topic.stream(), collect_positions
            )
        ]
    )
    assert sum(batches, []) == list(range(600))
    assert len(batches) > 4 if keeps_times else len(batches) == 1


def test_part_file_order_is_preserved_in_large_writes():
    positions = [(0, 999), (0, 1_000), (99_999, 0), (100_000, 0)]
    assert [
        place_in_write(f"part-{task:05d}-5e-c123-9f-c{n:03d}.snappy.parquet")
        for task, n in positions
    ] == positions


def test_records_convert_to_and_from_kafka_rows(spark):
    topic = open_topic(spark, "kafka://a:1,b:2/events")
    assert topic == KafkaTopic(spark, "a:1,b:2", "events")
    assert topic.read_options()["startingOffsets"] == "earliest"
    outgoing = to_kafka(
        create_records_df(spark, [record(-n, str(n)) for n in range(50)]), LOG_ORDER
    )
    assert [(row.key, row.value) for row in outgoing.collect()] == [
        ("M", str(n)) for n in reversed(range(50))
    ]
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    incoming = spark.createDataFrame([(None, "é".encode(), 2, 7, START)], schema)
    without_header = incoming.withColumn(
        "headers", lit(None).cast(outgoing.schema["headers"].dataType)
    )
    assert from_kafka(without_header).toArrow().to_pylist() == [
        record(7, "é", None, partition=2)
    ]


def test_kafka_round_trip_preserves_record_timestamp(spark):
    sent = record(7, "é", sent=START.replace(microsecond=123_456), partition=2)
    broker_metadata = {
        "offset": lit(7),
        "partition": lit(2),
        "timestamp": current_timestamp(),
    }
    stored = to_kafka(create_records_df(spark, [sent]), LOG_ORDER).withColumns(
        broker_metadata
    )
    assert from_kafka(stored).toArrow().to_pylist() == [sent]


def test_rebuild_overwrites_feed_table(spark, tmp_path):
    rebuild_feeds(create_events_df(spark, [goal(ms=-(10**9))] * 3), str(tmp_path))
    rebuild_feeds(create_events_df(spark, [goal(), goal(ms=60_000)]), str(tmp_path))
    entries = read_feed_table(spark, str(tmp_path))
    assert values(entries, "feed", "seq") == [
        ("score", 1),
        ("score", 2),
        ("shots", 1),
        ("shots", 2),
    ]
    assert (
        sum("/feed=score/feed_day=2025-09-02/" in path for path in entries.inputFiles())
        == 1
    )
