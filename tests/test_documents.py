"""Tests for match file validation, export and ingestion. The malformed files are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from tests.builders import START, frame, values
from touchline.jobs.deliveries import (
    read_current_events,
    merge_documents,
    validate_documents,
)
from touchline.operators.documents import _AMBIGUOUS_STRING_PATTERN, parse_documents
from touchline.schemas import DOCUMENTS_SCHEMA
from touchline.session import BATCH_BYTES_KEY
from touchline.sources import files
from touchline.sources.match_files import MatchFolder
from touchline.sources.topics import FileTopic
from touchline.streaming.producer import run_producer
from touchline.streaming.runner import StreamRun, await_queries

# Body -> (status, element count, null count, corrupt count, index of the first corrupt element).
VALIDATION_CASES = {
    "": ("not_json", None, None, None, None),
    '{"data": [{}': ("not_json", None, None, None, None),
    '{"data": []} and more': ("not_json", None, None, None, None),
    '{"data": []}, true': ("not_json", None, None, None, None),
    '{"data":[{"index":1}]},true] junk': ("not_json", None, None, None, None),
    '{"data": []}]}': ("not_json", None, None, None, None),
    '{"data": [tru], "data": []}': ("not_json", None, None, None, None),
    "{'data': []}": ("not_json", None, None, None, None),
    '{"meta":{"a":1,"a":2},"data":[{"index":1}]}': ("ok", 1, 0, 0, None),
    '{"data": "{}"}': ("no_data", None, None, None, None),
    '"text"': ("no_data", None, None, None, None),
    '{"data": ["null"]}': ("bad_event", 1, 0, 1, 0),
    r'{"data": [{}, "\u007b}"]}': ("bad_event", 2, 0, 1, 1),
    r'{"data": ["n\u0075ll"]}': ("bad_event", 1, 0, 1, 0),
    r'{"data": [{"team": {"name": "{\"a\": 1}"}}]}': ("ok", 1, 0, 0, None),
    "null": ("no_data", None, None, None, None),
    '[{"data": []}]': ("no_data", None, None, None, None),
    '{"data": null}': ("no_data", None, None, None, None),
    '{"data": "[]"}': ("no_data", None, None, None, None),
    '{"Data": []}': ("no_data", None, None, None, None),
    '{"data": []}': ("ok", 0, 0, 0, None),
    '{"data": {"index": 5}}': ("ok", 1, 0, 0, None),
    '{\n"data": [null, {"_": "x"}, null], "feed": 1}\n': ("ok", 3, 2, 0, None),
    '{"data": {"team": 5}}': ("bad_event", 1, 0, 1, 0),
    '{"data": [{}, "{}", null, "null", [], 1]}': ("bad_event", 6, 1, 4, 1),
}


def document(document_id, body, match_id="M", hour=0):
    return {
        "document_id": document_id,
        "match_id": match_id,
        "delivered_at": START + timedelta(hours=hour),
        "body": body,
    }


def make_document_body(*indexes):
    return json.dumps({"data": [index and {"index": index} for index in indexes]})


def test_validates_each_file_once_and_quarantines_rejected_files(spark, tmp_path):
    documents = [
        document(document_id, body) for document_id, body in enumerate(VALIDATION_CASES)
    ]
    results_df = validate_documents(
        frame(spark, documents * 2, DOCUMENTS_SCHEMA), str(tmp_path), "first"
    )
    assert [row[2:] for row in values(results_df, *results_df.columns)] == list(
        VALIDATION_CASES.values()
    )
    rejected = sorted(
        (body, status)
        for body, (status, *_) in VALIDATION_CASES.items()
        if status != "ok"
    )
    assert values(spark.read.parquet(str(tmp_path)), "body", "status") == rejected


def test_accepts_file_larger_than_variant_size_limit(spark):
    # Exceed the 128 MiB size limit of a single variant value.
    video = repeat(lit("x"), (col("id") + 2**27).cast("int"))
    body = concat(lit('{"video": "'), video, lit('", "data": [{}]}'))
    assert values(
        parse_documents(spark.range(1).select(body.alias("body"))), "status"
    ) == [("ok",)]


def test_documents_round_trip_through_export(spark, tmp_path):
    documents = [
        document(-1, "", None),
        document(2, '{"a":\r\n"é😀"}', ""),
        document(3, "x", "a/b=%" * 99, 5),
    ]
    inbox = MatchFolder.export(
        frame(spark, documents * 2, DOCUMENTS_SCHEMA), str(tmp_path)
    )
    assert (
        inbox.label(inbox.read()).orderBy("document_id").toArrow().to_pylist()
        == documents
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_export_preserves_exact_text_on_any_file_system(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    documents = [
        document(document_id, body)
        for document_id, body in enumerate(["", "\n", "{}\n", "é\r\n\n", "%s"])
    ]
    inbox = MatchFolder.export(
        frame(spark, documents * 3, DOCUMENTS_SCHEMA), f"file://{tmp_path}/week 1"
    )
    assert (
        inbox.label(inbox.read()).orderBy("document_id").toArrow().to_pylist()
        == documents
    )


def test_small_files_share_directories_and_read_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.minPartitionNum": 2})
    inbox = MatchFolder.export(
        frame(
            spark,
            [document(n, make_document_body(1)) for n in range(400)],
            DOCUMENTS_SCHEMA,
        ),
        str(tmp_path),
    )
    batch_stats = []

    def record_batch_stats(batch_df, batch_id):
        batch_stats.append((batch_df.count(), batch_df.rdd.getNumPartitions()))

    await_queries(
        [
            StreamRun.under(str(tmp_path)).start(
                "reader", inbox.stream(), record_batch_stats
            )
        ]
    )
    assert batch_stats == [(400, 2)]
    assert len(files.list_folder(spark, inbox.folder)) <= 64


def test_unicode_escape_in_name_does_not_trigger_reparse(spark):
    bodies = [
        json.dumps({"data": [{"from": {"name": "Łukasz"}}]}),
        json.dumps({"data": [{}, "{}"]}, indent=2),
    ]
    documents = frame(
        spark,
        [document(document_id, body) for document_id, body in enumerate(bodies)],
        DOCUMENTS_SCHEMA,
    )
    assert values(
        documents.filter(col("body").rlike(_AMBIGUOUS_STRING_PATTERN)), "document_id"
    ) == [(1,)]
    assert values(parse_documents(documents), "document_id", "status") == [
        (0, "ok"),
        (1, "bad_event"),
    ]


def test_publishes_files_once_in_delivery_order_with_small_batches_and_duplicate_manifest_rows(
    spark, configure, tmp_path
):
    configure({BATCH_BYTES_KEY: 1})
    deliveries = [
        document(1, make_document_body(3, 4), hour=2),
        document(2, make_document_body(1)),
        document(3, make_document_body(2)),
    ]
    documents = frame(spark, deliveries, DOCUMENTS_SCHEMA)
    inbox = MatchFolder.export(documents, f"{tmp_path}/inbox")
    topic = FileTopic(spark, f"{tmp_path}/topic")
    documents.drop("body").write.mode("append").parquet(inbox.manifest)
    run_producer(inbox, topic, StreamRun.under(str(tmp_path)))
    published = values(topic.read(), "log_offset", "record_value")
    assert [(offset, json.loads(value)["index"]) for offset, value in published] == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
    ]
    assert len(list(tmp_path.glob("output/producer/parsed/batch=*"))) == 3


def test_folder_without_manifest_can_derive_match_ids_from_file_names(spark, tmp_path):
    (tmp_path / "week 1").mkdir()
    (tmp_path / "week 1" / "São Paulo+1 v.2.json").write_text(make_document_body(1))
    (tmp_path / "empty").touch()
    (tmp_path / "_SUCCESS").touch()
    plain_inbox, named_inbox = (
        MatchFolder(spark, str(tmp_path), match_from_name=enabled)
        for enabled in (False, True)
    )
    assert values(plain_inbox.read().union(plain_inbox.empty_files()), "match_id") == [
        (None,),
        (None,),
    ]
    assert values(named_inbox.read(), "match_id", "body") == [
        ("São Paulo+1 v.2", make_document_body(1))
    ]
    assert values(named_inbox.empty_files(), "match_id", "body") == [("empty", "")]


LOADS = {
    "a": [
        document(1, make_document_body(1, 2, 3)),
        document(2, make_document_body(), "emptied", 1),
        document(3, make_document_body(7), None),
    ],
    "b": [
        document(4, make_document_body(None, 9)),
        document(5, make_document_body(1), "emptied"),
        document(6, "{", hour=9),
    ],
}


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_merge_is_idempotent_and_keeps_latest_delivery_in_any_load_order(
    spark, tmp_path, order
):
    table_path = f"{tmp_path}/events"
    quarantine_path = f"{tmp_path}/quarantine"
    for load_id in (*order, order[0]):
        merge_documents(
            frame(spark, LOADS[load_id], DOCUMENTS_SCHEMA),
            table_path,
            quarantine_path,
            load_id,
        )
    assert values(
        read_current_events(spark, table_path),
        "match_id",
        "seq",
        "document_id",
        "event_index",
    ) == [("M", 1, 4, 9)]
    assert values(spark.read.parquet(quarantine_path), "document_id", "status") == [
        (3, "unnamed"),
        (6, "not_json"),
    ]
