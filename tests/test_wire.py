"""Tests for JSON decoding and encoding. All malformed payloads are synthetic."""

import json
import math
import random
import re
import struct
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tests.builders import (
    event,
    create_events_df,
    goal,
    item,
    make_location,
    record,
    create_records_df,
    values,
)
from touchline.functions.wire import is_plain_event
from touchline.operators import codec
from touchline.schemas import EVENT_JSON_KEYS

NULL_TEXTS = [None, "null", " null\n"]
NON_OBJECT_TEXTS = [
    "",
    "  ",
    "42",
    '"text"',
    "true",
    "[]",
    "[{}]",
    '{"team": {"id"',
    "timed out",
    "nullable",
]
TYPE_MISMATCH_EVENTS = [
    {"team": "Team A"},
    {"team": ""},
    {"team": [item("A")]},
    {"type": 3},
    {"from": {"name": {"first": "A"}}},
    {"to": {"id": []}},
    {"start": "left"},
    {"start": {"x": "left"}},
    {"start": {"x": "inf"}},
    {"start": {"x": "1d"}},
    {"start": {"x": "0x1p-1"}},
    {"start": {"x": True}},
    {"end": {"time": [1]}},
    {"end": {"frame": 2**31}},
    {"index": "NaN"},
    {"period": "second"},
    {"period": "1", "team": 7},
    {"subtypes": "GOAL"},
    {"subtypes": "[]"},
    {"subtypes": 1},
    {"subtypes": ["GOAL"]},
    {"subtypes": [[item("GOAL")]]},
    {"subtypes": {"name": ["GOAL"]}},
]
LENIENT_PARSING_CASES = [
    ({}, {"event_index": 0, "period_no": 0, "team_id": None, "subtype_names": None}),
    ({"index": None, "period": "2"}, {"event_index": 0, "period_no": 2}),
    ({"index": -1.9, "period": 1.0}, {"event_index": -1, "period_no": 1}),
    (
        {"start": {"frame": "7.5", "x": "0.7", "y": 1}},
        {"start_frame": 7, "start_x": 0.7, "start_y": 1.0},
    ),
    (
        {"end": {"time": "-Infinity", "x": "1e-2"}},
        {"end_time": -math.inf, "end_x": 0.01},
    ),
    ({"start": {"x": "+INF"}}, {"start_x": math.inf}),
    ({"start": {"x": "+INF"}, "index": "1"}, {"start_x": math.inf}),
    (
        {"team": {"id": 30.0}, "subtypes": {"name": 30.0}},
        {"team_id": "30.0", "subtype_names": "30.0"},
    ),
    (
        {"subtypes": [item("A"), None, item(2.0), item(3)]},
        {"subtype_names": "A||2.0|3"},
    ),
    (
        {"team": {"id": 12, "name": "[A] {1}", "kit": {}}},
        {"team_id": "12", "team_name": "[A] {1}"},
    ),
    (
        {"subtypes": {"id": 30, "name": "GOAL"}, "index": "4"},
        {"subtype_names": "GOAL", "event_index": 4},
    ),
    ({"subtypes": [None, {}, item("GOAL")]}, {"subtype_names": "||GOAL"}),
    ({"subtypes": []}, {"subtype_names": ""}),
    (
        {"review": {"subtypes": item("GOAL")}, "TEAM": 1},
        {"subtype_names": None, "team_id": None},
    ),
]


def topic(spark, payloads):
    return create_records_df(
        spark, [record(offset, payload) for offset, payload in enumerate(payloads)]
    )


def test_decode_events_coerces_types_and_fills_defaults(spark):
    decoded_df = codec.decode_events(
        topic(spark, [json.dumps(payload) for payload, _ in LENIENT_PARSING_CASES])
    )
    rows = (
        decoded_df.orderBy("log_offset")
        .select("status", *codec.flat_event_columns())
        .collect()
    )
    for row, (payload, expected) in zip(rows, LENIENT_PARSING_CASES, strict=True):
        assert {name: row[name] for name in ("status", *expected)} == {
            "status": "ok"
        } | expected, payload


@pytest.mark.parametrize(
    ("decode", "misfits"),
    [
        (codec.decode_events, TYPE_MISMATCH_EVENTS),
        (codec.decode_insights, [{"team": {}}, {"insight": ["a"]}]),
    ],
)
def test_distinguishes_null_records_from_corrupt_records(spark, decode, misfits):
    corrupt_payloads = NON_OBJECT_TEXTS + [json.dumps(payload) for payload in misfits]
    rows = (
        decode(topic(spark, NULL_TEXTS + corrupt_payloads))
        .orderBy("log_offset")
        .collect()
    )
    expected = [("null", None)] * len(NULL_TEXTS) + [
        ("corrupt", payload) for payload in corrupt_payloads
    ]
    assert [(row.status, row.corrupt_record) for row in rows] == expected
    assert all(row.team is None for row in rows)


def test_fast_path_finds_same_corrupt_records_as_full_decoding(spark):
    rng = random.Random(0)
    valid_json = (
        codec.encode_events(create_events_df(spark, [goal(from_player=item("Zé"))]))
        .first()
        .record_value
    )
    tokens = ["", '"', "\\", "\n", "0", "9" * 10, "-", ".", ",", "{", "}", "[", "null"]
    mutations = [
        valid_json[:i] + rng.choice(tokens) + valid_json[i + skip :]
        for i in range(len(valid_json))
        for skip in (0, 1, 1, 3)
    ]
    records_df = topic(spark, [valid_json, *mutations])
    assert (
        records_df.filter(is_plain_event(col("record_value")))
        .orderBy("log_offset")
        .first()
        .log_offset
        == 0
    )
    expected_df = codec.corrupt(codec.decode_events(records_df))
    assert values(codec.find_corrupt_events(records_df), "log_offset") == values(
        expected_df, "log_offset"
    )


@pytest.mark.parametrize("decode", [codec.decode_events, codec.decode_insights])
def test_strict_decoding_raises_on_corrupt_record_despite_downstream_filter(
    spark, decode
):
    assert decode(topic(spark, ["{}", None]), strict=True).count() == 2
    with pytest.raises(SparkRuntimeException, match="corrupt record at offset 1"):
        codec.filter_readable(decode(topic(spark, ["{}", "{"]), strict=True)).count()


def test_decode_insights_casts_fields_to_string_and_ignores_record_key(spark):
    payload = json.dumps(
        {
            "matchId": 4077,
            "team": True,
            "Insight": "other case",
            "tempoRegulamentar": "[01:02]",
        }
    )
    decoded_df = codec.decode_insights(topic(spark, [payload, "{}"]))
    assert values(
        decoded_df, "log_offset", "status", "match_id", "team", "insight", "match_clock"
    ) == [
        (0, "ok", "4077", "true", None, "[01:02]"),
        (1, "ok", None, None, None, None),
    ]


def test_encode_events_produces_expected_json(spark):
    edge_case_event = event(
        team=item('é "\\\n\x1f😀'),
        subtypes=[None, item(None)],
        start_loc=make_location(1.76e12, 2.0, 0.0005),
        end_loc=make_location(math.nan, -math.inf, None),
    )
    name = r'"é \"\\\n\u001F😀"'
    assert codec.encode_events(
        create_events_df(spark, [edge_case_event])
    ).first().record_value == (
        f'{{"index":1,"team":{{"id":{name},"name":{name}}},"type":{{"id":"PASS","name":"PASS"}},'
        '"subtypes":[null,{"id":null,"name":null}],"start":{"frame":1,"time":1.76E12,"x":2.0,"y":5.0E-4},'
        '"end":{"frame":1,"time":"NaN","x":"-Infinity","y":null},"period":1,"from":null,"to":null}'
    )


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(300)]
    rounded_doubles = [
        round(rng.uniform(-1, 1), rng.randrange(17)) * 10 ** rng.randrange(-6, 25)
        for _ in range(700)
    ]
    numbers = [
        2e23,
        1e23,
        2.82879384806159e17,
        *filter(math.isfinite, random_doubles),
        *rounded_doubles,
    ]
    encoded_df = codec.encode_events(
        create_events_df(
            spark, [event(start_loc=make_location(number)) for number in numbers]
        )
    )
    for number, (_, payload) in zip(
        numbers, values(encoded_df, "log_offset", "record_value"), strict=True
    ):
        serialized = re.search(r'"time":([^,]+)', payload)[1]
        digit_counts = [
            len(Decimal(text).normalize().as_tuple().digits)
            for text in (serialized, repr(number))
        ]
        assert (
            float(serialized) == number and digit_counts[0] == digit_counts[1]
        ), serialized


def test_encode_decode_round_trip_preserves_stored_events(spark, hostile_dir):
    events_df = spark.read.parquet(f"{hostile_dir}/match_events.parquet")
    round_trip_df = codec.decode_topic_events(
        codec.encode_events(events_df).withColumn("partition_no", lit(0))
    )
    columns = ["seq", "match_id", "published_at", *EVENT_JSON_KEYS]
    assert events_df.select(columns).exceptAll(round_trip_df.select(columns)).isEmpty()


def test_substring_prefilter_keeps_unicode_escaped_goals(spark):
    goal_json = (
        codec.encode_events(create_events_df(spark, [goal()])).first().record_value
    )
    payloads = [
        goal_json,
        goal_json.replace("GOAL", "GO\\u0041L"),
        goal_json.replace("GOAL", "SAVED"),
    ]
    assert values(
        codec.decode_topic_events(topic(spark, payloads), mentioning="GOAL"), "seq"
    ) == [(0,), (1,)]
