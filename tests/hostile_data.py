"""Generate a small synthetic dataset with a high rate of edge cases.

One hot key holds a third of the events, with long runs from a single team. The data also includes
deliberately inconsistent or malformed JSON, out-of-order timestamps, NaN, infinite and very large numbers,
and clubs that play in several competitions.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    AWAY,
    HOME,
    START,
    event,
    to_event_payload,
    item,
    record,
    table,
)
from touchline.sources.tables import SCHEMAS

MATCH_IDS = ["Game_3"] * 4 + [
    None,
    "Game_Unknown",
    "",
    "m",
    "M ",
    "Jogo é/%=",
    "M1",
    "M2",
]
EDGE_CASE_TEAMS = [
    None,
    item(None),
    item(""),
    {"id": "FIFATMA", "name": "Team B"},
    {"id": "X", "name": "Team A"},
]
EDGE_CASE_NAMES = [
    None,
    "",
    "Zé",
    'a "b" \\',
    "line\nbreak\x1f",
    "{not json",
    "[x]",
    "😀",
    "￮",
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.01,
    1.02,
    0.33,
    0.67,
    0.0,
    1.0,
    1.76e12,
    2e23,
    -65.2,
    5e-4,
]
MALFORMED_EVENTS = [
    None,
    "null",
    "{}",
    "",
    "42",
    "[]",
    "[{}]",
    "timed out",
    '{"index": 3, "te',
    '{"team": "Team A"}',
]
MALFORMED_DOCUMENTS = [
    "",
    "[]",
    "null",
    "{}",
    '{"data": 3}',
    '{"data": []}',
    '{"data": [{}, 7]}',
    '{"data": [{"in',
]


def write_adversarial_data(data_dir: Path, seed: int = 1, count: int = 2_400) -> str:
    rng = random.Random(seed)
    events = _random_events(rng, count)
    tables = {
        "match_events": events,
        "event_records": [
            _random_record(rng, index, row) for index, row in enumerate(events)
        ],
        "insight_records": [
            _random_insight(rng, offset, rng.choice(events)) for offset in range(150)
        ],
        "match_documents": _with_duplicates(
            rng, [_random_document(rng, index, events) for index in range(40)]
        ),
        "match_fixtures": _with_duplicates(
            rng,
            [
                _random_fixture(rng, match_id)
                for match_id in (*MATCH_IDS[5:-1], "Game_3", "unplayed")
            ],
        ),
        "consumer_commits": [_random_commit(rng, index, count) for index in range(90)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        arrow_table = table(rows, SCHEMAS[name]).drop_columns(
            ["partition_no"] if name == "insight_records" else []
        )
        (data_dir / f"{name}.parquet").mkdir()
        for index, part in enumerate(
            (arrow_table[: len(rows) // 2], arrow_table[len(rows) // 2 :])
        ):
            pq.write_table(part, data_dir / f"{name}.parquet" / f"{index}.parquet")
    return str(data_dir)


def _random_events(rng: random.Random, count: int) -> list[dict]:
    def maybe_replace(
        value: object, alternatives: list, probability: float = 0.04
    ) -> object:
        return rng.choice(alternatives) if rng.random() < probability else value

    def random_location(time: float, x: float) -> dict | None:
        fields = {"time": time, "x": x, "y": round(rng.random(), 2)}
        fields = {
            name: maybe_replace(value, EDGE_CASE_NUMBERS)
            for name, value in fields.items()
        }
        return maybe_replace({"frame": int(time)} | fields, [None], 0.02)

    def random_player() -> dict | None:
        player_id = maybe_replace(f"P{rng.randrange(12)}", [None, ""])
        return maybe_replace(
            {"id": player_id, "name": rng.choice(EDGE_CASE_NAMES)}, [None], 0.1
        )

    events, ms = [], 0.0
    while len(events) < count:
        match_id = rng.choice(MATCH_IDS)
        period = maybe_replace(rng.choice([1, 2]), [0, 3], 0.1)
        is_home_only = match_id == "Game_3" and len(events) < 0.7 * count
        team = (
            HOME
            if is_home_only
            else maybe_replace(rng.choice([HOME, AWAY]), EDGE_CASE_TEAMS, 0.2)
        )
        x = 0.9 if (team == HOME) == (period == 1) else 0.1
        interval_ms = rng.choice([0, 23, 999.999, 1_000, 2_500, 600_000])
        for index in range(rng.randrange(30)):
            ms += interval_ms
            time = len(events) * 7.25 % 6_000
            subtypes = [
                maybe_replace(item(name), [None, item(None)])
                for name in rng.sample(["GOAL", "RED", "HEAD", "goal"], 2)
            ]
            row = event(
                rng.choice(
                    ["PASS"] * 7
                    + ["CARRY", "CARRY", "SHOT", "SHOT", "CARD", "RECOVERY"]
                ),
                team,
                ms=maybe_replace(
                    ms, [ms - 5_000, ms - 60_000 - interval_ms, ms - 10**8]
                ),
                match_id=match_id,
                event_index=maybe_replace(index, [1, -4, 90, 2**31 - 1]),
                period_no=period,
                subtypes=rng.choice([None, None, [], subtypes[:1], subtypes]),
                start_loc=random_location(time, maybe_replace(x, [0.5])),
                end_loc=random_location(time + 1.5, round(rng.random(), 2)),
                from_player=random_player(),
                to_player=maybe_replace(random_player(), [item("never passes")]),
            )
            row["event_type"] = maybe_replace(
                row["event_type"], [None, item(None), item("shot")]
            )
            events += [row] * maybe_replace(1, [2, 12], 0.03)
    return [
        row | {"seq": 37 * position**2 - 5_000} for position, row in enumerate(events)
    ]


def _random_event_payload(rng: random.Random, row: dict) -> dict:
    payload = json.loads(json.dumps(to_event_payload(row)), parse_constant=str)
    if payload["subtypes"] and len(payload["subtypes"]) == 1:
        payload["subtypes"] = payload["subtypes"][0]
    overrides = [{}] * 6 + [
        {"period": str(payload["period"])},
        {"index": 1.0},
        {"review": {"subtypes": item("GOAL")}},
    ]
    return payload | rng.choice(overrides)


def _random_record(rng: random.Random, index: int, row: dict) -> dict:
    text = json.dumps(_random_event_payload(rng, row), ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.1:
        text = text.replace("GOAL", "G\\u004fAL").replace("SHOT", "\\u0053HOT")
    value = rng.choice(MALFORMED_EVENTS) if rng.random() < 0.03 else text
    return record(
        40 * (index // 3), value, row["match_id"], row["published_at"], index % 3
    )


def _random_insight(rng: random.Random, offset: int, source_event: dict) -> dict:
    payload = {
        "matchId": source_event["match_id"],
        "team": rng.choice(
            ["Team A", "Team A", "Team B", "Unknown", None, {"name": "Team A"}]
        ),
        "insight": rng.choice(["Pressão ofensiva alta", 7, True, *EDGE_CASE_NAMES]),
        "tempoRegulamentar": rng.choice(["[01:00]", "[02:00]", None]),
    }
    value = rng.choice(MALFORMED_EVENTS) if rng.random() < 0.1 else json.dumps(payload)
    return record(
        offset,
        value,
        rng.choice(MATCH_IDS),
        source_event["published_at"] - timedelta(seconds=rng.choice([0, 3, 10])),
    )


def _random_document(rng: random.Random, index: int, events: list[dict]) -> dict:
    start = rng.randrange(len(events))
    data = [
        _random_event_payload(rng, row) if rng.random() < 0.97 else None
        for row in events[start : start + 40]
    ]
    body = json.dumps(
        {"data": data[0] if rng.random() < 0.1 else data}, indent=1, ensure_ascii=False
    )
    return {
        "document_id": 11 * index - 50,
        "match_id": rng.choice(MATCH_IDS),
        "delivered_at": START + timedelta(hours=rng.randrange(4)),
        "body": (
            MALFORMED_DOCUMENTS[index] if index < len(MALFORMED_DOCUMENTS) else body
        ),
    }


def _random_fixture(rng: random.Random, match_id: str) -> dict:
    return {
        "match_id": match_id,
        "competition_id": rng.randrange(3),
        "kickoff_at": rng.choice(
            [START, START, START + timedelta(days=1), START - timedelta(days=1), None]
        ),
        "home_club_id": rng.randrange(5),
        "home_club": rng.choice(EDGE_CASE_NAMES),
        "away_club_id": rng.randrange(5),
        "away_club": rng.choice(EDGE_CASE_NAMES),
    }


def _random_commit(rng: random.Random, index: int, record_count: int) -> dict:
    return {
        "commit_id": 7 * index - 99,
        "group_id": rng.choice(["score", "score ", "é", *"abcdefgh"]),
        "topic": rng.choice(["events", "events", "insights", "Events"]),
        "partition_no": rng.choice([0, 0, 1, 2, 9]),
        "next_offset": rng.choice(
            [
                None,
                0,
                80,
                2**63 - 1,
                rng.randrange(150),
                rng.randrange(14 * record_count),
            ]
        ),
        "committed_at": START - timedelta(days=rng.randrange(30)),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 2)
