"""Explicit schemas as DDL strings. The library never infers a schema from JSON."""

ITEM_TYPE = "struct<id: string, name: string>"
LOCATION_TYPE = "struct<frame: int, time: double, x: double, y: double>"

EVENT_FIELDS = f"""
    event_index int, period_no int, team {ITEM_TYPE}, event_type {ITEM_TYPE}, subtypes array<{ITEM_TYPE}>,
    start_loc {LOCATION_TYPE}, end_loc {LOCATION_TYPE}, from_player {ITEM_TYPE}, to_player {ITEM_TYPE}
"""

# Typed event log. ``seq`` orders events within a match; decoded topics add ``partition_no`` to break ties.
EVENTS_SCHEMA = f"seq bigint, match_id string, published_at timestamp, {EVENT_FIELDS}"

# Maps event columns to JSON keys, in serialization order.
EVENT_JSON_KEYS = {
    "event_index": "index",
    "team": "team",
    "event_type": "type",
    "subtypes": "subtypes",
    "start_loc": "start",
    "end_loc": "end",
    "period_no": "period",
    "from_player": "from",
    "to_player": "to",
}

# Maps insight columns to JSON keys, in serialization order. All four fields are strings.
INSIGHT_JSON_KEYS = {
    "match_id": "matchId",
    "team": "team",
    "insight": "insight",
    "match_clock": "tempoRegulamentar",
}

RECORDS_SCHEMA = "log_offset bigint, partition_no int, record_key string, record_value string, record_ts timestamp"

DOCUMENTS_SCHEMA = (
    "document_id bigint, match_id string, delivered_at timestamp, body string"
)

FIXTURES_SCHEMA = """
    match_id string, competition_id bigint, kickoff_at timestamp,
    home_club_id bigint, home_club string, away_club_id bigint, away_club string
"""

# Offsets committed by consumer groups, ordered by ``commit_id``.
COMMITS_SCHEMA = """
    commit_id bigint, group_id string, topic string, partition_no int, next_offset bigint, committed_at timestamp
"""
