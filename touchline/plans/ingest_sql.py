"""DuckDB SQL reference queries for :mod:`touchline.plans.ingest`."""

from touchline.plans.shared_sql import (
    DOCUMENTS,
    FIXTURES,
    FLAT_EVENT,
    INSIGHT_JSON,
    INSIGHTS,
    RECORDS,
    labelled,
    build_query,
)
from touchline.schemas import EVENT_JSON_KEYS


def _double_json(value: str) -> str:
    """Build SQL for a double's shortest round-trip JSON form, in scientific notation outside 0.001 to 10,000,000."""
    digits = f"trim(replace(split_part(abs({value})::VARCHAR, 'e', 1), '.', ''), '0')"
    exponent = (
        f"split_part(printf('%.' || (len({digits}) - 1) || 'e', {value}), 'e', 2)::INT"
    )
    return f"""CASE
        WHEN isnan({value}) THEN '"NaN"'
        WHEN isinf({value}) THEN if({value} > 0, '"Infinity"', '"-Infinity"')
        WHEN {value} = 0 OR (abs({value}) >= 0.001 AND abs({value}) < 1e7) THEN {value}::VARCHAR
        ELSE if({value} < 0, '-', '') || {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0')
            || 'E' || {exponent} END"""


def _location_json(column: str) -> str:
    doubles = ", ".join(
        f"coalesce({_double_json(f'{column}.{field}')}, 'null')"
        for field in ("time", "x", "y")
    )
    frame = f"coalesce({column}.frame::VARCHAR, 'null')"
    return f"""if({column} IS NULL, 'null', printf('{{"frame":%s,"time":%s,"x":%s,"y":%s}}', {frame}, {doubles}))"""


def _column_json(column: str) -> str:
    return f"coalesce(to_json({column})::VARCHAR, 'null')"


_EVENT_JSON = f"""printf(
    '{{"index":%d,"team":%s,"type":%s,"subtypes":%s,"start":%s,"end":%s,"period":%d,"from":%s,"to":%s}}',
    event_index, {_column_json("team")}, {_column_json("event_type")}, {_column_json("subtypes")}, {_location_json("start_loc")},
    {_location_json("end_loc")}, period_no, {_column_json("from_player")}, {_column_json("to_player")})"""

SCAN_EVENT_DOCUMENTS = build_query(
    DOCUMENTS,
    f"SELECT document_id, seq, record_key AS match_id, status = 'null' AS is_null, {FLAT_EVENT} FROM published",
)

VALIDATE_MATCH_DOCUMENTS = build_query(
    DOCUMENTS, "SELECT * EXCLUDE (delivered_at) FROM verdicts"
)

PUBLISH_MATCH_DOCUMENTS = build_query(
    DOCUMENTS,
    f"SELECT record_key, log_offset, {_EVENT_JSON} AS record_value FROM published",
)

_LATEST_DOCUMENTS = """winners AS (
    SELECT match_id, document_id FROM verdicts WHERE status = 'ok' AND match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY delivered_at DESC, document_id DESC) = 1
)"""

MERGE_REDELIVERED_DOCUMENTS = build_query(
    DOCUMENTS,
    _LATEST_DOCUMENTS,
    f"""SELECT match_id, seq, document_id, event_index, team_name, type_name, subtype_names, end_time
    FROM (SELECT document_id, seq, {FLAT_EVENT} FROM decoded WHERE status = 'ok') JOIN winners USING (document_id)""",
)

REDELIVERY_CORRECTIONS = build_query(
    DOCUMENTS,
    """pairs AS (
        SELECT document_id, match_id,
            lag(document_id) OVER (PARTITION BY match_id ORDER BY delivered_at, document_id) AS previous_id
        FROM verdicts WHERE status = 'ok' AND match_id IS NOT NULL QUALIFY previous_id IS NOT NULL
    )""",
    labelled(
        f"(SELECT *, record_key AS match_id, {_EVENT_JSON} AS value FROM published WHERE status = 'ok')"
    ),
    """versions AS (
        SELECT document_id AS holder, event_index, value,
            row_number() OVER (PARTITION BY document_id, event_index ORDER BY seq) AS occurrence_no,
            (is_goal AND side = 'home')::INT AS home, (is_goal AND side = 'away')::INT AS away
        FROM ev
    )""",
    """SELECT document_id, event_index, occurrence_no, match_id, previous_id,
        CASE WHEN was.value IS NULL THEN 'added' WHEN now.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
        was.value AS old_value, now.value AS new_value,
        coalesce(now.home, 0) - coalesce(was.home, 0) AS home_change,
        coalesce(now.away, 0) - coalesce(was.away, 0) AS away_change
    FROM (SELECT * FROM pairs JOIN versions ON holder = previous_id) was
    FULL JOIN (SELECT * FROM pairs JOIN versions ON holder = document_id) now
        USING (document_id, event_index, occurrence_no, match_id, previous_id)
    WHERE was.value IS DISTINCT FROM now.value""",
)

_EVENT_COLUMNS = ", ".join(EVENT_JSON_KEYS)
_FROM_TOPIC = build_query(RECORDS, f"SELECT record_key, {_EVENT_COLUMNS} FROM decoded")
_FROM_FILES = build_query(
    DOCUMENTS,
    _LATEST_DOCUMENTS,
    f"SELECT match_id, {_EVENT_COLUMNS} FROM decoded JOIN winners USING (document_id)",
)

BUILD_SEASON_ARCHIVE = build_query(
    FIXTURES,
    f"sent AS (SELECT match_id, {_EVENT_COLUMNS} FROM match_events UNION ALL ({_FROM_TOPIC}) UNION ALL ({_FROM_FILES}))",
    labelled(
        "(SELECT *, count(*) AS copies FROM sent WHERE event_type NOTNULL AND match_id NOTNULL GROUP BY ALL)"
    ),
    """sides AS (
        SELECT match_id, 'home' AS side, competition_id, home_club_id AS club_id FROM fixtures
        UNION ALL SELECT match_id, 'away', competition_id, away_club_id FROM fixtures
    )""",
    """SELECT sides.*, count(copies) AS events, coalesce(sum(copies - 1), 0)::BIGINT AS repeats,
        count(*) FILTER (type_name = 'SHOT') AS shots, count(*) FILTER (is_goal) AS goals,
        count(DISTINCT from_player.id) AS players
    FROM sides LEFT JOIN ev USING (match_id, side) GROUP BY ALL""",
)

DECODE_EVENT_RECORDS = build_query(
    RECORDS,
    f"""SELECT partition_no, log_offset, record_key, status, {FLAT_EVENT},
        if(status = 'corrupt', record_value, NULL) AS corrupt_record
    FROM decoded""",
)

NORMALIZE_SUBTYPES = build_query(
    RECORDS,
    """numbered AS (
        SELECT *, unnest(if(len(subtypes) > 0, range(1, len(subtypes) + 1), [0])) AS n
        FROM decoded WHERE status = 'ok'
    )""",
    """SELECT partition_no, log_offset, n::INT AS subtype_no, shape, len(subtypes)::INT AS subtype_count,
        subtypes[n].id AS subtype_id, subtypes[n].name AS subtype_name
    FROM numbered""",
)

ENCODE_EVENT_RECORDS = f"""
    SELECT seq AS log_offset, match_id AS record_key, {_EVENT_JSON} AS record_value FROM match_events
"""

DECODE_INSIGHT_RECORDS = build_query(
    INSIGHTS,
    """SELECT log_offset, record_key, status, match_id, team, insight, match_clock,
        if(status = 'corrupt', record_value, NULL) AS corrupt_record
    FROM insights""",
)

ENCODE_INSIGHT_RECORDS = build_query(
    INSIGHTS,
    f"""SELECT log_offset, match_id AS record_key, if(status = 'ok', {INSIGHT_JSON}, NULL) AS record_value
    FROM insights WHERE status <> 'corrupt'""",
)

_BOTH_TOPICS = """records AS (
    SELECT 'events' AS topic, partition_no, log_offset, record_key, record_value FROM event_records
    UNION ALL SELECT 'insights', 0, log_offset, record_key, record_value FROM insight_records
)"""

PUBLISH_KEYED_RECORDS = build_query(
    _BOTH_TOPICS,
    """SELECT topic, partition_no, log_offset, record_key,
        row_number() OVER (PARTITION BY topic, record_key ORDER BY log_offset, partition_no) - 1 AS key_position,
        record_value
    FROM records""",
)
