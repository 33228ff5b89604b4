"""DuckDB SQL that reproduces the final results of the queries in :mod:`touchline.plans.streams`."""

from touchline.plans.feeds_sql import INSIGHT_FEED
from touchline.plans.quality_sql import EVENT_OCCURRENCES
from touchline.plans.shared_sql import (
    ALERTS,
    ALL_FEEDS,
    DOCUMENTS,
    EVENTS,
    FEEDS,
    FIXTURES,
    FLAT_EVENT,
    INSIGHT_JSON,
    INSIGHTS,
    RECORD_EVENTS,
    RECORDS,
    detector_ctes,
    labelled,
    build_query,
)

_RECORD_COLUMNS = "log_offset, partition_no, record_key, record_value, record_ts"
_POSITION_COLUMNS = "partition_no, log_offset, match_id"

STREAM_TOPIC_SOURCE = f"SELECT {_RECORD_COLUMNS} FROM event_records"

BROKER_TOPIC_RELAY = f"""
    SELECT 'events' AS topic, {_RECORD_COLUMNS} FROM event_records
    UNION ALL SELECT 'insights', {_RECORD_COLUMNS} FROM (SELECT *, 0 AS partition_no FROM insight_records)
"""

STREAM_RUNNING_SCORE = build_query(
    RECORD_EVENTS,
    FEEDS,
    f"SELECT {_POSITION_COLUMNS}, match_clock, goals_home, goals_away, message FROM goals",
)

STREAM_SHOT_FEED = build_query(
    RECORD_EVENTS,
    FEEDS,
    f"SELECT {_POSITION_COLUMNS}, team, match_clock, message FROM shots",
)

STREAM_CARD_FEED = build_query(
    RECORD_EVENTS,
    FEEDS,
    f"SELECT {_POSITION_COLUMNS}, team, match_clock, message FROM cards",
)

STREAM_FEED_SINK = build_query(
    RECORD_EVENTS,
    FEEDS,
    r"""SELECT feed, message.replace('\', '\\').replace(chr(10), '\n').replace(chr(13), '\r') AS message
    FROM (SELECT 'shots' AS feed, message FROM shots UNION ALL SELECT 'cards', message FROM cards)""",
)

STREAM_PRESSURE_ALERTS = build_query(
    RECORD_EVENTS,
    ALERTS,
    f"SELECT {_POSITION_COLUMNS}, team, match_clock, {INSIGHT_JSON} AS record_value FROM alerts",
)

STREAM_INSIGHT_FEED = INSIGHT_FEED

STREAM_FANOUT = build_query(
    RECORD_EVENTS,
    ALERTS,
    ALL_FEEDS,
    f"SELECT feed, {_POSITION_COLUMNS}, message FROM entries",
)

STREAM_INSIGHT_CHAIN = build_query(
    RECORD_EVENTS,
    ALERTS,
    """SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY seq) AS insight_no, team, match_clock, message
    FROM alerts""",
)

STREAM_RESUME = build_query(
    RECORD_EVENTS,
    ALERTS,
    ALL_FEEDS,
    """deliveries AS (
        SELECT partition_no, log_offset, ntile(2) OVER (
            PARTITION BY coalesce(record_key, 'Game_Unknown') ORDER BY log_offset, partition_no
        ) AS run_no
        FROM event_records
    )""",
    f"""SELECT feed, {_POSITION_COLUMNS}, match_clock, goals_home, goals_away, run_no::INT AS run_no
    FROM entries JOIN deliveries USING (partition_no, log_offset) WHERE feed IN ('score', 'pressure')""",
)

DOCUMENTS_TO_FEEDS = build_query(
    DOCUMENTS,
    labelled(
        "(SELECT * REPLACE (log_offset AS seq), record_key AS match_id FROM published)"
    ),
    detector_ctes("23 * seq", "(10000, 10)"),
    ALL_FEEDS,
    "SELECT feed, match_id, log_offset, message FROM entries",
)

STREAM_ARCHIVE_EVENTS = build_query(
    RECORDS,
    f"""SELECT partition_no, log_offset, record_key AS match_id,
        make_timestamp(epoch_us(record_ts))::DATE AS record_day,
        event_index, period_no, team_name, type_name, subtype_names, start_x, end_time
    FROM (SELECT {_RECORD_COLUMNS}, {FLAT_EVENT} FROM decoded WHERE status = 'ok')""",
)

STREAM_SCOREBOARD_UPSERT = build_query(
    RECORD_EVENTS,
    FIXTURES,
    """SELECT match_id, coalesce(home_club, 'Team A') AS home_label, coalesce(away_club, 'Team B') AS away_label,
        count(*) FILTER (is_goal AND side = 'home') AS goals_home,
        count(*) FILTER (is_goal AND side = 'away') AS goals_away, count(*) AS events
    FROM ev LEFT JOIN fixtures USING (match_id) WHERE event_type IS NOT NULL GROUP BY ALL""",
)

STREAM_DEDUPE_EVENTS = build_query(
    EVENTS,
    EVENT_OCCURRENCES,
    "SELECT seq, match_id, event_index, type_name FROM copies WHERE is_first",
)

_ON_TIME_ACTIONS = """(
    SELECT * FROM match_events WHERE event_type.name IN ('PASS', 'SHOT', 'CARRY') AND start_loc.x IS NOT NULL
    QUALIFY epoch_us(published_at) + 60000000
        >= max(epoch_us(published_at)) OVER (PARTITION BY coalesce(match_id, 'Game_Unknown') ORDER BY seq)
)"""

STREAM_PRESSURE_EVENT_TIME = build_query(
    labelled(_ON_TIME_ACTIONS),
    detector_ctes(order="published_at, seq"),
    "SELECT seq, match_id, team, match_clock FROM alerts",
)

STREAM_ACTIVITY_WINDOWS = build_query(
    EVENTS,
    """windowed AS (
        SELECT *, to_timestamp(30 * (floor(epoch(published_at) / 30) - unnest([0, 1]))) AS window_start
        FROM ev WHERE event_type IS NOT NULL
    )""",
    """SELECT match_id, window_start, count(*) AS events, count(*) FILTER (type_name = 'SHOT') AS shots,
        count(*) FILTER (type_name = 'CARD') AS cards, count(*) FILTER (in_zone) AS zone_actions
    FROM windowed GROUP BY ALL""",
)

STREAM_MATCH_SESSIONS = build_query(
    """pauses AS (
        SELECT coalesce(record_key, 'Game_Unknown') AS match_id, record_ts,
            epoch_us(record_ts) - lag(epoch_us(record_ts)) OVER (PARTITION BY match_id ORDER BY record_ts) AS pause
        FROM event_records
    )""",
    """numbered AS (
        SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY match_id ORDER BY record_ts) AS session_no
        FROM pauses
    )""",
    """SELECT match_id, min(record_ts) AS session_start, max(record_ts) AS session_end, count(*) AS records
    FROM numbered GROUP BY match_id, session_no""",
)

STREAM_SHOTS_AFTER_INSIGHTS = build_query(
    RECORD_EVENTS,
    INSIGHTS,
    """SELECT insights.log_offset AS insight_offset, partition_no, ev.log_offset, match_id, team,
        (epoch_us(ev.record_ts) - epoch_us(insights.record_ts)) // 1000 AS delay_ms, is_goal
    FROM insights JOIN ev USING (match_id, team)
    WHERE type_name = 'SHOT' AND epoch_us(ev.record_ts) - epoch_us(insights.record_ts) BETWEEN 0 AND 10000000""",
)
