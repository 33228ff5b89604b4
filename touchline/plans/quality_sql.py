"""DuckDB SQL equivalents of the queries in :mod:`touchline.plans.quality`."""

from touchline.plans.shared_sql import EVENTS, FIXTURES, RECORDS, build_query

EVENT_QUALITY_REPORT = build_query(
    EVENTS,
    """timed AS (
        SELECT *, max(published_at) OVER (
            PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest FROM ev
    )""",
    """SELECT match_id, count(*) AS events, count(*) FILTER (event_type IS NULL) AS untyped,
        count(*) FILTER (sent_team.name IS NULL) AS no_team,
        count(*) FILTER ((side = 'home') <> (team = 'Team A')) AS side_conflicts,
        count(*) FILTER (period_no NOT IN (1, 2)) AS odd_period,
        count(*) FILTER (type_name IN ('PASS', 'SHOT', 'CARRY') AND NOT is_action) AS unplaced,
        count(*) FILTER (start_loc.x NOT BETWEEN 0 AND 1 OR start_loc.y NOT BETWEEN 0 AND 1) AS off_pitch,
        count(*) FILTER (end_loc.time IS NULL) AS no_clock, count(*) FILTER (published_at < newest) AS late
    FROM timed GROUP BY match_id""",
)

TOPIC_HEALTH = build_query(
    RECORDS,
    """dated AS (
        SELECT *, make_timestamp(epoch_us(record_ts))::DATE AS record_day,
            count(record_key) OVER (PARTITION BY partition_no, record_day, record_key) AS of_key
        FROM decoded
    )""",
    """SELECT partition_no, record_day, count(*) AS records, count(*) FILTER (record_key IS NULL) AS keyless,
        count(*) FILTER (status = 'null') AS null_records, count(*) FILTER (status = 'corrupt') AS corrupt_records,
        coalesce(sum(strlen(record_value)), 0)::BIGINT AS value_bytes, count(DISTINCT record_key) AS matches,
        first(record_key ORDER BY of_key DESC, record_key) AS top_key, max(of_key) AS top_key_records
    FROM dated GROUP BY ALL""",
)

MISSING_EVENT_RANGES = build_query(
    """numbers AS (
        SELECT match_id, event_index, lag(event_index, 1, 0) OVER (PARTITION BY match_id ORDER BY event_index) AS below
        FROM match_events WHERE match_id IS NOT NULL AND event_index >= 1
    )""",
    """SELECT match_id, below + 1 AS first_missing, event_index - 1 AS last_missing, event_index - below - 1 AS missing
    FROM numbers WHERE event_index - below > 1""",
)

_PUBLICATIONS = """
    marked AS (
        SELECT *, seq = min(seq) OVER (PARTITION BY match_id)
            OR (event_index = 1 AND seq = min(seq) OVER (PARTITION BY match_id, event_index, published_at)) AS starts
        FROM ev
    ),
    numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY match_id ORDER BY seq) AS publication_no FROM marked
    )"""

SPLIT_REUSED_MATCH_IDS = build_query(
    EVENTS,
    _PUBLICATIONS,
    """SELECT match_id, publication_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS events,
        count(*) FILTER (is_goal AND side = 'home') AS goals_home,
        count(*) FILTER (is_goal AND side = 'away') AS goals_away
    FROM numbered GROUP BY ALL""",
)

# ``copies`` CTE: rows of ``ev`` with a non-null event type; ``is_first`` flags each event's first occurrence.
EVENT_OCCURRENCES = """copies AS (
    SELECT *, seq = min(seq) OVER (
        PARTITION BY match_id, event_index, period_no, sent_team, event_type, subtypes, start_loc, end_loc,
            from_player, to_player
    ) AS is_first
    FROM ev WHERE event_type IS NOT NULL
)"""

SCORE_WITHOUT_RESENDS = build_query(
    EVENTS,
    EVENT_OCCURRENCES,
    """SELECT match_id, count(*) FILTER (is_first) AS events, count(*) FILTER (NOT is_first) AS resends,
        count(*) FILTER (is_goal AND side = 'home') AS raw_home,
        count(*) FILTER (is_goal AND side = 'away') AS raw_away,
        count(*) FILTER (is_first AND is_goal AND side = 'home') AS goals_home,
        count(*) FILTER (is_first AND is_goal AND side = 'away') AS goals_away,
        sign(raw_home - raw_away) <> sign(goals_home - goals_away) AS result_changed
    FROM copies GROUP BY match_id""",
)

IDENTIFY_UNNAMED_MATCHES = build_query(
    EVENTS,
    FIXTURES,
    _PUBLICATIONS,
    """clubs AS (
        SELECT from_player.id AS player, if(side = 'home', home_club_id, away_club_id) AS club
        FROM ev JOIN fixtures ON sent_key = fixtures.match_id GROUP BY player, club
        QUALIFY row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, club) = 1
    )""",
    """sides AS (
        SELECT match_id, publication_no, side, club, count(DISTINCT player) AS players
        FROM numbered LEFT JOIN clubs ON from_player.id = player
        WHERE match_id <> 'Game_Unknown' AND match_id NOT IN (SELECT match_id FROM fixtures)
        GROUP BY match_id, publication_no, side, club
        QUALIFY row_number() OVER (PARTITION BY match_id, publication_no, side ORDER BY players DESC, club) = 1
    )""",
    """guesses AS (
        SELECT match_id, publication_no,
            max(club) FILTER (side = 'home') AS home_club_id, max(if(side = 'home', players, 0)) AS home_players,
            max(club) FILTER (side = 'away') AS away_club_id, max(if(side = 'away', players, 0)) AS away_players
        FROM sides GROUP BY ALL
    )""",
    "unplayed AS (SELECT * FROM fixtures ANTI JOIN match_events USING (match_id))",
    """SELECT guesses.*, count(unplayed.match_id) AS candidates,
        if(count(unplayed.match_id) = 1, min(unplayed.match_id), NULL) AS fixture_id
    FROM guesses LEFT JOIN unplayed USING (home_club_id, away_club_id) GROUP BY ALL""",
)

CONSUMER_LAG = build_query(
    """records AS (
        SELECT 'events' AS topic, partition_no, log_offset, record_ts FROM event_records
        UNION ALL SELECT 'insights', 0, log_offset, record_ts FROM insight_records
    )""",
    """wanted AS (
        SELECT group_id, topic, partition_no FROM consumer_commits
        UNION SELECT group_id, topic, parts.partition_no
        FROM consumer_commits JOIN (SELECT DISTINCT topic, partition_no FROM records) parts USING (topic)
    )""",
    """saved AS (
        SELECT * FROM consumer_commits
        QUALIFY commit_id = max(commit_id) OVER (PARTITION BY group_id, topic, partition_no)
    )""",
    """SELECT group_id, topic, partition_no, next_offset, max(log_offset) AS last_offset,
        count(*) FILTER (log_offset >= coalesce(next_offset, log_offset)) AS lag_records,
        min(record_ts) FILTER (log_offset >= coalesce(next_offset, log_offset)) AS oldest_pending_ts
    FROM wanted LEFT JOIN saved USING (group_id, topic, partition_no) LEFT JOIN records USING (topic, partition_no)
    GROUP BY ALL""",
)
