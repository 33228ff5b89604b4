"""Shared common table expressions (CTEs) used to build the DuckDB SQL queries."""


def build_query(*parts: str) -> str:
    """Build a query from its CTEs followed by the final ``SELECT``."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def labelled(source: str = "match_events") -> str:
    """Build the ``ev`` CTE: the events in ``source`` with the derived columns that most queries need."""
    return f"""
    ev AS MATERIALIZED (
        SELECT * EXCLUDE (match_id, team),
            match_id AS sent_key,
            coalesce(s.match_id, 'Game_Unknown') AS match_id,
            s.team AS sent_team,
            coalesce(s.team.name, 'Unknown') AS team,
            event_type.name AS type_name,
            CASE WHEN s.team.id = 'FIFATMA' THEN 'home' ELSE 'away' END AS side,
            coalesce(list_transform(subtypes, lambda tag: tag.name), []) AS tags,
            coalesce(type_name = 'SHOT' AND list_contains(tags, 'GOAL'), false) AS is_goal,
            coalesce(try_cast(trunc(end_loc.time) AS INT), 0) AS seconds,
            printf('[%02d:%02d]', seconds // 60, seconds % 60) AS match_clock,
            coalesce(type_name IN ('PASS', 'SHOT', 'CARRY') AND start_loc.x IS NOT NULL, false) AS is_action,
            is_action AND NOT isnan(start_loc.x) AND CASE
                WHEN s.team.name = 'Team A'
                    THEN (period_no = 1 AND start_loc.x >= 0.67) OR (period_no = 2 AND start_loc.x <= 0.33)
                ELSE (period_no = 1 AND start_loc.x <= 0.33) OR (period_no = 2 AND start_loc.x >= 0.67)
            END AS in_zone
        FROM {source} s
    )"""


def detector_ctes(
    clock: str = "epoch_us(published_at)",
    settings: str = "(10000000, 10)",
    order: str = "seq",
) -> str:
    """Build the pressure detector CTEs, which process the actions in ``ev`` sequentially.

    ``trace`` holds the detector state after each action, and ``alerts`` holds the events that trigger an alert.
    ``settings`` lists (window length, threshold) pairs, with lengths in the same units as ``clock``.
    """
    opens_window = "(a.in_zone AND (s.holder IS DISTINCT FROM a.team OR a.clock - s.opened > s.length))"
    return f"""
    acts AS MATERIALIZED (
        SELECT seq, match_id, team, in_zone, {clock} AS clock,
            row_number() OVER (PARTITION BY match_id ORDER BY {order}) AS n
        FROM ev WHERE is_action
    ),
    steps AS (
        SELECT match_id, 0::BIGINT AS n, length, threshold, NULL::VARCHAR AS holder, NULL::BIGINT AS opened,
            NULL::BIGINT AS opener_n, 0::BIGINT AS streak_pos, 0::BIGINT AS tally
        FROM (SELECT DISTINCT match_id FROM acts), (VALUES {settings}) AS setting(length, threshold)
        UNION ALL
        SELECT a.match_id, a.n, s.length, s.threshold,
            if({opens_window}, a.team, s.holder), if({opens_window}, a.clock, s.opened), if({opens_window}, a.n, s.opener_n),
            CASE WHEN NOT a.in_zone THEN 0 WHEN {opens_window} THEN 1 ELSE s.streak_pos + 1 END,
            CASE WHEN NOT a.in_zone THEN 0 WHEN {opens_window} OR s.tally = s.threshold THEN 1 ELSE s.tally + 1 END
        FROM steps s JOIN acts a ON a.match_id = s.match_id AND a.n = s.n + 1
    ),
    trace AS MATERIALIZED (SELECT *, tally = threshold AS is_alert FROM steps JOIN acts USING (match_id, n)),
    alerts AS (
        SELECT ev.*, clock, 'Pressão ofensiva alta' AS insight, {INSIGHT_LINE} AS message
        FROM ev JOIN (SELECT match_id, seq, clock FROM trace WHERE is_alert) USING (match_id, seq)
    )"""


def decode_ctes(source: str) -> str:
    """Build the ``decoded`` CTE, which parses ``record_value`` in ``source`` into a status and typed event columns."""
    item_keys = ("team", "type", "from", "to")
    location_keys = ("start", "end")
    int_paths = ["index", "period", *(f"{key}.frame" for key in location_keys)]
    double_paths = [
        f"{key}.{field}" for key in location_keys for field in ("time", "x", "y")
    ]

    def get_json_type(path: str, json_expr: str = "j") -> str:
        return f"coalesce(json_type({json_expr}, '$.{path}'), 'NULL')"

    def parse_double(path: str) -> str:
        return f"try_cast(j ->> '$.{path}' AS DOUBLE)"

    def parse_int(path: str) -> str:
        return f"try_cast(trunc({parse_double(path)}) AS INT)"

    def parse_item(value: str) -> str:
        return f"if(json_type({value}) = 'OBJECT', {{id: {value} ->> '$.id', name: {value} ->> '$.name'}}, NULL)"

    def is_invalid_item(value: str) -> str:
        has_nested_field = " OR ".join(
            f"{get_json_type(field, value)} IN ('OBJECT', 'ARRAY')"
            for field in ("id", "name")
        )
        return f"(coalesce(json_type({value}), 'NULL') NOT IN ('OBJECT', 'NULL') OR {has_nested_field})"

    def parse_location(key: str) -> str:
        fields = ", ".join(
            f"{field}: {parse_double(f'{key}.{field}')}" for field in ("time", "x", "y")
        )
        return f"if({get_json_type(key)} = 'OBJECT', {{frame: {parse_int(f'{key}.frame')}, {fields}}}, NULL)"

    field_exprs = {name: f"(j -> '$.{name}')" for name in (*item_keys, "subtypes")}
    subtypes_expr = f"""CASE {get_json_type("subtypes")}
        WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN j -> '$.subtypes[*]' ELSE [{field_exprs["subtypes"]}] END"""
    schema_violations = [
        *(is_invalid_item(field_exprs[name]) for name in item_keys),
        *(f"{get_json_type(key)} NOT IN ('OBJECT', 'NULL')" for key in location_keys),
        *(
            f"({get_json_type(path)} <> 'NULL' AND {parse_int(path)} IS NULL)"
            for path in int_paths
        ),
        *(
            f"({get_json_type(path)} <> 'NULL' AND {parse_double(path)} IS NULL)"
            for path in double_paths
        ),
        f"len(list_filter({subtypes_expr}, lambda tag: {is_invalid_item('tag')})) > 0",
    ]
    return f"""
    parsed AS (SELECT *, if(json_valid(record_value), record_value, NULL)::JSON AS j FROM {source}),
    checked AS (
        SELECT *, CASE
            WHEN record_value IS NULL OR json_type(j) = 'NULL' THEN 'null'
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR {" OR ".join(schema_violations)} THEN 'corrupt'
            ELSE 'ok' END AS status
        FROM parsed
    ),
    decoded AS MATERIALIZED (
        SELECT * EXCLUDE (j),
            if(status = 'ok', coalesce({parse_int("index")}, 0), NULL) AS event_index,
            if(status = 'ok', coalesce({parse_int("period")}, 0), NULL) AS period_no,
            {parse_item(field_exprs["team"])} AS team, {parse_item(field_exprs["type"])} AS event_type,
            {parse_item(field_exprs["from"])} AS from_player, {parse_item(field_exprs["to"])} AS to_player,
            {parse_location("start")} AS start_loc, {parse_location("end")} AS end_loc,
            list_transform({subtypes_expr}, lambda tag: {parse_item("tag")}) AS subtypes,
            CASE {get_json_type("subtypes")} WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' ELSE 'none' END AS shape
        FROM (SELECT * REPLACE (if(status = 'ok', j, NULL) AS j) FROM checked)
    )"""


INSIGHT_LINE = """printf('[INSIGHT | %s | Tempo: %s] %s detectada da equipe: %s!',
    coalesce(match_id, 'null'), coalesce(match_clock, 'null'), coalesce(insight, 'null'), coalesce(team, 'null'))"""

INSIGHT_JSON = "to_json({matchId: match_id, team: team, insight: insight, tempoRegulamentar: match_clock})::VARCHAR"

EVENTS = labelled()
ALERTS = detector_ctes()
RECORDS = decode_ctes("event_records")

# ``ev`` CTE over the raw topic's successfully decoded records; ``seq`` is the (offset, partition) pair.
RECORD_EVENTS = f"""{RECORDS}, {labelled('''(
    SELECT *, (log_offset, partition_no) AS seq, record_key AS match_id, record_ts AS published_at
    FROM decoded WHERE status = 'ok'
)''')}"""

FLAT_EVENT = """
    event_index, period_no, team.id AS team_id, team.name AS team_name,
    event_type.id AS type_id, event_type.name AS type_name,
    CASE WHEN len(subtypes) = 0 THEN ''
        ELSE array_to_string(list_transform(subtypes, lambda tag: coalesce(tag.name, '')), '|') END AS subtype_names,
    start_loc.frame AS start_frame, start_loc.time AS start_time, start_loc.x AS start_x, start_loc.y AS start_y,
    end_loc.frame AS end_frame, end_loc.time AS end_time, end_loc.x AS end_x, end_loc.y AS end_y,
    from_player.id AS from_id, from_player.name AS from_name, to_player.id AS to_id, to_player.name AS to_name
"""

INSIGHTS = """
    insight_json AS (
        SELECT *, if(json_valid(record_value), record_value, NULL)::JSON AS j, CASE
            WHEN record_value IS NULL OR json_type(j) = 'NULL' THEN 'null'
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR list_has_any(
                json_type(j, ['$.matchId', '$.team', '$.insight', '$.tempoRegulamentar']), ['OBJECT', 'ARRAY']
            ) THEN 'corrupt'
            ELSE 'ok' END AS status
        FROM insight_records
    ),
    insights AS (
        SELECT log_offset, record_key, record_value, record_ts, status, j ->> '$.matchId' AS match_id,
            j ->> '$.team' AS team, j ->> '$.insight' AS insight, j ->> '$.tempoRegulamentar' AS match_clock
        FROM (SELECT * REPLACE (if(status = 'ok', j, NULL) AS j) FROM insight_json)
    )"""

SCORES = """
    scores AS (
        SELECT match_id, count(*) FILTER (is_goal AND side = 'home') AS goals_home,
            count(*) FILTER (is_goal AND side = 'away') AS goals_away
        FROM ev WHERE event_type IS NOT NULL GROUP BY ALL
    )"""

# ``goals``, ``shots`` and ``cards`` CTEs: the rows of ``ev`` that each feed reports, with a formatted ``message``.
FEEDS = """
    goals AS (
        SELECT *, count(*) FILTER (side = 'home') OVER so_far AS goals_home,
            count(*) FILTER (side = 'away') OVER so_far AS goals_away,
            printf('GOOOOOOOOOOOOOOOOL! [%s | Tempo: %s] -- PLACAR: Team A %d x %d Team B',
                match_id, match_clock, goals_home, goals_away) AS message
        FROM ev WHERE is_goal WINDOW so_far AS (PARTITION BY match_id ORDER BY seq)
    ),
    noticed AS (SELECT * REPLACE (coalesce(sent_key, 'Unknown_Game') AS match_id) FROM ev),
    shots AS (
        SELECT *, printf('[ALERTA | %s | Tempo: %s] Finalização do time ''%s''!',
            match_id, match_clock, team) AS message
        FROM noticed WHERE type_name = 'SHOT'
    ),
    cards AS (
        SELECT *, printf('[AVISO | %s | Tempo: %s] Cartão aplicado para ''%s''!',
            match_id, match_clock, team) AS message
        FROM noticed WHERE type_name = 'CARD'
    )"""

ALL_FEEDS = f"""{FEEDS},
    entries AS (
        SELECT 'score' AS feed, * FROM goals
        UNION ALL BY NAME SELECT 'shots' AS feed, * FROM shots
        UNION ALL BY NAME SELECT 'cards' AS feed, * FROM cards
        UNION ALL BY NAME SELECT 'pressure' AS feed, * FROM alerts
    )"""

FIXTURES = "fixtures AS (SELECT DISTINCT * FROM match_fixtures)"

_ELEMENTS = """(
    SELECT document_id, generate_subscripts(elements, 1) - 1 AS seq, unnest(elements)::VARCHAR AS record_value
    FROM files
)"""

# ``verdicts`` holds each match document's validation result; ``published`` holds the elements of valid documents.
DOCUMENTS = f"""
    files AS MATERIALIZED (
        SELECT *, if(json_valid(body), body, NULL)::JSON AS doc, CASE json_type(doc, '$.data')
            WHEN 'ARRAY' THEN doc -> '$.data[*]' WHEN 'OBJECT' THEN [doc -> '$.data'] END AS elements
        FROM (SELECT DISTINCT * FROM match_documents)
    ),
    {decode_ctes(_ELEMENTS)},
    tallies AS (
        SELECT document_id, count(*) FILTER (status = 'null') AS null_count,
            count(*) FILTER (status = 'corrupt') AS bad_count, min(seq) FILTER (status = 'corrupt') AS first_bad_seq
        FROM decoded GROUP BY ALL
    ),
    verdicts AS (
        SELECT document_id, match_id, delivered_at, CASE WHEN NOT json_valid(body) THEN 'not_json'
                WHEN elements IS NULL THEN 'no_data' WHEN bad_count > 0 THEN 'bad_event' ELSE 'ok' END AS status,
            len(files.elements) AS elements,
            if(files.elements IS NULL, NULL, coalesce(null_count, 0)) AS null_events,
            if(files.elements IS NULL, NULL, coalesce(bad_count, 0)) AS bad_events, first_bad_seq
        FROM files LEFT JOIN tallies USING (document_id)
    ),
    published AS (
        SELECT decoded.*, coalesce(match_id, 'Game_3') AS record_key,
            row_number() OVER (PARTITION BY record_key ORDER BY delivered_at, document_id, seq) - 1 AS log_offset
        FROM decoded JOIN verdicts USING (document_id) WHERE verdicts.status = 'ok'
    )"""
