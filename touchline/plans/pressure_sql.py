"""DuckDB SQL equivalents of the queries in :mod:`touchline.plans.pressure`."""

from touchline.plans.shared_sql import ALERTS, EVENTS, detector_ctes, build_query

ATTACKING_THIRD = build_query(
    EVENTS,
    "SELECT seq, match_id, team, type_name, period_no, start_loc.x AS x, in_zone FROM ev WHERE is_action",
)

ON_BALL_ACTIONS = f"SELECT * EXCLUDE (in_zone) FROM ({ATTACKING_THIRD})"

PRESSURE_WINDOWS = build_query(
    EVENTS,
    ALERTS,
    """SELECT t.seq, t.match_id, t.team, opener.seq AS window_seq, (t.clock - t.opened) // 1000 AS elapsed_ms
    FROM trace t JOIN acts opener ON opener.match_id = t.match_id AND opener.n = t.opener_n
    WHERE t.in_zone""",
)

PRESSURE_STREAKS = build_query(
    EVENTS,
    ALERTS,
    """SELECT t.seq, t.match_id, t.team, opener.seq AS window_seq, head.seq AS streak_seq, t.streak_pos
    FROM trace t
    JOIN acts opener ON opener.match_id = t.match_id AND opener.n = t.opener_n
    JOIN acts head ON head.match_id = t.match_id AND head.n = t.n - t.streak_pos + 1
    WHERE t.in_zone""",
)

PRESSURE_ALERTS = build_query(
    EVENTS, ALERTS, "SELECT seq, match_id, team, insight, match_clock FROM alerts"
)

_MATCH_MILLIS = """round(1000 * CASE
    WHEN abs(start_loc.time) <= 1e15 THEN start_loc.time WHEN abs(end_loc.time) <= 1e15 THEN end_loc.time ELSE 0
END)::BIGINT"""

PRESSURE_ALERTS_MATCH_TIME = build_query(
    EVENTS,
    detector_ctes(_MATCH_MILLIS, "(150000, 10)"),
    "SELECT seq, match_id, team, insight, match_clock, clock AS clock_ms FROM alerts",
)

_UNBOUNDED_WINDOW_MICROS = 10**18
_SWEEP_SETTINGS = ", ".join(
    f"({micros}, {n})"
    for micros in (5_000_000, 10_000_000, 30_000_000, _UNBOUNDED_WINDOW_MICROS)
    for n in (5, 10, 15)
)

PRESSURE_RULE_SWEEP = build_query(
    EVENTS,
    detector_ctes(settings=_SWEEP_SETTINGS),
    f"""SELECT if(length = {_UNBOUNDED_WINDOW_MICROS}, -1, length // 1000) AS window_ms, threshold AS min_actions,
        count(seq) AS alerts, count(*) FILTER (team = 'Team A') AS home_alerts, count(DISTINCT match_id) AS matches
    FROM (VALUES {_SWEEP_SETTINGS}) AS setting(length, threshold)
    LEFT JOIN (SELECT * FROM trace WHERE is_alert) USING (length, threshold)
    GROUP BY ALL""",
)
