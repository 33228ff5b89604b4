"""DuckDB SQL equivalents of the queries in :mod:`touchline.plans.matches`."""

from touchline.plans.shared_sql import ALERTS, EVENTS, INSIGHTS, build_query


def _possession_runs_cte(predicate: str, also_starts: str = "false") -> str:
    """Build the ``runs`` CTE: the rows of ``ev`` matching ``predicate``, with a ``run_no`` column.

    ``run_no`` increments when the team or period changes, or when ``also_starts`` is true.
    """
    return f"""
    edges AS (
        SELECT *, lag(team) OVER w IS DISTINCT FROM team OR lag(period_no) OVER w <> period_no
            OR {also_starts} AS starts
        FROM ev WHERE {predicate} WINDOW w AS (PARTITION BY match_id ORDER BY seq)
    ),
    runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY match_id ORDER BY seq) AS run_no FROM edges)"""


MATCH_REPORT = build_query(
    EVENTS,
    ALERTS,
    """SELECT match_id, team, count(*) AS events, count(*) FILTER (type_name = 'PASS') AS passes,
        count(*) FILTER (type_name = 'CARRY') AS carries, count(*) FILTER (type_name = 'SHOT') AS shots,
        count(*) FILTER (is_goal) AS goals, count(*) FILTER (type_name = 'CARD') AS cards,
        count(*) FILTER (in_zone) AS zone_actions, count(*) FILTER (seq IN (SELECT seq FROM alerts)) AS alerts,
        zone_actions / nullif(sum(zone_actions) OVER (PARTITION BY match_id), 0) AS zone_share
    FROM ev WHERE event_type IS NOT NULL GROUP BY match_id, team""",
)

MATCH_TIMELINE = build_query(
    EVENTS,
    ALERTS,
    """moments AS (
        SELECT *, if(is_goal, 'goal', lower(type_name)) AS kind FROM ev WHERE type_name IN ('SHOT', 'CARD')
        UNION ALL BY NAME SELECT *, 'pressure' AS kind FROM alerts
    )""",
    """SELECT match_id, row_number() OVER w AS moment_no, seq, kind, team, match_clock,
        count(*) FILTER (kind = 'goal' AND side = 'home') OVER w AS goals_home,
        count(*) FILTER (kind = 'goal' AND side = 'away') OVER w AS goals_away
    FROM moments WINDOW w AS (PARTITION BY match_id ORDER BY seq, kind <> 'pressure')""",
)

GAME_STATE_SPLITS = build_query(
    EVENTS,
    ALERTS,
    """before AS (
        SELECT *, (count(*) FILTER (is_goal AND side = 'home') OVER w
            - count(*) FILTER (is_goal AND side = 'away') OVER w) * if(side = 'home', 1, -1) AS ahead
        FROM ev WHERE event_type IS NOT NULL
        WINDOW w AS (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )""",
    """SELECT match_id, side,
        CASE WHEN ahead > 0 THEN 'leading' WHEN ahead < 0 THEN 'trailing' ELSE 'level' END AS game_state,
        count(*) AS events, count(*) FILTER (type_name = 'PASS') AS passes,
        count(*) FILTER (type_name = 'SHOT') AS shots,
        count(*) FILTER (is_goal) AS goals, count(*) FILTER (type_name = 'CARD') AS cards,
        count(*) FILTER (seq IN (SELECT seq FROM alerts)) AS alerts
    FROM before GROUP BY ALL""",
)

ATTACK_MOMENTUM = build_query(
    EVENTS,
    """timed AS (
        SELECT match_id, team, floor(start_loc.time / 60)::INT AS match_minute
        FROM ev WHERE in_zone AND start_loc.time >= 0 AND start_loc.time < 10800
    )""",
    "minutes AS (SELECT match_id, unnest(range(max(match_minute) + 1))::INT AS match_minute FROM timed GROUP BY 1)",
    """SELECT match_id, match_minute, count(*) FILTER (team = 'Team A') AS home_actions,
        count(*) FILTER (team <> 'Team A') AS away_actions,
        sum(home_actions - away_actions) OVER (PARTITION BY match_id ORDER BY match_minute ROWS 4 PRECEDING)::BIGINT
            AS momentum
    FROM minutes LEFT JOIN timed USING (match_id, match_minute) GROUP BY match_id, match_minute""",
)

INSIGHT_DIGEST = build_query(
    INSIGHTS,
    """SELECT coalesce(match_id, 'Game_Unknown') AS match_id, coalesce(team, 'Unknown') AS team, insight,
        count(*) AS records, count(DISTINCT match_clock) AS moments,
        first(match_clock ORDER BY log_offset) AS first_clock, last(match_clock ORDER BY log_offset) AS last_clock
    FROM insights WHERE insight IS NOT NULL GROUP BY 1, 2, 3""",
)

POSSESSION_CHAINS = build_query(
    EVENTS,
    _possession_runs_cte("is_action"),
    """SELECT match_id, run_no AS chain_no, team, period_no, min(seq) AS first_seq, max(seq) AS last_seq,
        count(*) AS actions, count(*) FILTER (type_name = 'PASS') AS passes,
        count(*) FILTER (type_name = 'SHOT') AS shots,
        count(*) FILTER (is_goal) AS goals, count(*) FILTER (in_zone) AS zone_actions,
        last(end_loc.time ORDER BY seq) - first(start_loc.time ORDER BY seq) AS duration_s
    FROM runs GROUP BY ALL""",
)

GOAL_BUILDUPS = build_query(
    EVENTS,
    _possession_runs_cte(
        "type_name IN ('PASS', 'CARRY', 'SHOT')", "lag(type_name) OVER w = 'SHOT'"
    ),
    """SELECT max(seq) AS seq, match_id, team, last(from_player.id ORDER BY runs.seq) AS scorer_id,
        last(if(to_player.id = scorer, from_player.id, NULL) ORDER BY runs.seq) FILTER (type_name = 'PASS')
            AS assist_id,
        count(*) FILTER (type_name = 'PASS') AS passes, count(*) FILTER (type_name = 'CARRY') AS carries,
        count(DISTINCT from_player.id) AS players
    FROM runs JOIN (SELECT match_id, run_no, from_player.id AS scorer FROM runs WHERE is_goal) USING (match_id, run_no)
    GROUP BY match_id, run_no, team""",
)

COUNTER_ATTACKS = build_query(
    EVENTS,
    _possession_runs_cte(
        "type_name IN ('RECOVERY', 'PASS', 'CARRY', 'SHOT')",
        also_starts="lag(type_name) OVER w = 'SHOT' OR type_name = 'RECOVERY'",
    ),
    """attacks AS (
        SELECT max(seq) AS shot_seq, min(seq) AS recovery_seq, match_id, team, count(*) - 2 AS moves,
            max(start_loc.time) FILTER (type_name = 'SHOT') - max(start_loc.time) FILTER (type_name = 'RECOVERY')
                AS seconds,
            bool_or(is_goal) AS is_goal
        FROM runs GROUP BY match_id, run_no, team
    )""",
    "SELECT * FROM attacks WHERE seconds BETWEEN 0 AND 60",
)

PRESSURE_ALERT_OUTCOMES = build_query(
    EVENTS,
    ALERTS,
    _possession_runs_cte("is_action"),
    """SELECT own.seq, own.match_id, own.team, count(*) AS actions,
        count(*) FILTER (later.type_name = 'SHOT') AS shots, count(*) FILTER (later.is_goal) AS goals,
        min(later.seq) FILTER (later.type_name = 'SHOT') AS first_shot_seq,
        CASE WHEN goals > 0 THEN 'goal' WHEN shots > 0 THEN 'shot' ELSE 'none' END AS outcome
    FROM runs own JOIN runs later USING (match_id, run_no)
    WHERE own.seq IN (SELECT seq FROM alerts) AND later.seq >= own.seq
    GROUP BY own.seq, own.match_id, own.team""",
)
