"""DuckDB SQL equivalents of the queries in :mod:`touchline.plans.players`."""

from touchline.plans.shared_sql import EVENTS, build_query

PLAYER_TOTALS = build_query(
    EVENTS,
    """mentions AS (
        SELECT * FROM (
            SELECT *, from_player.id AS player_id, from_player.name AS name, true AS acted FROM ev
            UNION ALL SELECT *, to_player.id, to_player.name, false FROM ev
        ) WHERE event_type IS NOT NULL AND player_id IS NOT NULL
    )""",
    """settled AS (
        SELECT player_id, name AS player_name FROM mentions WHERE name IS NOT NULL GROUP BY player_id, name
        QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, name) = 1
    )""",
    """SELECT player_id, player_name, count(DISTINCT sent_key) AS matches,
        count(*) FILTER (acted AND type_name = 'PASS') AS passes,
        count(*) FILTER (NOT acted AND type_name = 'PASS') AS passes_received,
        count(*) FILTER (acted AND type_name = 'CARRY') AS carries,
        count(*) FILTER (acted AND type_name = 'SHOT') AS shots, count(*) FILTER (acted AND is_goal) AS goals,
        count(*) FILTER (acted AND type_name = 'CARD') AS cards
    FROM mentions LEFT JOIN settled USING (player_id) GROUP BY ALL""",
)

PLAYER_CARD_HISTORY = build_query(
    EVENTS,
    """shown AS (
        SELECT *, from_player.id AS player_id FROM ev
        WHERE type_name = 'CARD' AND from_player.id IS NOT NULL AND sent_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY player_id, match_id, event_index, period_no ORDER BY seq) = 1
    )""",
    """SELECT seq, player_id, match_id, match_clock, row_number() OVER (PARTITION BY player_id ORDER BY seq) AS card_no,
        row_number() OVER (PARTITION BY player_id, match_id ORDER BY seq) AS match_card_no,
        list_contains(tags, 'RED') AS is_red, is_red OR match_card_no >= 2 AS sent_off
    FROM shown""",
)

_EDGES = """edges AS MATERIALIZED (
    SELECT from_player.id AS passer_id, to_player.id AS receiver_id, count(*) AS passes,
        count(DISTINCT match_id) AS matches, passes / sum(passes) OVER (PARTITION BY passer_id) AS passer_share
    FROM match_events WHERE event_type.name = 'PASS' AND from_player.id <> to_player.id GROUP BY 1, 2
)"""

PASS_NETWORK = build_query(
    _EDGES,
    """SELECT e.passer_id, e.receiver_id, e.passes, e.matches, coalesce(back.passes, 0) AS return_passes, e.passer_share
    FROM edges e LEFT JOIN edges back ON back.passer_id = e.receiver_id AND back.receiver_id = e.passer_id""",
)

PASS_NETWORK_RANK = build_query(
    _EDGES,
    """nodes AS MATERIALIZED (
        SELECT player_id, sum(made)::BIGINT AS passes_made, sum(received)::BIGINT AS passes_received,
            count(*) OVER () AS n
        FROM (
            SELECT passer_id AS player_id, passes AS made, 0 AS received FROM edges
            UNION ALL SELECT receiver_id, 0, passes FROM edges
        ) GROUP BY player_id
    )""",
    "step0 AS (SELECT *, 1 / n AS score FROM nodes)",
    *(f"""step{step + 1} AS MATERIALIZED (
            SELECT nodes.*, 0.15 / n + 0.85 * coalesce(inflow, 0)
                + 0.85 / n * (SELECT coalesce(sum(score), 0) FROM step{step} WHERE passes_made = 0) AS score
            FROM nodes LEFT JOIN (
                SELECT receiver_id, sum(score * passer_share) AS inflow
                FROM edges JOIN step{step} ON player_id = passer_id GROUP BY 1
            ) ON receiver_id = player_id
        )""" for step in range(20)),
    "SELECT player_id, score, passes_made, passes_received FROM step20",
)


def _cell(location: str) -> str:
    cell_x = f"least(floor(12 * {location}.x), 11)::INT"
    cell_y = f"least(floor(8 * {location}.y), 7)::INT"
    return f"""CASE WHEN period_no IN (1, 2) AND {location}.x BETWEEN 0 AND 1 AND {location}.y BETWEEN 0 AND 1
        THEN if((team = 'Team A') = (period_no = 1), [{cell_x}, {cell_y}], [11 - {cell_x}, 7 - {cell_y}]) END"""


# ``placed`` CTE: actions within the grid, with their start ``cell`` and, if possession was retained, ``end_cell``.
LOCATED_ACTIONS = f"""placed AS MATERIALIZED (
    SELECT *, {_cell("start_loc")} AS cell, CASE
        WHEN type_name <> 'SHOT' AND lead(team) OVER w = team AND lead(period_no) OVER w = period_no
        THEN {_cell("end_loc")} END AS end_cell
    FROM ev WHERE is_action WINDOW w AS (PARTITION BY match_id ORDER BY seq) QUALIFY cell IS NOT NULL
)"""

_GRID = """grid AS MATERIALIZED (
    SELECT cell, cell[1] AS cell_x, cell[2] AS cell_y, count(seq) AS actions,
        count(*) FILTER (type_name = 'SHOT') AS shots, count(*) FILTER (is_goal) AS goals, count(end_cell) AS kept_moves
    FROM (SELECT [n // 8, n % 8]::INT[] AS cell FROM range(96) AS numbers(n)) LEFT JOIN placed USING (cell)
    GROUP BY cell
)"""

_THREAT = [
    "threat0 AS (SELECT cell, 0::DOUBLE AS threat FROM grid)",
    *(f"""threat{step + 1} AS MATERIALIZED (
            SELECT cell, (goals + coalesce(onward, 0)) / greatest(actions, 1) AS threat
            FROM grid LEFT JOIN (
                SELECT placed.cell, sum(threat) AS onward
                FROM placed JOIN threat{step} target ON target.cell = end_cell GROUP BY 1
            ) USING (cell)
        )""" for step in range(10)),
]

ACTION_HEATMAP = build_query(
    EVENTS,
    LOCATED_ACTIONS,
    _GRID,
    "SELECT cell_x, cell_y, actions, shots, goals, goals / nullif(shots, 0) AS conversion FROM grid",
)

EXPECTED_THREAT_GRID = build_query(
    EVENTS,
    LOCATED_ACTIONS,
    _GRID,
    *_THREAT,
    "SELECT cell_x, cell_y, actions, goals, kept_moves, threat FROM grid JOIN threat10 USING (cell)",
)

PLAYER_THREAT_ADDED = build_query(
    EVENTS,
    LOCATED_ACTIONS,
    _GRID,
    *_THREAT,
    """gains AS (
        SELECT from_player.id AS player_id, type_name, target.threat - origin.threat AS gain
        FROM placed JOIN threat10 origin USING (cell) JOIN threat10 target ON target.cell = end_cell
    )""",
    """SELECT player_id, count(*) AS kept_moves, sum(if(gain > 0 AND type_name = 'PASS', gain, 0)) AS pass_threat,
        sum(if(gain > 0 AND type_name = 'CARRY', gain, 0)) AS carry_threat,
        sum(if(gain < 0, -gain, 0)) AS threat_given_up
    FROM gains WHERE player_id IS NOT NULL GROUP BY player_id""",
)
