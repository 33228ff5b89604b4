"""DuckDB SQL reference queries for :mod:`touchline.plans.clubs`."""

from touchline.plans.shared_sql import ALERTS, EVENTS, FIXTURES, SCORES, build_query

LEAGUE_TABLE = build_query(
    EVENTS,
    SCORES,
    FIXTURES,
    "results AS (SELECT * FROM fixtures LEFT JOIN scores USING (match_id))",
    """sides AS (
        SELECT competition_id, home_club_id AS club_id, goals_home AS scored, goals_away AS conceded FROM results
        UNION ALL SELECT competition_id, away_club_id, goals_away, goals_home FROM results
    )""",
    """clubs AS (
        SELECT competition_id, club_id, count(scored) AS played, count(*) FILTER (scored > conceded) AS won,
            count(*) FILTER (scored = conceded) AS drawn, count(*) FILTER (scored < conceded) AS lost,
            coalesce(sum(scored), 0)::BIGINT AS goals_for, coalesce(sum(conceded), 0)::BIGINT AS goals_against,
            3 * won + drawn AS points
        FROM sides GROUP BY competition_id, club_id
    )""",
    """SELECT *, rank() OVER (
        PARTITION BY competition_id ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
    )::INT AS standing FROM clubs""",
)

TOP_SCORERS = build_query(
    EVENTS,
    FIXTURES,
    """SELECT competition_id, from_player.id AS player_id, count(*) FILTER (is_goal) AS goals, count(*) AS shots,
        goals / shots AS conversion, rank() OVER (PARTITION BY competition_id ORDER BY goals DESC)::INT AS standing
    FROM ev JOIN fixtures ON fixtures.match_id = ev.sent_key
    WHERE type_name = 'SHOT' AND from_player.id IS NOT NULL
    GROUP BY 1, 2 HAVING goals > 0 QUALIFY standing <= 10""",
)

CLUB_PRESSURE_PROFILE = build_query(
    EVENTS,
    ALERTS,
    FIXTURES,
    """sides AS (
        SELECT match_id, competition_id, home_club_id AS club_id, true AS at_home FROM fixtures
        UNION ALL SELECT match_id, competition_id, away_club_id, false FROM fixtures
    )""",
    """SELECT competition_id, club_id, count(DISTINCT (match_id, at_home)) AS matches,
        count(*) FILTER (in_zone AND (team = 'Team A') = at_home) AS zone_actions,
        count(*) FILTER (is_alert AND (team = 'Team A') = at_home) AS alerts_for,
        count(*) FILTER (is_alert AND (team = 'Team A') <> at_home) AS alerts_against,
        alerts_for / matches AS alerts_per_match
    FROM sides JOIN trace USING (match_id) GROUP BY competition_id, club_id""",
)

CLUB_STRENGTH_RATINGS = build_query(
    EVENTS,
    SCORES,
    FIXTURES,
    """games AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY kickoff_at, match_id) AS n, home_club_id AS home, away_club_id AS away,
            (sign(goals_home - goals_away) + 1) / 2 AS outcome
        FROM fixtures JOIN scores USING (match_id) WHERE kickoff_at IS NOT NULL AND home_club_id <> away_club_id
    )""",
    """history AS (
        SELECT 0::BIGINT AS n, club_id, count(*) AS matches, 1500::DOUBLE AS rating
        FROM (SELECT unnest([home, away]) AS club_id FROM games) GROUP BY club_id
        UNION ALL
        SELECT games.n, club_id, matches, rating + CASE club_id WHEN home THEN 20 WHEN away THEN -20 ELSE 0 END * (
            outcome - 1 / (1 + 10 ^ (sum(CASE club_id WHEN away THEN rating WHEN home THEN -rating END) OVER () / 400))
        )
        FROM history JOIN games ON games.n = history.n + 1
    )""",
    """SELECT club_id, matches, arg_max(rating, n) AS rating, max(history.rating) AS peak_rating
    FROM history GROUP BY ALL""",
)
