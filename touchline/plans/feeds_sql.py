"""DuckDB SQL reference queries for :mod:`touchline.plans.feeds`."""

from touchline.plans.shared_sql import (
    ALERTS,
    ALL_FEEDS,
    EVENTS,
    FEEDS,
    INSIGHT_LINE,
    INSIGHTS,
    SCORES,
    build_query,
)

DEFAULT_IDENTIFIERS = build_query(
    EVENTS,
    """SELECT seq, match_id, coalesce(sent_key, 'Unknown_Game') AS alert_match_id, event_index, period_no,
        type_name, team
    FROM ev""",
)

TYPED_EVENTS = f"{DEFAULT_IDENTIFIERS} WHERE event_type IS NOT NULL"

MATCH_CLOCK = build_query(
    EVENTS, "SELECT seq, sent_key AS match_id, seconds, match_clock FROM ev"
)

SHOT_ALERTS = build_query(
    EVENTS, FEEDS, "SELECT seq, match_id, team, match_clock, message FROM shots"
)

CARD_ALERTS = build_query(
    EVENTS, FEEDS, "SELECT seq, match_id, team, match_clock, message FROM cards"
)

PASS_COMMENTARY = build_query(
    EVENTS,
    """SELECT seq, sent_key AS match_id, coalesce(from_player.name, 'Unknown') AS passer,
        coalesce(to_player.name, 'Unknown') AS receiver, match_clock,
        match_clock || ' Jogador ' || passer || ' tocou a bola para ' || receiver AS message
    FROM ev WHERE type_name = 'PASS'""",
)

INSIGHT_FEED = build_query(
    INSIGHTS,
    f"""SELECT log_offset, match_id, team, insight, match_clock, {INSIGHT_LINE} AS message
    FROM insights WHERE status = 'ok'""",
)

GOAL_EVENTS = build_query(
    EVENTS, "SELECT seq, match_id, side, match_clock FROM ev WHERE is_goal"
)

MATCH_SCORE = build_query(EVENTS, SCORES, "SELECT * FROM scores")

RUNNING_SCORE = build_query(
    EVENTS,
    FEEDS,
    "SELECT seq, match_id, match_clock, goals_home, goals_away, message FROM goals",
)

BACKFILL_FEEDS = build_query(
    EVENTS,
    ALERTS,
    ALL_FEEDS,
    """SELECT feed, make_timestamp(epoch_us(published_at))::DATE AS feed_day, count(*) AS messages,
        count(DISTINCT match_id) AS matches, max(seq) AS last_seq, arg_max(message, seq) AS last_message
    FROM entries GROUP BY ALL""",
)
