"""Tests for match scores, clock formatting and feed messages."""

import math

from tests.builders import (
    AWAY,
    event,
    create_events_df,
    goal,
    item,
    make_location,
    values,
)
from touchline.operators import feeds, score

CLOCK_FORMAT_CASES = {
    None: "[00:00]",
    59.99: "[00:59]",
    3600.0: "[60:00]",
    6185.0: "[103:05]",
    -5.2: "[00:-5]",
    -125.0: "[-2:-5]",
    2147483647.5: "[35791394:07]",
    2147483648.0: "[00:00]",
    math.nan: "[00:00]",
}


def test_formats_match_clock(spark):
    events = [
        event(end_loc=make_location(seconds)) for seconds in CLOCK_FORMAT_CASES
    ] + [event(end_loc=None)]
    labels = values(
        feeds.clock_labels(create_events_df(spark, events)), "seq", "match_clock"
    )
    assert [label for _, label in labels] == [*CLOCK_FORMAT_CASES.values(), "[00:00]"]


def test_detects_goals_and_scoring_side(spark):
    goals = [
        event("SHOT", subtypes=[None, item("GOAL"), item("GOAL")]),
        goal({"id": "X", "name": "Team A"}),
        goal(None),
    ]
    non_goals = [
        event("SHOT", subtypes=tags)
        for tags in (None, [], [item("goal")], [item("OWN GOAL")], [item(None)])
    ]
    events = create_events_df(
        spark, [*goals, *non_goals, event("PASS", subtypes=[item("GOAL")])]
    )
    assert values(score.goal_events(events), "seq", "side") == [
        (1, "home"),
        (2, "away"),
        (3, "away"),
    ]
    assert values(score.goal_events(events, home_team_id="X"), "seq", "side")[:2] == [
        (1, "away"),
        (2, "home"),
    ]


def test_match_score_includes_only_matches_with_a_typed_event(spark):
    events = [
        event(match_id="goalless", event_type=item(None)),
        event(None, match_id="untyped"),
        goal(match_id=None),
    ]
    scores = score.match_score(create_events_df(spark, events))
    assert values(scores, *scores.columns) == [
        ("Game_Unknown", 1, 0),
        ("goalless", 0, 0),
    ]


def test_formats_messages_for_each_feed(spark):
    overrides = {"match_id": None, "end_loc": make_location(754.0)}
    events = create_events_df(
        spark,
        [
            goal(**overrides),
            goal(AWAY, **overrides),
            event("CARD", None, **overrides),
            event(from_player=item("Zé 100%"), **overrides),
        ],
    )

    def collect_messages(feed):
        return [message for _, message in values(feed(events), "seq", "message")]

    assert collect_messages(score.running_score) == [
        "GOOOOOOOOOOOOOOOOL! [Game_Unknown | Tempo: [12:34]] -- PLACAR: Team A 1 x 0 Team B",
        "GOOOOOOOOOOOOOOOOL! [Game_Unknown | Tempo: [12:34]] -- PLACAR: Team A 1 x 1 Team B",
    ]
    assert (
        collect_messages(feeds.shot_alerts)[1]
        == "[ALERTA | Unknown_Game | Tempo: [12:34]] Finalização do time 'Team B'!"
    )
    assert collect_messages(feeds.card_alerts) == [
        "[AVISO | Unknown_Game | Tempo: [12:34]] Cartão aplicado para 'Unknown'!"
    ]
    assert collect_messages(feeds.pass_commentary) == [
        "[12:34] Jogador Zé 100% tocou a bola para Unknown"
    ]
