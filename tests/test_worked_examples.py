"""Report tests on small synthetic datasets, with expected results calculated by hand from each report's spec."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    AWAY,
    HOME,
    START,
    event,
    to_event_payload,
    create_events_df,
    frame,
    goal,
    item,
    make_location,
    record,
    create_records_df,
    values,
)
from tests.pressure_model import attack
from touchline.jobs import season
from touchline.jobs.deliveries import parse_keyed_documents
from touchline.operators import (
    clubs,
    codec,
    feeds,
    network,
    players,
    possession,
    quality,
    reports,
    territory,
)
from touchline.operators.corrections import redelivery_corrections
from touchline.operators.identification import identify_unnamed_matches
from touchline.operators.lag import consumer_lag
from touchline.schemas import COMMITS_SCHEMA, DOCUMENTS_SCHEMA, FIXTURES_SCHEMA


def rows(df):
    return values(df, *df.columns)


def player_fields(player, receiver=None):
    return {
        "from_player": player and item(player),
        "to_player": receiver and item(receiver),
    }


def at(seconds, x=0.8):
    return {
        "start_loc": make_location(seconds, x),
        "end_loc": make_location(seconds and seconds + 1),
    }


def create_fixtures_df(spark, *pairings):
    """Create competition 1 fixtures from ``(match, home club, away club)`` tuples, duplicating each row."""
    fixture_rows = [
        dict(
            zip(("match_id", "home_club_id", "away_club_id"), pairing), competition_id=1
        )
        for pairing in pairings
    ]
    return frame(spark, fixture_rows * 2, FIXTURES_SCHEMA)


def create_documents_df(spark, *deliveries):
    """Create documents from ``(id, match, day, data)`` tuples, duplicating each row."""
    document_rows = [
        dict(
            document_id=doc_id,
            match_id=match_id,
            delivered_at=START + timedelta(days=day),
            body=json.dumps({"data": data}),
        )
        for doc_id, match_id, day, data in deliveries
    ]
    return frame(spark, document_rows * 2, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def match(spark):
    """Return a match in which the home team presses, scores on its tenth action, gets a card and concedes twice.

    The last goal has the home team's name but a different team ID.
    """
    misnamed_team = {"id": "X", "name": "Team A"}
    later_events = [
        event("CARD"),
        event(None),
        goal(AWAY, x=0.1),
        goal(misnamed_team, x=0.5),
        event("SHOT"),
    ]
    return create_events_df(spark, [*attack(9), goal(**at(59.5)), *later_events])


def test_match_report_groups_by_team_name(match):
    assert rows(reports.match_report(match)) == [
        ("M", "Team A", 13, 9, 0, 3, 2, 1, 11, 1, 11 / 12),
        ("M", "Team B", 1, 0, 0, 1, 1, 0, 1, 0, 1 / 12),
    ]


def test_timeline_orders_pressure_alert_before_triggering_goal(match):
    assert [row[1:] for row in rows(reports.match_timeline(match))] == [
        (1, 10, "pressure", "Team A", "[01:00]", 0, 0),
        (2, 10, "goal", "Team A", "[01:00]", 1, 0),
        (3, 11, "card", "Team A", "[00:00]", 1, 0),
        (4, 13, "goal", "Team B", "[00:00]", 1, 1),
        (5, 14, "goal", "Team A", "[00:00]", 1, 2),
        (6, 15, "shot", "Team A", "[00:00]", 1, 2),
    ]


def test_goal_is_attributed_to_preceding_game_state(match):
    assert [row[1:] for row in rows(reports.game_state_splits(match))] == [
        ("away", "level", 1, 0, 1, 1, 0, 0),
        ("away", "trailing", 1, 0, 1, 1, 0, 0),
        ("home", "leading", 1, 0, 0, 0, 1, 0),
        ("home", "level", 10, 9, 1, 1, 0, 1),
        ("home", "trailing", 1, 0, 1, 0, 0, 0),
    ]


def test_momentum_uses_five_minute_window_and_fills_gaps(spark):
    boundary_events = [
        event(**at(seconds)) for seconds in (0, 59.9, 300, -1, 10_800, None)
    ]
    other_events = [event(team=AWAY, **at(60, 0.2)), event(**at(999, 0.5))]
    momentum = [
        row[1:]
        for row in rows(
            reports.attack_momentum(
                create_events_df(spark, boundary_events + other_events)
            )
        )
    ]
    assert momentum == [
        (0, 2, 0, 2),
        (1, 0, 1, 1),
        (2, 0, 0, 1),
        (3, 0, 0, 1),
        (4, 0, 0, 1),
        (5, 1, 0, 0),
    ]


def test_insight_digest_counts_total_and_distinct_insights(spark):
    clocks = ["[02:00]", "[01:00]", "[01:00]", None]
    payloads = [
        json.dumps({"insight": "high", "tempoRegulamentar": clock}) for clock in clocks
    ]
    payloads += ['{"matchId": "M"}', "null"]
    records_df = create_records_df(
        spark, [record(offset, payload) for offset, payload in enumerate(payloads)]
    )
    digest_df = reports.insight_digest(
        codec.filter_readable(codec.decode_insights(records_df))
    )
    assert rows(digest_df) == [
        ("Game_Unknown", "Unknown", "high", 4, 2, "[02:00]", None)
    ]


def test_possession_chain_ends_on_period_change_but_not_on_shot_or_foul(spark):
    events = [
        event(**at(10, 0.5)),
        goal(),
        event("FOUL", AWAY),
        event("CARRY", **at(4)),
    ]
    events.append(event(period_no=2, **at(None)))
    assert [
        row[1:]
        for row in rows(possession.possession_chains(create_events_df(spark, events)))
    ] == [
        (1, "Team A", 1, 1, 4, 3, 1, 1, 1, 2, -5.0),
        (2, "Team A", 2, 5, 5, 1, 1, 0, 0, 0, None),
    ]


def test_last_pass_is_assist_only_if_received_by_scorer(spark):
    assisted = [
        event(**player_fields("x", "a")),
        event("SHOT"),
        event(**player_fields("a", "b")),
        event(x=None, **player_fields("b", "c")),
    ]
    assisted += [event("CARRY", **player_fields("c")), goal(**player_fields("c"))]
    unassisted = [
        event(**player_fields("a", "c")),
        event(**player_fields("c", "b")),
        goal(**player_fields("c")),
        event(team=AWAY),
        goal(),
    ]
    assert [
        row[:1] + row[3:]
        for row in rows(
            possession.goal_buildups(create_events_df(spark, assisted + unassisted))
        )
    ] == [
        (6, "c", "b", 2, 1, 3),
        (9, "c", None, 2, 0, 2),
        (11, None, None, 0, 0, 0),
    ]


def test_counter_attack_one_minute_limit_is_inclusive(spark):
    def make_recovery(seconds):
        return event("RECOVERY", **at(seconds))

    qualifying = [
        make_recovery(0),
        make_recovery(10),
        event(),
        event("DUEL", AWAY),
        goal(**at(70)),
        event("SHOT", **at(70)),
    ]
    non_qualifying = [
        make_recovery(100),
        goal(**at(160.01)),
        make_recovery(200),
        event(team=AWAY),
        goal(**at(201)),
    ]
    events_df = create_events_df(
        spark, [*qualifying, *non_qualifying, make_recovery(300), goal(**at(299))]
    )
    assert rows(possession.counter_attacks(events_df)) == [
        (5, 2, "M", "Team A", 1, 60.0, True)
    ]


def test_alert_outcome_windows_can_overlap(spark):
    events = [
        *attack(10),
        event("SHOT"),
        goal(),
        *attack(8),
        event(x=0.5),
        event(team=AWAY),
        goal(),
    ]
    assert rows(possession.alert_outcomes(create_events_df(spark, events))) == [
        (10, "M", "Team A", 12, 2, 1, 11, "goal"),
        (20, "M", "Team A", 2, 0, 0, None, "none"),
    ]


def test_league_table_ranks_ties_equally_and_zero_fills_clubs_without_matches(spark):
    fixtures_df = create_fixtures_df(
        spark, ("a", 1, 3), ("b", 3, 2), ("c", 1, 2), ("unplayed", 4, 1)
    )
    fixture_events = [goal(match_id="a"), goal(AWAY, match_id="b"), event(match_id="c")]
    events_df = create_events_df(spark, [*fixture_events, goal(match_id="A")])
    assert [row[1:] for row in rows(clubs.league_table(events_df, fixtures_df))] == [
        (1, 2, 1, 1, 0, 1, 0, 4, 1),
        (2, 2, 1, 1, 0, 1, 0, 4, 1),
        (3, 2, 0, 0, 2, 0, 2, 0, 4),
        (4, 0, 0, 0, 0, 0, 0, 0, 3),
    ]


def test_top_scorers_includes_ties_for_tenth_place(spark):
    goals_by_player = dict.fromkeys("abcdefghi", 3) | dict.fromkeys("jkl", 2) | {"m": 1}
    shots = [
        goal(**player_fields(player))
        for player, goals in goals_by_player.items()
        for _ in range(goals)
    ]
    shots += [
        event("SHOT", **player_fields("l")),
        event("SHOT", **player_fields("n")),
        *[goal(), goal(match_id=None, **player_fields("m"))] * 5,
    ]
    scorers_df = clubs.top_scorers(
        create_events_df(spark, shots), create_fixtures_df(spark, ("M", 1, 2))
    )
    assert [row[1:] for row in rows(scorers_df)] == [
        *[(player, 3, 3, 1.0, 1) for player in "abcdefghi"],
        *[(player, 2, 2, 1.0, 10) for player in "jk"],
        ("l", 2, 3, 2 / 3, 10),
    ]


def test_pressure_profile_counts_opponent_alerts_as_conceded(spark):
    events = [
        *attack(21, match_id="a"),
        event(x=0.5, match_id="b"),
        event("CARD", match_id="c"),
    ]
    fixtures_df = create_fixtures_df(spark, ("a", 1, 2), ("b", 2, 1), ("c", 1, 3))
    profile_df = clubs.club_pressure_profile(
        create_events_df(spark, events), fixtures_df
    )
    assert rows(profile_df) == [(1, 1, 2, 21, 2, 0, 1.0), (1, 2, 2, 0, 0, 2, 0.0)]


def test_player_totals_uses_most_frequent_name_with_lexicographic_tiebreak(spark):
    def make_player(name):
        return {"id": "p", "name": name}

    events = [
        event(from_player=make_player("b"), to_player=make_player("Z")),
        goal(from_player=make_player(None), match_id=None),
    ]
    events.append(
        event(
            "CARD",
            from_player=make_player(None),
            to_player={"id": "q", "name": None},
            match_id="N",
        )
    )
    events.append(event(None, **player_fields("r")))
    assert rows(players.player_totals(create_events_df(spark, events))) == [
        ("p", "Z", 2, 1, 1, 0, 1, 1, 1),
        ("q", None, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_card_history_deduplicates_resent_cards(spark):
    def make_card(match_id, index, **columns):
        return event(
            "CARD",
            match_id=match_id,
            event_index=index,
            **player_fields("p"),
            **columns,
        )

    cards = [
        make_card("a", 1),
        make_card("a", 1),
        make_card("b", 1, subtypes=[item("RED")]),
        make_card("a", 2),
        make_card(None, 3),
    ]
    assert [
        row[:1] + row[4:]
        for row in rows(players.player_card_history(create_events_df(spark, cards)))
    ] == [
        (1, 1, 1, False, False),
        (3, 2, 1, True, True),
        (4, 3, 2, False, True),
    ]


def test_pass_network_counts_both_directions(spark):
    passes = [
        event(**player_fields(*pair)) for pair in ("ab", "ab", "ba", "ac", "aa", "a")
    ]
    passes.append(event(match_id=None, **player_fields("a", "b")))
    assert rows(network.pass_network(create_events_df(spark, passes))) == [
        ("a", "b", 3, 1, 1, 0.75),
        ("a", "c", 1, 1, 0, 0.25),
        ("b", "a", 1, 1, 3, 1.0),
    ]


def test_pagerank_redistributes_dangling_node_rank_uniformly(spark):
    # The passer's score s converges to the fixed point s = 0.15 / 2 + 0.85 * (1 - s) / 2.
    ranks = rows(
        network.pass_network_rank(
            create_events_df(spark, [event(**player_fields("a", "b"))] * 2)
        )
    )
    assert ranks == [
        ("a", pytest.approx(20 / 57), 2, 0),
        ("b", pytest.approx(37 / 57), 0, 2),
    ]


def test_heatmap_normalizes_attack_direction_and_includes_pitch_boundaries(spark):
    corner_cell_events = [
        goal(start_loc=make_location(x=1, y=1)),
        event("SHOT", AWAY, start_loc=make_location(x=0, y=0)),
    ]
    other_events = [event(x=0.5, period_no=2), event(x=1.01), event(period_no=3)]
    cells = rows(
        territory.action_heatmap(
            create_events_df(spark, corner_cell_events + other_events)
        )
    )
    assert len(cells) == 96 and [cell for cell in cells if cell[2]] == [
        (5, 3, 1, 0, 0, None),
        (11, 7, 2, 2, 1, 0.5),
    ]


def test_expected_threat_propagates_through_successful_moves_and_credits_players(spark):
    # Box threat b and centre threat c satisfy b = (1 + c) / 2 and c = b / 2.
    # After ten iterations the relative error is 1/4^5.
    backward_carry = event("CARRY", x=0.95, **player_fields("q"))
    forward_pass = event(x=0.5, end_loc=make_location(x=0.95), **player_fields("p"))
    events_df = create_events_df(
        spark, [backward_carry, forward_pass, goal(x=0.95), forward_pass]
    )
    centre_threat = pytest.approx((1 - 4**-5) / 3)
    grid = [cell for cell in rows(territory.expected_threat_grid(events_df)) if cell[2]]
    assert grid == [
        (6, 4, 2, 0, 1, centre_threat),
        (11, 4, 2, 1, 1, pytest.approx(2 * centre_threat.expected)),
    ]
    assert rows(territory.player_threat_added(events_df)) == [
        ("p", 1, centre_threat, 0, 0),
        ("q", 1, 0, 0, centre_threat),
    ]


def test_quality_report_counts_each_defect_type(spark):
    events = [
        event(ms=5),
        event(None, None, ms=4),
        event(team={"id": "FIFATMA", "name": None}, period_no=0, ms=5),
    ]
    events += [event(x=None, end_loc=None, ms=6), event("CARD", x=None, ms=6)]
    events += [event(x=float("nan"), ms=5), event(x=1, ms=6)]
    assert rows(quality.event_quality_report(create_events_df(spark, events))) == [
        ("M", 7, 1, 2, 1, 1, 1, 1, 1, 2)
    ]


def test_topic_health_groups_by_utc_date_and_measures_bytes(spark):
    midnight = START + timedelta(minutes=1)
    records = [
        record(1, "{}", "b"),
        record(2, "é", "B"),
        record(3, "null", None),
        record(4, None, None, midnight),
    ]
    assert rows(quality.topic_health(create_records_df(spark, records))) == [
        (0, date(2025, 9, 1), 3, 1, 1, 1, 8, 2, "B", 1),
        (0, date(2025, 9, 2), 1, 1, 1, 0, 0, 0, None, 0),
    ]


def test_missing_event_ranges_start_at_index_one(spark):
    events = [
        *(event(None, event_index=index) for index in (7, 3, 3, 0, -2, 5)),
        event(match_id=None, event_index=9),
    ]
    gaps_df = quality.missing_event_ranges(create_events_df(spark, events))
    assert rows(gaps_df) == [("M", 1, 2, 2), ("M", 4, 4, 1), ("M", 6, 6, 1)]


def test_retried_first_event_does_not_start_new_publication(spark):
    events = [
        goal(event_index=9),
        event(ms=1),
        event(ms=1),
        goal(AWAY, event_index=2),
        event(ms=2),
        event(None, ms=1),
    ]
    assert rows(quality.split_reused_match_ids(create_events_df(spark, events))) == [
        ("M", 1, 1, 1, 1, 1, 0),
        ("M", 2, 2, 4, 3, 0, 1),
        ("M", 3, 5, 6, 2, 0, 0),
    ]


def test_detects_result_changed_by_duplicate_goal(spark):
    events = [
        goal(),
        goal(ms=5),
        goal(AWAY),
        event(None),
        event(x=float("nan")),
        event(x=float("nan")),
    ]
    assert rows(quality.score_without_resends(create_events_df(spark, events))) == [
        ("M", 3, 2, 2, 1, 1, 1, True)
    ]


def test_normalize_subtypes_preserves_shape_order_and_nulls(spark):
    raw_subtypes = [
        {"id": 30, "name": "GOAL"},
        [None, item("A")],
        [],
        None,
        "corrupted on purpose",
    ]
    records_df = create_records_df(
        spark,
        [
            record(offset, json.dumps({"subtypes": subtypes}))
            for offset, subtypes in enumerate(raw_subtypes)
        ],
    )
    assert [row[1:] for row in rows(codec.normalize_subtypes(records_df))] == [
        (0, 1, "object", 1, "30", "GOAL"),
        (1, 1, "list", 2, None, None),
        (1, 2, "list", 2, "A", "A"),
        (2, 0, "list", 0, None, None),
        (3, 0, "none", None, None, None),
    ]


def test_standardize_insights_reserializes_and_rekeys_by_match_id(spark):
    payloads = [
        json.dumps({"insight": 'é "\x1f\n', "other": 1, "matchId": 7}),
        "null",
        "corrupted on purpose",
    ]
    expected_json = '{"matchId":"7","team":null,"insight":"é \\"\\u001F\\n","tempoRegulamentar":null}'
    records_df = create_records_df(
        spark, [record(offset, payload) for offset, payload in enumerate(payloads)]
    )
    assert rows(codec.standardize_insights(records_df)) == [
        (0, "7", expected_json),
        (1, None, None),
    ]


def test_default_identifiers_fills_only_nulls(spark):
    empty_id_event = event(team=item(""), match_id="", event_type=item(None))
    events_df = create_events_df(
        spark, [event(None, None, match_id=None), empty_id_event]
    )
    expected = [
        (1, "Game_Unknown", "Unknown_Game", 1, 1, None, "Unknown"),
        (2, "", "", 1, 1, None, ""),
    ]
    assert (
        rows(feeds.default_identifiers(events_df)) == expected
        and rows(feeds.typed_events(events_df)) == expected[1:]
    )


def test_consumer_lag_counts_records_not_offsets_since_latest_commit(spark):
    previous_day = START - timedelta(days=1)
    records = [
        record(10, None),
        record(50, ""),
        record(90, "", sent=previous_day),
        record(5, "", partition=1),
    ]
    committed_offsets = [
        ("g", 0, 91),
        ("g", 0, 50),
        ("g", 7, 3),
        ("h", 0, 91),
        ("h", 1, 9),
        ("h", 1, None),
    ]
    columns = ("group_id", "partition_no", "next_offset")
    commits = [
        dict(zip(columns, row), commit_id=commit_id, topic="t")
        for commit_id, row in enumerate(committed_offsets)
    ]
    lag_df = consumer_lag(
        frame(spark, commits, COMMITS_SCHEMA),
        create_records_df(spark, records).withColumn("topic", lit("t")),
    )
    assert sorted(
        tuple(row.values()) for row in lag_df.drop("topic").toArrow().to_pylist()
    ) == [
        ("g", 0, 50, 90, 2, previous_day),
        ("g", 1, None, 5, 1, START),
        ("g", 7, 3, None, 0, None),
        ("h", 0, 91, 90, 0, None),
        ("h", 1, None, 5, 1, START),
    ]


def test_identifies_unnamed_match_by_player_majority_vote(spark):
    named_events = [event(**player_fields(player)) for player in "abc"] + [
        event(team=AWAY, **player_fields(player)) for player in "ccd"
    ]
    unnamed_events = [
        event(team=team, match_id="Game_3", **player_fields(player))
        for team, player in zip([HOME] * 4 + [None], "aacdb")
    ]
    events_df = create_events_df(
        spark,
        [
            *named_events,
            *unnamed_events,
            event(match_id="Game_3", ms=1, **player_fields("new")),
            event(match_id=None),
        ],
    )
    assert rows(
        identify_unnamed_matches(
            events_df, create_fixtures_df(spark, ("M", 1, 2), ("return leg", 2, 1))
        )
    ) == [
        ("Game_3", 1, 2, 2, 1, 1, 1, "return leg"),
        ("Game_3", 2, None, 0, None, 0, 0, None),
    ]


def test_redelivery_corrections_report_reassigned_goal(spark):
    goal_payload = {
        "index": 1,
        "team": HOME,
        "type": item("SHOT"),
        "subtypes": item("GOAL"),
    }
    documents_df = create_documents_df(
        spark,
        (9, "M", 0, [goal_payload, {}, {}]),
        (1, "M", 1, [None, goal_payload | {"team": AWAY}, {"note": 1}, {"index": 2}]),
        (2, "M", 1, [goal_payload | {"team": AWAY}, {"index": "2"}, {"index": 0}]),
        (3, "M", 2, ["corrupted on purpose"]),
        *[(doc_id, None, doc_id, [{"index": doc_id}]) for doc_id in (4, 5)],
    )
    corrections_df = redelivery_corrections(parse_keyed_documents(documents_df)).drop(
        "old_value", "new_value"
    )
    assert rows(corrections_df) == [
        (1, 0, 2, "M", 9, "removed", 0, 0),
        (1, 1, 1, "M", 9, "changed", -1, 1),
        (1, 2, 1, "M", 9, "added", 0, 0),
    ]


def test_season_archive_deduplicates_across_sources_and_reruns(spark, tmp_path):
    goal_event = goal(**player_fields("p"))
    events_df = create_events_df(spark, [goal_event, event(None), event(match_id=None)])
    goal_json = json.dumps(to_event_payload(goal_event))
    records_df = create_records_df(
        spark,
        [
            record(1, goal_json),
            record(2, goal_json, "Game_3"),
            record(3, "corrupted on purpose"),
        ],
    )
    outdated = [to_event_payload(event())]
    latest = [to_event_payload(goal_event), None, to_event_payload(event(team=None))]
    documents_df = create_documents_df(
        spark, (1, "M", 0, outdated), (2, "M", 0, latest), (3, None, 0, outdated)
    )
    fixtures_df = create_fixtures_df(spark, ("M", 1, 2), ("unplayed", 2, 1))
    for _ in range(2):
        season.build_season_archive(
            events_df, records_df, documents_df, fixtures_df, str(tmp_path)
        )

    def read_table(name):
        return season.read_season_table(spark, str(tmp_path), name)

    assert rows(season.fixture_totals(read_table("events"), fixtures_df)) == [
        ("M", "away", 1, 2, 1, 0, 0, 0, 0),
        ("M", "home", 1, 1, 1, 2, 1, 1, 1),
        ("unplayed", "away", 1, 1, 0, 0, 0, 0, 0),
        ("unplayed", "home", 1, 2, 0, 0, 0, 0, 0),
    ]
    assert values(read_table("set_aside"), "match_id", "source") == [
        (None, "log"),
        ("Game_3", "topic"),
    ]
    assert values(read_table("corrupt_records"), "corrupt_record") == [
        ("corrupted on purpose",)
    ]
    assert values(read_table("rejected_documents"), "status", "body") == [
        ("unnamed", json.dumps({"data": outdated}))
    ]
