"""Tests for Elo ratings when clubs span competitions or the data is too large for one task."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.builders import AWAY, START, event, create_events_df, frame, goal
from touchline.operators.ratings import club_strength_ratings
from touchline.schemas import FIXTURES_SCHEMA
from touchline.session import SLICE_ROWS_KEY


@pytest.mark.parametrize("slice_rows", [70, 10**6])
def test_ratings_match_sequential_elo(spark, configure, slice_rows):
    configure({SLICE_ROWS_KEY: slice_rows})
    rng, games = random.Random(0), []
    for i in range(150):
        # Consecutive competitions share one club; the last is disconnected from the rest.
        competition = rng.choice([0, 1, 2, 3, 4, 9])
        home, away = rng.sample(range(3 * competition, 3 * competition + 4), 2)
        kickoff = START + timedelta(days=rng.randrange(9))
        games.append((kickoff, f"M{i}", competition, home, away, rng.randrange(3)))

    history = defaultdict(lambda: [1500.0])
    for _, _, _, home, away, half_points in sorted(games):
        delta = 20 * (
            half_points / 2
            - 1 / (1 + 10 ** ((history[away][-1] - history[home][-1]) / 400))
        )
        history[home].append(history[home][-1] + delta)
        history[away].append(history[away][-1] - delta)

    columns = (
        "kickoff_at",
        "match_id",
        "competition_id",
        "home_club_id",
        "away_club_id",
    )
    fixtures = frame(
        spark,
        [dict(zip(columns, game, strict=False)) for game in games],
        FIXTURES_SCHEMA,
    )
    events = create_events_df(
        spark,
        [
            (goal(AWAY), event(), goal())[game[-1]] | {"match_id": game[1]}
            for game in games
        ],
    )
    actual = {
        row.club_id: row[1:]
        for row in club_strength_ratings(events, fixtures).collect()
    }
    assert actual == {
        club: pytest.approx((len(ratings) - 1, ratings[-1], max(ratings)), rel=1e-12)
        for club, ratings in history.items()
    }
