"""Model tests using held-out data, brute-force references and synthetic patterns."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.builders import (
    AWAY,
    HOME,
    event,
    create_events_df,
    goal,
    make_location,
    values,
)
from touchline.models import patterns, similarity
from touchline.models.expected_goals import (
    fit_expected_goals,
    rate_shots,
    build_shot_features,
)
from touchline.models.training import HOLDOUT_FROM
from touchline.models.win_probability import predict_win_probabilities
from touchline.plans.pressure_sql import PRESSURE_STREAKS
from touchline.plans.shared_sql import EVENTS


@pytest.fixture(scope="module")
def season(data_root):
    return f"{data_root}/sf0.1"


def gains(
    rows: pd.DataFrame, label_col: str, label_probs: np.ndarray
) -> tuple[float, float]:
    """Return the relative log loss reduction over the training class priors, as (train, test)."""
    baseline = rows[label_col].map(
        rows.loc[~rows.is_test, label_col].value_counts(normalize=True)
    )
    losses = pd.DataFrame({"model": np.log(label_probs), "baseline": np.log(baseline)})
    losses = losses.groupby(rows.is_test).mean()
    return tuple(1 - losses.model / losses.baseline)


def test_saved_model_scores_new_shots_without_holdout_leakage(spark, tmp_path):
    near = {"start_loc": make_location(x=0.95)}
    far = {"start_loc": make_location(x=0.6)}
    holdout = {"published_at": HOLDOUT_FROM}
    shots = [goal(**near), event("SHOT", **far)] * 20 + [
        goal(**far, **holdout),
        event("SHOT", **near, **holdout),
    ] * 200
    fit_expected_goals(build_shot_features(create_events_df(spark, shots))).save(
        f"{tmp_path}/model"
    )
    new_shots = build_shot_features(
        create_events_df(
            spark, [event("SHOT", AWAY, x=0.05), event("SHOT", x=0.4, period_no=2)]
        )
    )
    near_shot, far_shot = values(
        rate_shots(new_shots, PipelineModel.load(f"{tmp_path}/model")),
        "distance_m",
        "xg",
    )
    assert (near_shot[0], far_shot[0]) == pytest.approx((5.25, 42))
    assert near_shot[1] > 0.9 and far_shot[1] < 0.1


def test_win_probabilities_do_not_leak_future_events(spark):
    early_goals = [
        goal(match_id=match_id, end_loc=make_location(899.9)) for match_id in "AB"
    ]
    other_goals = [
        goal(AWAY, match_id="B", end_loc=make_location(time))
        for time in (900.0, None, -1.0)
    ]
    states = predict_win_probabilities(
        create_events_df(spark, early_goals + other_goals)
    ).where("match_minute = 15")
    match_a, match_b = values(
        states, "match_id", "result", "goals_home", "goals_away", "p_home", "p_away"
    )
    assert (match_a[1], match_b[1]) == ("home", "away")
    assert match_a[2:] == match_b[2:] and match_a[2:4] == (1, 0)


def check_neighbour_precision(
    profiles: pd.DataFrame, neighbours: pd.DataFrame
) -> float:
    """Validate ``neighbours`` against brute-force cosine similarity and return its precision@5."""
    vectors = np.stack(profiles.profile)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -1)
    player_idx, neighbour_idx = (
        pd.Index(profiles.player_id).get_indexer(neighbours[name])
        for name in ("player_id", "similar_id")
    )
    k = min(5, len(profiles) - 1)
    ranked = neighbours.sort_values(
        ["player_id", "similarity", "similar_id"], ascending=[True, False, True]
    )
    assert list(ranked.place) == list(range(1, k + 1)) * len(profiles)
    assert not neighbours.duplicated(["player_id", "similar_id"]).any()
    assert np.allclose(
        neighbours.similarity, cosines[player_idx, neighbour_idx], atol=1e-6
    )
    return (
        neighbours.similarity >= np.sort(cosines, axis=1)[player_idx, -k] - 1e-6
    ).mean()


@pytest.mark.parametrize("count", [3, 1_500])
def test_similar_players_with_duplicate_profiles_and_multiple_blocks(
    spark, monkeypatch, count
):
    monkeypatch.setattr(similarity, "_BLOCK_ROWS", 100)
    counts = np.random.default_rng(0).poisson(0.5, (count, 96)).astype(float)
    counts[::3] = counts[0]
    profiles = pd.DataFrame(
        {"player_id": [f"P{i}" for i in range(count)], "profile": counts.tolist()}
    )
    neighbours = similarity.find_similar_players(
        spark.createDataFrame(profiles)
    ).toPandas()
    assert check_neighbour_precision(profiles, neighbours) >= 0.9


def test_injected_pattern_is_discovered_and_generalises_to_holdout(spark):
    rng, events = random.Random(0), []
    wing_run = [
        event("CARRY", start_loc=make_location(x=0.75, y=0.05)),
        event(start_loc=make_location(x=0.95, y=0.05)),
    ]
    for day in range(-20, 10):
        for _ in range(10):
            events += [
                rng.choice([event(x=0.5), event(team=AWAY), wing_run[1]])
                for _ in range(8)
            ]
            events += [*wing_run, event("SHOT", HOME, x=0.9)]
        events[-110:] = [
            row | {"published_at": HOLDOUT_FROM + timedelta(days=day)}
            for row in events[-110:]
        ]
    discovered = (
        patterns.discover_patterns(create_events_df(spark, events))
        .toPandas()
        .set_index("pattern")
    )
    injected = discovered.loc["CARRY@attack-wing > PASS@box-wing"]
    assert (injected.occurrences, injected.shots, injected.test_shots) == (
        200,
        200,
        100,
    )
    assert (injected.lift, injected.test_lift) == pytest.approx((11, 11))
    assert discovered.index.str.endswith("PASS@box-wing").all()
