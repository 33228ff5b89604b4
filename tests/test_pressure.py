"""Tests for batch pressure detection."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import create_events_df, make_location, values
from tests.pressure_model import (
    attack,
    case_alerts,
    case_events,
    generate_random_matches,
    expected_streaks,
)
from touchline.operators.pressure import (
    pressure_alerts,
    pressure_streaks,
    pressure_windows,
    rule_sweep,
)
from touchline.operators.pressure.recurrence import assign_windows_and_streaks
from touchline.rules import MATCH_TIME_RULE, PressureRule
from touchline.session import SLICE_ROWS_KEY

ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize("slice_rows", [1, 3, 10**6])
def test_rule_boundary_conditions(spark, configure, slice_rows):
    configure({SLICE_ROWS_KEY: slice_rows})
    assert (
        values(
            pressure_alerts(create_events_df(spark, case_events())), "match_id", "seq"
        )
        == case_alerts()
    )


@pytest.mark.parametrize(
    ("slice_rows", "batch_rows"), [(10**6, 10_000), (10**6, 7), (4, 10_000), (60, 13)]
)
def test_streaks_match_brute_force_across_slice_and_batch_sizes(
    spark, configure, slice_rows, batch_rows
):
    configure({SLICE_ROWS_KEY: slice_rows, ARROW_BATCH_ROWS: batch_rows})
    events = generate_random_matches(seed=slice_rows + batch_rows, length=240)
    actual = pressure_streaks(create_events_df(spark, events))
    assert values(
        actual, "seq", "window_seq", "streak_seq", "streak_pos"
    ) == expected_streaks(events)


def test_rule_sweep_matches_individual_runs(spark, configure):
    configure({SLICE_ROWS_KEY: 30, ARROW_BATCH_ROWS: 50})
    events = generate_random_matches(seed=3, length=120)
    expected = [
        (
            window_ms or -1,
            threshold,
            sum(
                pos % threshold == 0 for *_, pos in expected_streaks(events, window_ms)
            ),
        )
        for window_ms in (None, 2_000, 30_000)
        for threshold in (1, 7, 500)
    ]
    sweep = rule_sweep(
        create_events_df(spark, events), (2_000, 30_000, None), (1, 7, 500)
    )
    assert values(sweep, "window_ms", "min_actions", "alerts") == expected


def test_all_rule_settings_are_applied(spark):
    rule = PressureRule(
        500, 2, low_x=0.1, high_x=0.9, home_team="Reds", action_types=("DUEL",)
    )
    reds = {"kind": "DUEL", "team": {"id": "R", "name": "Reds"}}
    events = (
        attack(2, x=0.8, **reds)
        + attack(1, 0, x=0.9, **reds)
        + attack(2, 501, x=0.9, **reds)
        + attack(2, x=0.05)
    )
    assert values(
        pressure_alerts(create_events_df(spark, events), rule), "seq", "team"
    ) == [(5, "Reds")]


def test_elapsed_time_is_truncated_towards_zero(spark):
    events = attack() + attack(ms=1.9) + attack(ms=-1.9) + attack(ms=10_000.5)
    windows = pressure_windows(create_events_df(spark, events))
    assert values(windows, "seq", "window_seq", "elapsed_ms") == [
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, -1),
        (4, 4, 0),
    ]


@pytest.mark.parametrize(
    ("end_time", "alerts"), [(150.0004, 1), (150.0006, 0), (1e16, 1)]
)
def test_match_time_falls_back_to_end_time_then_zero(spark, end_time, alerts):
    last_action = attack(
        ms=10**7,
        start_loc=make_location(float("nan"), 0.8),
        end_loc=make_location(end_time),
    )
    assert (
        pressure_alerts(
            create_events_df(spark, attack(9) + last_action), MATCH_TIME_RULE
        ).count()
        == alerts
    )


@pytest.mark.parametrize("settings", [{"min_actions": 0}, {"window_ms": -1}])
def test_invalid_rule_is_rejected(settings):
    with pytest.raises(ValueError):
        PressureRule(**settings)


@given(st.lists(st.integers(-30, 30), min_size=1, max_size=60), st.integers(0, 12))
def test_first_event_after_window_expiry_starts_new_window(timestamps, window_length):
    expected = [0]
    for index, timestamp in enumerate(timestamps[1:], start=1):
        expected.append(
            index
            if timestamp > timestamps[expected[-1]] + window_length
            else expected[-1]
        )
    ones = np.ones(len(timestamps), np.int64)
    actual = assign_windows_and_streaks(
        np.arange(len(timestamps)) == 0,
        ones,
        np.array(timestamps),
        ones,
        ones == 0,
        window_length,
    )
    assert actual.opener.tolist() == expected
