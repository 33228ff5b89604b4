"""Brute-force reference implementation of the pressure rule, with synthetic test inputs."""

import random
from datetime import timedelta
from itertools import groupby

from tests.builders import AWAY, HOME, event, numbered


def attack(count: int = 1, ms: float = 0, **overrides) -> list[dict]:
    return [event(ms=ms, **overrides)] * count


MIDFIELD = attack(x=0.5)

# Case name -> (events, 1-based positions of the events that trigger an alert).
CASES = {
    "below the threshold": (attack(9), []),
    "at the threshold": (attack(10), [10]),
    "the count restarts after an alert": (attack(25), [10, 20]),
    "leaving the zone resets": (attack(9) + MIDFIELD + attack(9), []),
    "the opponent's midfield action resets": (
        attack(9) + attack(team=AWAY, x=0.5) + attack(),
        [],
    ),
    "a new team starts at one": (attack(9) + attack(10, team=AWAY, x=0.2), [19]),
    "other types are invisible": (
        attack(9) + attack(kind="RECOVERY", team=AWAY, x=0.5) + attack(),
        [11],
    ),
    "actions without a place are invisible": (
        attack(9) + attack(x=None) + attack(),
        [11],
    ),
    "the window includes its end": (attack(9) + attack(ms=10_000), [10]),
    "a microsecond later it has expired": (attack(9) + attack(ms=10_000.001), []),
    "a reset keeps the window": (
        attack() + MIDFIELD + attack(5, 9_000) + attack(5, 11_000),
        [],
    ),
    "an alert keeps the window": (
        attack(10) + attack(5, 9_000) + attack(5, 11_000),
        [10],
    ),
    "the high limit is in the zone": (attack(10, x=0.67), [10]),
    "ends swap, and the low limit is in the zone": (
        attack(10, x=0.33, period_no=2),
        [10],
    ),
    "extra time has no zone": (attack(10, period_no=3), []),
    "half-time resets nothing": (attack(5) + attack(5, x=0.2, period_no=2), [10]),
    "an unknown team attacks like the away side": (attack(10, team=None, x=0.2), [10]),
    "a window is not a session": ([event(ms=2_000 * step) for step in range(20)], []),
    "a window is not aligned": (attack() + attack(5, 15_000) + attack(5, 24_000), [11]),
    "beyond the goal line is in the zone": (attack(10, x=1.02), [10]),
    "NaN is not": (attack(9) + attack(x=float("nan")) + attack(), []),
    "a late action joins the window": (attack(9) + attack(ms=-(10**8)), [10]),
}


def case_events() -> list[dict]:
    """Return the events of all cases, one match per case, with ``seq`` starting at 1 in each."""
    return [
        row | {"match_id": name}
        for name, (events, _) in CASES.items()
        for row in numbered(events)
    ]


def case_alerts() -> list[tuple[str, int]]:
    return sorted((name, seq) for name, (_, alerts) in CASES.items() for seq in alerts)


def generate_random_matches(seed: int, length: int) -> list[dict]:
    """Generate one match per combination of turnover rate, interruption rate, out-of-order rate and event interval."""
    rng, events = random.Random(seed), []
    scenarios = [
        (a, b, c, d)
        for a in (0, 0.02, 0.3)
        for b in (0, 0.05, 0.9)
        for c in (0, 0.1)
        for d in (0, 150, 1_700)
    ]
    for scenario in scenarios:
        turnover_rate, interruption_rate, out_of_order_rate, interval_ms = scenario
        team, ms = HOME, 0
        for _ in range(length):
            if rng.random() < turnover_rate:
                team = AWAY if team == HOME else HOME
            ms += rng.randint(0, 2) * interval_ms
            skew_ms = (
                rng.choice([-40_000, -3_000, 10_000, 25_000])
                if rng.random() < out_of_order_rate
                else 0
            )
            x = (
                0.5
                if rng.random() < interruption_rate
                else 0.9 if team == HOME else 0.1
            )
            events.append(
                event(team=team, x=x, ms=ms + skew_ms, match_id=str(scenario))
            )
    return [row | {"seq": 700 * row["seq"]} for row in numbered(events)]


def expected_streaks(
    events: list[dict], window_ms: int | None = 10_000
) -> list[tuple[int, int, int, int]]:
    """Return ``(seq, window_seq, streak_seq, streak_pos)`` per in-zone action from :func:`generate_random_matches`."""
    window = timedelta.max if window_ms is None else timedelta(milliseconds=window_ms)
    assignments = []
    for _, match_events in groupby(events, key=lambda row: row["match_id"]):
        start_event = None
        for row in match_events:
            in_zone = row["start_loc"]["x"] != 0.5
            in_window = (
                start_event
                and start_event["team"] == row["team"]
                and row["published_at"] - start_event["published_at"] <= window
            )
            start_event = row if in_zone and not in_window else start_event
            assignments.append((start_event["seq"] if in_zone else None, row["seq"]))
    runs = [
        (window_seq, [seq for _, seq in run])
        for window_seq, run in groupby(assignments, key=lambda pair: pair[0])
    ]
    streaks = [(window_seq, run) for window_seq, run in runs if window_seq is not None]
    return [
        (seq, window_seq, run[0], pos)
        for window_seq, run in streaks
        for pos, seq in enumerate(run, 1)
    ]
