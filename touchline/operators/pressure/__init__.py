"""Detection of sustained attacking pressure.

A match has one active *window* at a time. An attacking-third action starts a new one if its team differs
from the window's, or if it occurs more than the window length after the window's first action. A *streak*
is an uninterrupted sequence of attacking-third actions in one window. By default, every tenth action of a
streak raises an *alert*.
"""

from touchline.operators.pressure.alerts import (
    attacking_third,
    on_ball_actions,
    pressure_alerts,
    pressure_streaks,
    pressure_windows,
    rule_sweep,
)

__all__ = [
    "attacking_third",
    "on_ball_actions",
    "pressure_alerts",
    "pressure_streaks",
    "pressure_windows",
    "rule_sweep",
]
