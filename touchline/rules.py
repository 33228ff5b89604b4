"""Event feed constants and pressure detector configuration."""

from dataclasses import dataclass

# Team identifiers used by the feed. Goals are attributed by id; the direction of attack is determined by name.
HOME_TEAM_ID = "FIFATMA"
HOME_TEAM = "Team A"
AWAY_TEAM = "Team B"

# Placeholders for missing identifiers. Shot and card alerts use a different one for a missing match id.
UNKNOWN_MATCH = "Game_Unknown"
UNKNOWN_ALERT_MATCH = "Unknown_Game"
UNKNOWN_NAME = "Unknown"

# Record key used to publish a match file when the sender provides no match id.
DEFAULT_MATCH = "Game_3"

# Label for pressure alerts on the insight topic.
PRESSURE_INSIGHT = "Pressão ofensiva alta"

# Event types in which a player has the ball.
ACTION_TYPES = ("PASS", "SHOT", "CARRY")


@dataclass(frozen=True)
class PressureRule:
    """Configuration for detecting sustained attacking pressure.

    Attributes:
        window_ms: Window duration from its first action, with an inclusive end. ``None``
            keeps the window open until the other team attacks.
        min_actions: Number of consecutive attacking-third actions in one window needed to raise an alert.
        low_x: Inclusive upper bound of the third nearest ``x = 0``.
        high_x: Inclusive lower bound of the third nearest ``x = 1``.
        home_team: The team that attacks ``x = 1`` in the first half.
        action_types: Event types that the detector processes.
        clock: Time source for windows; one of :data:`touchline.functions.clock.CLOCKS`.
    """

    window_ms: int | None = 10_000
    min_actions: int = 10
    low_x: float = 0.33
    high_x: float = 0.67
    home_team: str = HOME_TEAM
    action_types: tuple[str, ...] = ACTION_TYPES
    clock: str = "published"

    def __post_init__(self) -> None:
        if self.min_actions < 1:
            raise ValueError(f"min_actions must be at least 1, not {self.min_actions}")
        if self.window_ms is not None and self.window_ms < 0:
            raise ValueError(
                f"window_ms must be None or at least 0, not {self.window_ms}"
            )


DEFAULT_RULE = PressureRule()

# Ten actions take far longer than ten seconds of real play, so match time needs a wider window.
MATCH_TIME_RULE = PressureRule(window_ms=150_000, clock="match")
