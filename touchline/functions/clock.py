"""Time expressions for the displayed match clock, pressure window time sources and UTC dates."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    reflect,
    unix_micros,
    when,
)

# Interval between consecutive events when replaying a recorded match.
REPLAY_STEP_MS = 23

_MAX_MATCH_SECONDS = 1e15
_MICROS_PER_DAY = 86_400_000_000


def clock_seconds() -> Column:
    """Return the event's end time in whole seconds of play, or 0 if unknown or outside the 32-bit integer range."""
    return coalesce(col("end_loc.time").try_cast("int"), lit(0))


def format_clock(seconds: Column) -> Column:
    """Format ``seconds`` as ``[MM:SS]``. Minutes never wrap, and a negative time keeps its sign."""
    return format_string("[%02d:%02d]", (seconds / 60).cast("int"), seconds % 60).alias(
        "match_clock"
    )


def match_clock() -> Column:
    """Return the event's end time, formatted for the feeds."""
    return format_clock(clock_seconds())


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp_col), _MICROS_PER_DAY).cast("int")
    )


class Clock(NamedTuple):
    """A time source for events, in integer ticks. If not ``repeatable``, values must be materialized before use."""

    read: Callable[[], Column]
    ticks_per_ms: int
    repeatable: bool = True


def _wall_micros() -> Column:
    return unix_micros(reflect(lit("java.time.Instant"), lit("now")).cast("timestamp"))


def _match_millis() -> Column:
    times = [col("start_loc.time"), col("end_loc.time")]
    valid_times = [when(F.abs(time) <= _MAX_MATCH_SECONDS, time) for time in times]
    return F.round(coalesce(*valid_times, lit(0.0)) * 1000).cast("bigint")


CLOCKS = {
    # Time at which the producer published the event.
    "published": Clock(lambda: unix_micros("published_at"), 1000),
    # Elapsed match time, independent of the publish rate.
    "match": Clock(_match_millis, 1),
    # Simulated time from replaying the log at a fixed rate.
    "replay": Clock(lambda: col("seq") * REPLAY_STEP_MS, 1),
    # Processing time, from the system clock of the machine that processes the event.
    "wall": Clock(_wall_micros, 1000, repeatable=False),
}
