"""Expressions that classify and identify events. String comparisons are exact, and predicates never return null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from touchline.rules import HOME_TEAM_ID, UNKNOWN_MATCH, UNKNOWN_NAME
from touchline.schemas import EVENT_JSON_KEYS


def log_order_columns(events_df: DataFrame) -> list[str]:
    """Return the columns that order and identify events: ``seq``, then ``partition_no`` for topic events."""
    return [name for name in ("seq", "partition_no") if name in events_df.columns]


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression in ``columns`` with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def match_key(default: str = UNKNOWN_MATCH) -> Column:
    """Return ``match_id``, falling back to ``default`` for events published without a key."""
    return coalesce("match_id", lit(default)).alias("match_id")


def record_match_key() -> Column:
    """Return the equivalent of :func:`match_key` for a raw topic record."""
    return coalesce("record_key", lit(UNKNOWN_MATCH)).alias("match_id")


def name_or_unknown(struct_col: str) -> Column:
    """Return the name in a team or player struct, or ``Unknown`` if the struct or its name is null."""
    return coalesce(f"{struct_col}.name", lit(UNKNOWN_NAME))


def has_type() -> Column:
    """Return whether the event has a type, even one with a null name."""
    return col("event_type").isNotNull()


def is_type(*type_names: str) -> Column:
    """Return whether the event's type name is in ``type_names``."""
    type_name = col("event_type.name")
    return type_name.isNotNull() & type_name.isin(*type_names)


def has_subtype(name: str) -> Column:
    """Return whether the event has a subtype with the given ``name``."""
    return coalesce(array_contains("subtypes.name", name), lit(False))


def is_goal() -> Column:
    """Return whether the event is a shot with the ``GOAL`` subtype."""
    return is_type("SHOT") & has_subtype("GOAL")


def is_home(home_team_id: str = HOME_TEAM_ID) -> Column:
    """Return whether the event counts for the home side on the scoreboard. A null team counts as away."""
    return col("team.id").eqNullSafe(home_team_id)


def side(is_home_team: Column) -> Column:
    """Return ``home`` where ``is_home_team`` is true, otherwise ``away``."""
    return when(is_home_team, "home").otherwise("away").alias("side")


def subtype_names() -> Column:
    """Join the subtype names with ``|``, using an empty string for a null element or name."""
    return array_join("subtypes.name", "|", null_replacement="").alias("subtype_names")


def event_digest() -> Column:
    """Return a 32-byte SHA-256 digest of the match key and event fields, for use as a deduplication key.

    Shuffles and streaming state use the digest instead of the full event, which is over ten times larger.
    """

    def normalize_location(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0 so that equal locations hash identically.
        fields = [col(f"{name}.{field}") + 0.0 for field in ("frame", "time", "x", "y")]
        return when(col(name).isNotNull(), array(*fields)).alias(name)

    event_cols = [
        normalize_location(name) if name.endswith("_loc") else col(name)
        for name in EVENT_JSON_KEYS
    ]
    return unhex(sha2(to_json(struct(match_key(), *event_cols)), 256)).alias("digest")
