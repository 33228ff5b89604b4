"""Fixture resolution for matches published under a key that matches no fixture."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from touchline.functions.events import is_home
from touchline.operators.clubs import select_fixture_clubs
from touchline.operators.joins import join_lookup
from touchline.operators.quality import with_publication_no
from touchline.rules import UNKNOWN_MATCH

_PUBLICATION_KEY = ["match_id", "publication_no"]
_CLUB_COLUMNS = ["home_club_id", "away_club_id"]


def infer_player_clubs(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Assign each player to the club they have the most events for, breaking ties by lowest ``club_id``."""
    player_id = col("from_player.id")
    player_events = events.filter(player_id.isNotNull())
    event_counts = player_events.groupBy(
        "match_id", is_home().alias("home"), player_id.alias("player_id")
    ).count()
    club_id = when(col("home"), col("home_club_id")).otherwise(col("away_club_id"))
    with_clubs = join_lookup(
        event_counts, select_fixture_clubs(fixtures), ["match_id"], "inner"
    ).withColumn("club_id", club_id)
    return _top_club_by_votes(with_clubs, ["player_id"], F.sum("count")).drop("votes")


def identify_unnamed_matches(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Infer the clubs of each publication whose key matches no fixture, using each side's most common player club.

    ``candidates`` counts the fixtures between those clubs that have no events under their own ID, and
    ``fixture_id`` is set if there is exactly one candidate. Events without a key are excluded.
    """
    keyed_events = events.filter(col("match_id") != UNKNOWN_MATCH)
    lineups = (
        with_publication_no(
            keyed_events, home=is_home(), player_id=col("from_player.id")
        )
        .drop("seq")
        .distinct()
    )
    unmatched_lineups = join_lookup(
        lineups, fixtures.select("match_id"), ["match_id"], "anti"
    )
    with_clubs = join_lookup(
        unmatched_lineups, infer_player_clubs(events, fixtures), ["player_id"]
    )
    sides = _top_club_by_votes(
        with_clubs, [*_PUBLICATION_KEY, "home"], count("club_id")
    )

    def agg_side(side: str, side_filter: Column) -> list[Column]:
        club_id, player_count = (
            F.max(when(side_filter, col(column))) for column in ("club_id", "votes")
        )
        return [
            club_id.alias(f"{side}_club_id"),
            zeroifnull(player_count).alias(f"{side}_players"),
        ]

    inferred = sides.groupBy(*_PUBLICATION_KEY).agg(
        *agg_side("home", col("home")), *agg_side("away", ~col("home"))
    )
    unplayed = select_fixture_clubs(fixtures).join(
        events.select("match_id").distinct(), "match_id", "anti"
    )
    candidates = unplayed.groupBy(*_CLUB_COLUMNS).agg(
        count("*").alias("offers"), F.min("match_id").alias("offer")
    )
    return inferred.join(candidates, _CLUB_COLUMNS, "left").select(
        *inferred.columns,
        zeroifnull("offers").alias("candidates"),
        when(col("offers") == 1, col("offer")).alias("fixture_id"),
    )


def _top_club_by_votes(
    df: DataFrame, group_cols: Sequence[str], votes: Column
) -> DataFrame:
    """Return the club with the most ``votes`` in each group, breaking ties by lowest ``club_id``."""
    vote_counts = df.groupBy(*group_cols, "club_id").agg(votes.alias("votes"))
    top_club = F.min(struct((-col("votes")).alias("rank"), "club_id", "votes")).alias(
        "best"
    )
    return (
        vote_counts.groupBy(*group_cols)
        .agg(top_club)
        .select(*group_cols, "best.club_id", "best.votes")
    )
