"""Season aggregates by club and competition. Events only identify a side, so clubs are looked up in fixtures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from touchline.functions.events import is_goal, is_type
from touchline.operators.joins import join_lookup, with_rank
from touchline.operators.pressure import attacking_third, pressure_alerts
from touchline.operators.score import match_score
from touchline.rules import DEFAULT_RULE, PressureRule
from touchline.sources.files import materialize

POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1


def select_fixture_clubs(fixtures: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per fixture, with its competition and its home and away clubs."""
    return fixtures.select(
        "match_id", "competition_id", "home_club_id", "away_club_id", *extra_cols
    ).distinct()


def with_competition(df: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Add ``competition_id`` by joining on ``match_id``, dropping rows without a fixture."""
    return join_lookup(
        df,
        fixtures.select("match_id", "competition_id").distinct(),
        ["match_id"],
        "inner",
    )


def league_table(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Compute the standings for each competition. A fixture counts as played once its match has a score."""
    results = select_fixture_clubs(fixtures).join(
        match_score(events), "match_id", "left"
    )
    scored = col("goals_for")
    conceded = col("goals_against")
    club_stats = (
        results.select("competition_id", _explode_by_club("goals"))
        .groupBy("competition_id", "club_id")
        .agg(
            count(scored).alias("played"),
            count_if(scored > conceded).alias("won"),
            count_if(scored == conceded).alias("drawn"),
            count_if(scored < conceded).alias("lost"),
            zeroifnull(F.sum(scored)).alias("goals_for"),
            zeroifnull(F.sum(conceded)).alias("goals_against"),
        )
        .withColumn(
            "points", POINTS_FOR_WIN * col("won") + POINTS_FOR_DRAW * col("drawn")
        )
        .withColumn("difference", scored - conceded)
    )
    rank_cols = ["points", "difference", "goals_for"]
    return with_rank(
        materialize(club_stats, "clubs"), "competition_id", rank_cols
    ).drop("difference")


def top_scorers(events: DataFrame, fixtures: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` scorers in each competition, including ties at the cutoff."""
    player_match_stats = (
        events.filter(is_type("SHOT") & col("from_player.id").isNotNull())
        .groupBy("match_id", col("from_player.id").alias("player_id"))
        .agg(count_if(is_goal()).alias("goals"), count("*").alias("shots"))
    )
    scorers = (
        with_competition(player_match_stats, fixtures)
        .groupBy("competition_id", "player_id")
        .agg(F.sum("goals").alias("goals"), F.sum("shots").alias("shots"))
        .filter(col("goals") > 0)
        .withColumn("conversion", col("goals") / col("shots"))
    )
    ranked = with_rank(materialize(scorers, "scorers"), "competition_id", ["goals"])
    return ranked.filter(col("standing") <= top_n)


def club_pressure_profile(
    events: DataFrame, fixtures: DataFrame, rule: PressureRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate the pressure each club applied and conceded, across fixtures that have actions."""
    actions = attacking_third(events, rule).select(
        "match_id", "team", col("in_zone").alias("zone")
    )
    alerts = pressure_alerts(events, rule).select(
        "match_id", "team", lit(True).alias("alerts")
    )
    is_home_team = col("team") == rule.home_team
    side_counts = [
        count_if(col(flag) & side_filter).alias(f"{flag}_{side}")
        for flag in ("zone", "alerts")
        for side, side_filter in (("home", is_home_team), ("away", ~is_home_team))
    ]
    match_stats = (
        actions.unionByName(alerts, allowMissingColumns=True)
        .groupBy("match_id")
        .agg(*side_counts)
    )
    return (
        select_fixture_clubs(fixtures)
        .join(match_stats, "match_id")
        .select("competition_id", _explode_by_club("zone", "alerts"))
        .groupBy("competition_id", "club_id")
        .agg(
            count("*").alias("matches"),
            F.sum("zone_for").alias("zone_actions"),
            F.sum("alerts_for").alias("alerts_for"),
            F.sum("alerts_against").alias("alerts_against"),
        )
        .withColumn("alerts_per_match", col("alerts_for") / col("matches"))
    )


def _explode_by_club(*metrics: str) -> Column:
    """Explode a fixture into one row per club, mapping ``<metric>_home``/``_away`` to ``_for``/``_against``."""

    def build_club_struct(side: str, opponent: str) -> Column:
        return struct(
            col(f"{side}_club_id").alias("club_id"),
            *(col(f"{metric}_{side}").alias(f"{metric}_for") for metric in metrics),
            *(
                col(f"{metric}_{opponent}").alias(f"{metric}_against")
                for metric in metrics
            ),
        )

    return inline(
        array(build_club_struct("home", "away"), build_club_struct("away", "home"))
    )
