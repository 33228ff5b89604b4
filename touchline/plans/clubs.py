"""Season-level queries for competitions and clubs."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import clubs, ratings
from touchline.sources.tables import read_events, read_fixtures


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings of every competition."""
    return clubs.league_table(
        read_events(spark, data_dir), read_fixtures(spark, data_dir)
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition's top ten scorers, including ties, with their shots and conversion rate."""
    return clubs.top_scorers(
        read_events(spark, data_dir), read_fixtures(spark, data_dir)
    )


def club_pressure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pressure that each club applied and conceded."""
    return clubs.club_pressure_profile(
        read_events(spark, data_dir), read_fixtures(spark, data_dir)
    )


def club_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's Elo rating from its results in chronological order."""
    return ratings.club_strength_ratings(
        read_events(spark, data_dir), read_fixtures(spark, data_dir)
    )
