"""Batch queries for the score, shot, card and insight feeds."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import backfill
from touchline.operators import codec, feeds, score
from touchline.schemas import INSIGHT_JSON_KEYS
from touchline.sources.files import create_scratch_folder
from touchline.sources.tables import read_events, read_table


def default_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events, including untyped ones, with the consumers' defaults for missing match and team."""
    return feeds.default_identifiers(read_events(spark, data_dir))


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that have a type, with missing match and team identifiers filled in."""
    return feeds.typed_events(read_events(spark, data_dir))


def match_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match time at which each event ended, formatted as in the feeds."""
    return feeds.clock_labels(read_events(spark, data_dir))


def shot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every shot."""
    return feeds.shot_alerts(read_events(spark, data_dir))


def card_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every card."""
    return feeds.card_alerts(read_events(spark, data_dir))


def pass_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a commentary message for every pass."""
    return feeds.pass_commentary(read_events(spark, data_dir))


def insight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a formatted message for every valid record in the stored insight topic."""
    insights = codec.filter_readable(
        codec.decode_insights(read_table(spark, data_dir, "insight_records"))
    )
    return feeds.insight_feed(insights.select("log_offset", *INSIGHT_JSON_KEYS))


def goal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every goal with its scoring side."""
    return score.goal_events(read_events(spark, data_dir))


def match_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current score of every match, including goalless matches."""
    return score.match_score(read_events(spark, data_dir))


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score after each goal, with its feed message."""
    return score.running_score(read_events(spark, data_dir))


def backfill_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of all four feeds and summarize it by feed and day."""
    table_path = create_scratch_folder(spark, "feeds")
    backfill.rebuild_feeds(read_events(spark, data_dir), table_path)
    return backfill.daily_summary(backfill.read_feed_table(spark, table_path))
