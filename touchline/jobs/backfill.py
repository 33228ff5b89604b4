"""Backfill all four feeds from the stored event log, for example after a consumer reset."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, max_by

from touchline.functions.clock import utc_date
from touchline.operators import feeds
from touchline.operators.ordered import match_order
from touchline.operators.pressure import pressure_alerts
from touchline.operators.score import running_score
from touchline.rules import DEFAULT_RULE, HOME_TEAM_ID, PressureRule
from touchline.session import (
    cpu_intensive_settings,
    listing_settings,
    temporary_settings,
)
from touchline.sources import files

_FEED_TABLE_SCHEMA = (
    "seq bigint, match_id string, message string, feed string, feed_day date"
)


def build_feed_entries(
    events: DataFrame,
    home_team_id: str = HOME_TEAM_ID,
    rule: PressureRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the messages of all feeds, each with its event's UTC publication date."""
    order = match_order(events)
    day = utc_date("published_at")
    feeds_by_name = {
        "score": running_score(events, home_team_id, order, feed_day=day),
        "shots": feeds.shot_alerts(events, feed_day=day),
        "cards": feeds.card_alerts(events, feed_day=day),
        "pressure": feeds.insight_feed(
            pressure_alerts(events, rule, order, feed_day=day)
        ),
    }
    entries = [
        df.select("seq", "match_id", "message", lit(feed).alias("feed"), "feed_day")
        for feed, df in feeds_by_name.items()
    ]
    return reduce(DataFrame.union, entries)


def rebuild_feeds(
    events: DataFrame,
    table: str,
    home_team_id: str = HOME_TEAM_ID,
    rule: PressureRule = DEFAULT_RULE,
) -> None:
    """Overwrite the feed table, partitioned by feed and day.

    The overwrite is atomic: readers never see a partial rebuild.
    """
    spark = events.sparkSession
    entries = build_feed_entries(events, home_team_id, rule).hint(
        "rebalance", "feed", "feed_day"
    )
    with temporary_settings(spark, cpu_intensive_settings(spark)):
        files.write_table_version(
            spark, table, entries.write.partitionBy("feed", "feed_day").parquet
        )


def read_feed_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest version of the feed table."""
    with temporary_settings(spark, listing_settings(spark)):
        return spark.read.schema(_FEED_TABLE_SCHEMA).parquet(
            files.get_latest_version_path(spark, table)
        )


def daily_summary(entries: DataFrame) -> DataFrame:
    """Return the message count, distinct match count and latest entry for each feed and day."""
    return entries.groupBy("feed", "feed_day").agg(
        count("*").alias("messages"),
        count_distinct("match_id").alias("matches"),
        F.max("seq").alias("last_seq"),
        max_by("message", "seq").alias("last_message"),
    )
