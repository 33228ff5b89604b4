"""Data quality and monitoring queries for the event log and the raw topic."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.operators import identification, lag, quality
from touchline.sources.tables import (
    TOPIC_TABLES,
    read_events,
    read_fixtures,
    read_records,
    read_table,
)


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in each match that silently affect scores, clocks and pressure alerts."""
    return quality.event_quality_report(read_events(spark, data_dir))


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, key skew and null or corrupt records for each partition of the raw topic."""
    return quality.topic_health(read_records(spark, data_dir, "event_records"))


def missing_event_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each match's event indexes so the missing events can be requested again."""
    return quality.missing_event_ranges(read_events(spark, data_dir))


def split_reused_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split matches published under the same key and compute each score separately."""
    return quality.split_reused_match_ids(read_events(spark, data_dir))


def score_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores after deduplicating events from retries and republished matches."""
    return quality.score_without_resends(read_events(spark, data_dir))


def identify_unnamed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each match whose key is not in the fixtures table, infer the fixture from its players."""
    return identification.identify_unnamed_matches(
        read_events(spark, data_dir), read_fixtures(spark, data_dir)
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag in records per topic partition, based on its committed offsets."""
    topic_dfs = (
        read_table(spark, data_dir, table).withColumn("topic", lit(name))
        for name, table in TOPIC_TABLES.items()
    )
    return lag.consumer_lag(
        read_table(spark, data_dir, "consumer_commits"),
        reduce(DataFrame.unionByName, topic_dfs),
    )
