"""Match-level queries: reports, timelines and possession chains."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import codec, possession, reports
from touchline.sources.tables import read_events, read_table


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passes, shots, goals, cards, attacking-third share and pressure alerts by match and team."""
    return reports.match_report(read_events(spark, data_dir))


def match_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's goals, shots, cards and pressure alerts in order, with the running score."""
    return reports.match_timeline(read_events(spark, data_dir))


def game_state_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each side's match statistics by game state: leading, level or trailing."""
    return reports.game_state_splits(read_events(spark, data_dir))


def attack_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home minus away attacking-third actions for each minute, over a rolling five-minute window."""
    return reports.attack_momentum(read_events(spark, data_dir))


def insight_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the insight topic by match, team and label, with total and deduplicated record counts."""
    decoded = codec.decode_insights(read_table(spark, data_dir, "insight_records"))
    return reports.insight_digest(codec.filter_readable(decoded))


def possession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each match into possession chains."""
    return possession.possession_chains(read_events(spark, data_dir))


def goal_buildups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the buildup to each goal and identify the assisting player."""
    return possession.goal_buildups(read_events(spark, data_dir))


def counter_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ball recoveries that led to a shot within 60 seconds of match time."""
    return possession.counter_attacks(read_events(spark, data_dir))


def pressure_alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of each pressure alert over the rest of its possession chain."""
    return possession.alert_outcomes(read_events(spark, data_dir))
