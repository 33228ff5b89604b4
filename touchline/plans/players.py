"""Player queries: season statistics, pass networks and expected threat."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import network, players, territory
from touchline.sources.tables import read_events


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's totals across all matches, with one canonical name per player."""
    return players.player_totals(read_events(spark, data_dir))


def player_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's cards over the season, with second bookings flagged."""
    return players.player_card_history(read_events(spark, data_dir))


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pass network as weighted edges from passer to receiver."""
    return network.pass_network(read_events(spark, data_dir))


def pass_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's centrality in the pass network using weighted PageRank."""
    return network.pass_network_rank(read_events(spark, data_dir))


def action_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions, shots and goals by starting pitch cell, normalized for attacking direction."""
    return territory.action_heatmap(read_events(spark, data_dir))


def expected_threat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that possession in each pitch cell leads to a goal within ten actions."""
    return territory.expected_threat_grid(read_events(spark, data_dir))


def player_threat_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the expected threat each player gained and lost by moving the ball between cells."""
    return territory.player_threat_added(read_events(spark, data_dir))
