"""Elo ratings for clubs.

A result updates two ratings by an amount that depends on both, so results must be applied in order,
but only among clubs that are connected by fixtures. Each such *pool* is processed in a single task.
A pool that is too large for one task is split at its approximate median kick-off. Each half breaks
down into smaller connected components, and the second half starts from the first half's ratings.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    sign,
    unix_micros,
    xxhash64,
)

from touchline.operators.clubs import select_fixture_clubs
from touchline.operators.joins import join_lookup
from touchline.operators.score import match_score
from touchline.session import slice_rows
from touchline.sources.files import materialize

START_RATING = 1500.0
K_FACTOR = 20.0
RATING_SCALE = 400.0

_RATINGS_SCHEMA = "club_id bigint, matches bigint, rating double, peak_rating double"
_PIVOT_SAMPLE_SIZE = 1_001


def club_strength_ratings(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Compute each club's final and peak Elo rating from its results in kick-off order."""
    results = (
        select_fixture_clubs(fixtures, "kickoff_at")
        .filter(
            col("kickoff_at").isNotNull() & (col("home_club_id") != col("away_club_id"))
        )
        .join(match_score(events), "match_id")
        .select(
            unix_micros("kickoff_at").alias("kickoff"),
            "match_id",
            col("home_club_id").alias("home"),
            col("away_club_id").alias("away"),
            ((sign(col("goals_home") - col("goals_away")) + 1) / 2).alias("outcome"),
            col("competition_id").alias("pool"),
        )
    )
    return _compute_ratings(materialize(results, "results"), None)


def _compute_ratings(results: DataFrame, ratings: DataFrame | None) -> DataFrame:
    """Apply ``results`` to the prior ``ratings``, recursively splitting oversized pools."""
    results = _merge_connected_pools(results)
    pool_sizes = results.groupBy("pool").count()
    oversized = pool_sizes.filter(col("count") > slice_rows(results.sparkSession))
    if oversized.isEmpty():
        return _update_pool_ratings(results, ratings)
    ratings = _update_pool_ratings(results.join(oversized, "pool", "anti"), ratings)
    remaining = materialize(
        results.join(oversized, "pool", "semi").withColumn("pool", col("home")),
        "results",
    )
    is_before_median = _before_median(remaining)
    for condition in (is_before_median, ~is_before_median):
        ratings = _compute_ratings(
            remaining.filter(condition), materialize(ratings, "ratings")
        )
    return ratings


def _merge_connected_pools(results: DataFrame) -> DataFrame:
    """Merge pools that share a club by repeatedly linking each to its lowest-ID neighbour and compressing paths."""
    while True:
        members = results.select(
            "pool", explode(array("home", "away")).alias("club")
        ).distinct()
        min_pool_by_club = members.groupBy("club").agg(F.min("pool").alias("parent"))
        edges = join_lookup(members, min_pool_by_club, ["club"], "inner").filter(
            col("parent") < col("pool")
        )
        parents = materialize(
            edges.groupBy("pool").agg(F.min("parent").alias("parent")), "pools"
        )
        if parents.isEmpty():
            return results
        while not parents.join(
            parents.select(col("pool").alias("parent")), "parent", "semi"
        ).isEmpty():
            parents = _replace_with_parent(parents, "parent", parents)
        results = _replace_with_parent(results, "pool", parents)


def _replace_with_parent(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each pool in ``column`` with its parent, if it has one."""
    joined = join_lookup(
        df,
        parents.select(col("pool").alias(column), col("parent").alias("moved")),
        [column],
    )
    return materialize(
        joined.withColumn(column, coalesce("moved", column)).drop("moved"), "pools"
    )


def _before_median(results: DataFrame) -> Column:
    sample = (
        results.select("kickoff", "match_id")
        .orderBy(xxhash64("match_id"))
        .take(_PIVOT_SAMPLE_SIZE)
    )
    kickoff, match_id = sorted(sample)[len(sample) // 2]
    return (col("kickoff") < kickoff) | (
        (col("kickoff") == kickoff) & (col("match_id") < match_id)
    )


def _update_pool_ratings(results: DataFrame, ratings: DataFrame | None) -> DataFrame:
    """Apply each pool's results to the prior ``ratings``. Each pool must fit in a single task."""
    for side in ("home", "away"):
        if ratings is None:
            results = results.withColumn(f"{side}_rating", lit(START_RATING))
        else:
            prior_ratings = ratings.select(
                col("club_id").alias(side), col("rating").alias(f"{side}_rating")
            )
            results = join_lookup(results, prior_ratings, [side]).fillna(
                {f"{side}_rating": START_RATING}
            )
    updated = results.groupBy("pool").applyInArrow(_compute_elo, _RATINGS_SCHEMA)
    if ratings is None:
        return updated
    combined = ratings.withColumn("is_new", lit(False)).unionByName(
        updated.withColumn("is_new", lit(True))
    )
    return combined.groupBy("club_id").agg(
        F.sum("matches").alias("matches"),
        max_by("rating", "is_new").alias("rating"),
        F.max("peak_rating").alias("peak_rating"),
    )


def _compute_elo(results: pa.Table) -> pa.Table:
    games = results.sort_by(
        [("kickoff", "ascending"), ("match_id", "ascending")]
    ).to_pydict()
    clubs = games["home"] + games["away"]
    ratings = dict(zip(clubs, games["home_rating"] + games["away_rating"], strict=True))
    peak_ratings = dict(ratings)
    for home, away, outcome in zip(
        games["home"], games["away"], games["outcome"], strict=True
    ):
        expected = 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / RATING_SCALE))
        home_delta = K_FACTOR * (outcome - expected)
        for club, delta in ((home, home_delta), (away, -home_delta)):
            ratings[club] += delta
            peak_ratings[club] = max(peak_ratings[club], ratings[club])
    columns = {
        "matches": Counter(clubs),
        "rating": ratings,
        "peak_rating": peak_ratings,
    }
    return pa.table(
        {"club_id": list(ratings)}
        | {name: list(by_club.values()) for name, by_club in columns.items()}
    )
