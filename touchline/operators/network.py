"""Directed passing network and per-player PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from touchline.functions.events import is_type
from touchline.operators.joins import join_lookup
from touchline.session import get_parallelism
from touchline.sources.files import materialize

_ITERATIONS_PER_CHECKPOINT = 10


def pass_network(events: DataFrame) -> DataFrame:
    """Build one edge per passer and receiver, with pass counts in both directions and the share of the passer's total."""
    passer = col("from_player.id")
    receiver = col("to_player.id")
    passes = events.filter(is_type("PASS") & (passer != receiver))
    # Aggregate both directions of a pair in one group to avoid a self-join.
    endpoints = ("low", "high")
    pairs = (
        passes.groupBy(
            least(passer, receiver).alias("low"),
            greatest(passer, receiver).alias("high"),
            "match_id",
        )
        .agg(
            count_if(passer < receiver).alias("from_low"),
            count_if(passer > receiver).alias("from_high"),
        )
        .groupBy("low", "high")
        .agg(
            *(F.sum(f"from_{src}").alias(f"from_{src}") for src in endpoints),
            *(
                count(when(col(f"from_{src}") > 0, col("match_id"))).alias(
                    f"matches_{src}"
                )
                for src in endpoints
            ),
        )
    )

    def build_edge(src: str, dst: str) -> Column:
        return struct(
            col(src).alias("passer_id"),
            col(dst).alias("receiver_id"),
            col(f"from_{src}").alias("passes"),
            col(f"matches_{src}").alias("matches"),
            col(f"from_{dst}").alias("return_passes"),
        )

    edges = pairs.select(
        inline(array(build_edge("low", "high"), build_edge("high", "low")))
    ).filter(col("passes") > 0)
    passer_totals = passes.groupBy(passer.alias("passer_id")).count()
    share = col("passes") / col("count")
    return (
        join_lookup(edges, passer_totals, ["passer_id"], "inner")
        .withColumn("passer_share", share)
        .drop("count")
    )


def pass_network_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each player's PageRank in the passing network, with edges weighted by ``passer_share``.

    The score of dangling nodes (players who never pass) is redistributed to all players. A virtual *hub* node
    with a null ID holds their total, so each iteration is one join and one sum, with no global aggregation.
    The hub links to every player, so its edges are salted to avoid skew and its score is replicated per salt.
    """
    edges = materialize(pass_network(events).drop("matches", "return_passes"), "edges")
    players = materialize(_pass_totals(edges), "players")
    num_players, num_dangling = players.agg(
        count("*"), count_if(col("passes_made") == 0)
    ).first()
    uniform_weight = 1 / max(num_players, 1)
    num_salts = when(
        col("passer_id").isNull(), get_parallelism(events.sparkSession)
    ).otherwise(1)
    links = materialize(
        _add_hub_edges(edges, players, uniform_weight, num_salts), "links"
    )

    base_score = when(
        col("player_id").isNull(), num_dangling * uniform_weight
    ).otherwise(uniform_weight)
    next_score = (1 - damping) * base_score + damping * F.sum(
        col("score") * col("passer_share")
    )
    scores = (
        links.filter(col("passer_id").isNull())
        .select("player_id")
        .distinct()
        .withColumn("score", base_score)
    )
    salt_values = explode(sequence(lit(0), num_salts - 1))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
        passers = scores.withColumnRenamed("player_id", "passer_id")
        contributions = join_lookup(
            links,
            passers.withColumn("salt", salt_values),
            ["passer_id", "salt"],
            "inner",
        )
        scores = contributions.groupBy("player_id").agg(next_score.alias("score"))
    return scores.join(players, "player_id")


def _add_hub_edges(
    edges: DataFrame, players: DataFrame, uniform_weight: float, num_salts: Column
) -> DataFrame:
    """Add a salted edge from the hub to every player and, for each edge into a dangling node, a copy into the hub."""
    hub_id = lit(None).cast("string")
    pass_edges = edges.select(
        "passer_id", col("receiver_id").alias("player_id"), "passer_share"
    )
    links = pass_edges.union(players.select(hub_id, "player_id", lit(uniform_weight)))
    links = links.withColumn("salt", pmod(xxhash64("player_id"), num_salts).cast("int"))
    dangling_links = join_lookup(
        links, players.filter(col("passes_made") == 0), ["player_id"], "semi"
    )
    return links.union(dangling_links.withColumn("player_id", hub_id))


def _pass_totals(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        "passes",
        posexplode(array("passer_id", "receiver_id")).alias("received", "player_id"),
    )
    return endpoints.groupBy("player_id").agg(
        F.sum(col("passes") * (1 - col("received"))).alias("passes_made"),
        F.sum(col("passes") * col("received")).alias("passes_received"),
    )
