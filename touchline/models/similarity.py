"""Approximate nearest-neighbour search over player pitch profiles, using an inverted file (IVF) index.

The n profiles are clustered into about sqrt(n) *inverted lists*. A first pass searches each player's nearest
list to get an upper bound on the distance to their neighbours. A second pass also probes every list whose
boundary is within a given fraction of that distance. All reported similarities are exact.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from touchline.functions.pitch import CELLS, grid_cell, has_grid_position
from touchline.operators.evaluation import evaluate_once
from touchline.sources.files import materialize

MIN_ACTIONS = 20

# Each list's members and queries are hash-partitioned into blocks of about this size, with one task per block pair.
_BLOCK_ROWS = 16_384
_PRODUCT_CELLS = 2**20

# Round cosine similarities to this many decimals, so that equal values tie regardless of summation order.
_DECIMALS = 9
_NEIGHBOURS = "player_id string, similar_id string, similarity double"


def build_pitch_profiles(
    events: DataFrame, min_actions: int = MIN_ACTIONS
) -> DataFrame:
    """Build a ``profile`` of action counts by starting cell for each player with at least ``min_actions`` on the grid."""
    players = (
        events.filter(has_grid_position() & col("from_player.id").isNotNull())
        .groupBy(
            col("from_player.id").alias("player_id"),
            grid_cell("start_loc").alias("cell"),
        )
        .count()
        .groupBy("player_id")
        .agg(
            map_from_entries(collect_list(struct("cell", "count"))).alias("cells"),
            F.sum("count").alias("n"),
        )
        .filter(col("n") >= min_actions)
    )
    counts = transform(
        sequence(lit(0), lit(CELLS - 1)), lambda cell: zeroifnull(col("cells")[cell])
    )
    return players.select("player_id", counts.cast("array<double>").alias("profile"))


def find_similar_players(
    profiles: DataFrame, k: int = 5, radius_factor: float = 0.3
) -> DataFrame:
    """Return each player's top ``k`` other players by cosine similarity of their profiles.

    A list is probed if its boundary is within ``radius_factor`` times the distance to the player's ``k``-th
    neighbour from the first pass. A ``radius_factor`` of 1 makes the search exact. Much smaller values suffice
    in high dimensions, where the direction to a neighbour is rarely perpendicular to a boundary.
    """
    norm = sqrt(aggregate("profile", lit(0.0), lambda acc, count: acc + count * count))
    unit_vector = transform("profile", lambda count: count / col("norm")).alias(
        "vector"
    )
    players = materialize(
        evaluate_once(profiles, "norm", norm).select("player_id", unit_vector),
        "players",
    )

    # Ties are broken by lowest id, so among players with identical vectors only the first k + 1 can be neighbours.
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("vector")).orderBy("player_id")
    )
    candidates = (
        players.withColumn("twin_no", duplicate_rank)
        .filter(col("twin_no") <= k + 1)
        .drop("twin_no")
    )
    centroids, members = _build_ivf_index(candidates, players)
    list_sizes = _count_rows_per_list(members, len(centroids))

    def search(queries: DataFrame, radius: Column) -> DataFrame:
        probe_lists = _lists_to_probe(queries, centroids, list_sizes, radius, k)
        probes = materialize(
            queries.select("player_id", "vector", probe_lists.alias("lists")), "probes"
        )
        list_queries = probes.select(
            "player_id", "vector", explode("lists").alias("list_no")
        )
        return _keep_top_k(
            _search_probed_lists(
                list_queries,
                members,
                _count_rows_per_list(list_queries, len(centroids)),
                list_sizes,
                k,
            ),
            k,
        )

    min_similarities = (
        search(players, lit(0.0))
        .groupBy("player_id")
        .agg(F.min("similarity").alias("weakest"))
    )
    kth_distance = sqrt(greatest(2 - 2 * col("weakest"), lit(0.0)))
    neighbours = search(
        players.join(min_similarities, "player_id"), radius_factor * kth_distance
    )
    return neighbours.select("player_id", "place", "similar_id", "similarity")


def _build_ivf_index(
    candidates: DataFrame, players: DataFrame
) -> tuple[np.ndarray, DataFrame]:
    """Return the list centroids, and the candidates with their assigned ``list_no``."""
    num_players = players.count()
    if not num_players:
        return np.zeros((1, CELLS)), candidates.withColumn("list_no", lit(0))
    features = array_to_vector(col("vector"))
    kmeans = KMeans(
        k=math.isqrt(num_players) + 1,
        initMode="random",
        maxIter=8,
        seed=0,
        predictionCol="list_no",
    )
    model = kmeans.fit(players.withColumn("features", features))
    members = model.transform(candidates.withColumn("features", features)).drop(
        "features"
    )
    return np.array(model.clusterCenters()), materialize(members, "members")


def _count_rows_per_list(df: DataFrame, num_lists: int) -> np.ndarray:
    """Count the rows in each list. All broadcast data has just one row per list: 24 MB for a billion players."""
    counts = dict(df.groupBy("list_no").count().collect())
    return np.array([counts.get(list_no, 0) for list_no in range(num_lists)], np.int64)


def _lists_to_probe(
    players: DataFrame,
    centroids: np.ndarray,
    list_sizes: np.ndarray,
    radius: Column,
    k: int,
) -> Column:
    """Select enough nearest lists to cover ``k`` other players, plus any whose boundary is within ``radius``."""
    broadcast_index = players.sparkSession.sparkContext.broadcast(
        (centroids, list_sizes)
    )

    @arrow_udf("array<int>")
    def lists_to_probe(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        centroids, list_sizes = broadcast_index.value
        vectors = _to_matrix(vectors)
        radii = radii.to_numpy()
        probe_lists = []
        for chunk in _split_into_chunks(np.arange(len(vectors)), len(centroids)):
            sq_distances = _squared_distances(vectors[chunk], centroids)
            ranked_lists = sq_distances.argsort(axis=1)
            # The boundary between two lists is the hyperplane halfway between their centroids.
            centroid_distances = np.sqrt(
                _squared_distances(centroids[ranked_lists[:, 0]], centroids)
            )
            probe_masks = (
                sq_distances - sq_distances.min(axis=1, keepdims=True)
                <= 2 * centroid_distances * radii[chunk, None]
            )
            min_probes = (list_sizes[ranked_lists].cumsum(axis=1) <= k).sum(axis=1) + 1
            for mask, nearest_lists, count in zip(
                probe_masks, ranked_lists, min_probes, strict=True
            ):
                mask[nearest_lists[:count]] = True
                probe_lists.append(np.flatnonzero(mask).astype(np.int32))
        return pa.array(probe_lists, pa.list_(pa.int32()))

    return lists_to_probe("vector", radius)


def _search_probed_lists(
    queries: DataFrame,
    members: DataFrame,
    query_counts: np.ndarray,
    list_sizes: np.ndarray,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` neighbours from every block of the lists that it probes."""
    block_counts = pa.table(
        {
            "list_no": np.arange(len(list_sizes), dtype=np.int32),
            "seeker_blocks": query_counts // _BLOCK_ROWS + 1,
            "member_blocks": list_sizes // _BLOCK_ROWS + 1,
        }
    )

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.join(broadcast(df.sparkSession.createDataFrame(block_counts)), "list_no")
            .withColumn(
                f"{side}_block", pmod(xxhash64("player_id"), col(f"{side}_blocks"))
            )
            .withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
            )
            .groupBy("list_no", "seeker_block", "member_block")
        )

    block_pairs = group_by_block_pair(queries, "seeker", "member").cogroup(
        group_by_block_pair(members, "member", "seeker")
    )
    return block_pairs.applyInArrow(
        lambda left, right: _find_nearest_neighbours(left, right, k), _NEIGHBOURS
    )


def _keep_top_k(neighbours: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("player_id").orderBy(desc("similarity"), "similar_id")
    )
    return neighbours.withColumn("place", rank).filter(col("place") <= k)


def _find_nearest_neighbours(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` most similar members, excluding self-matches and breaking ties by lowest id."""
    members = members.sort_by("player_id")
    neighbour_indices = np.zeros((len(queries), k), np.int64)
    similarity = np.full(neighbour_indices.shape, -np.inf)
    if len(queries) and len(members):
        query_matrix = _to_matrix(queries["vector"])
        member_matrix = _to_matrix(members["vector"]).T
        self_indices = (
            pc.index_in(queries["player_id"], members["player_id"])
            .fill_null(-1)
            .to_numpy()
        )
        for chunk in _split_into_chunks(np.arange(len(queries)), len(members)):
            cosines = np.round(query_matrix[chunk] @ member_matrix, _DECIMALS)
            row_indices = np.arange(len(chunk))
            is_member = self_indices[chunk] >= 0
            cosines[row_indices[is_member], self_indices[chunk][is_member]] = -np.inf
            for rank in range(k):
                neighbour_indices[chunk, rank] = top_indices = cosines.argmax(axis=1)
                similarity[chunk, rank] = cosines[row_indices, top_indices]
                cosines[row_indices, top_indices] = -np.inf
    is_valid = np.isfinite(similarity)
    return pa.table(
        {
            "player_id": queries["player_id"].take(np.nonzero(is_valid)[0]),
            "similar_id": members["player_id"].take(neighbour_indices[is_valid]),
            "similarity": similarity[is_valid],
        }
    )


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (vectors**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * vectors @ centroids.T
    ).clip(0)


def _split_into_chunks(row_indices: np.ndarray, num_columns: int) -> list[np.ndarray]:
    """Split ``row_indices`` into chunks to bound the size of a matrix product with ``num_columns`` columns."""
    return np.array_split(
        row_indices, len(row_indices) * num_columns // _PRODUCT_CELLS + 1
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, CELLS)
