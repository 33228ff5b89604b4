"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are partitioned into blocks of bounded size, and each pair of blocks is cogrouped. Each
group builds an inverted index over its candidates and accumulates the weighted postings of every query term into
a dense score array. Groups return only their local top ``k`` per query, and a window function merges the results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from touchline.llm.frames import store
from touchline.session import get_parallelism

_QUERY_BATCH_SIZE = 16
_EXCLUDED_SCORE = np.iinfo(np.int64).min
# If both squared norms are below this limit, no partial sum of the inner product overflows int64.
_MAX_SQUARED_NORM = 9.2e18


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``, or null if it is not finite."""
    return transform(
        embedding, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top candidates per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go to
    the smaller ``vec_id``, and shorter vectors are treated as zero-padded. A row is dropped if its ID, its vector
    or any component is null, or if its squared norm overflows int64. Duplicate rows count once. Distinct vectors
    with the same ID are separate candidates, but share one ranking as queries. If either input is empty, the
    result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = store(_filter_valid_vectors(queries), "queries")
    candidates = store(_filter_valid_vectors(candidates), "candidates")
    query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    min_blocks = math.ceil(get_parallelism(candidates.sparkSession) / query_blocks)
    block_counts = {
        "query_block": query_blocks,
        "block": max(math.ceil(candidates.count() / block_rows), min_blocks),
    }

    def group_by_block_pair(df: DataFrame, hash_col: str, explode_col: str):
        bucketed_df = df.withColumn(
            hash_col, pmod(F.hash("vec_id"), block_counts[hash_col])
        )
        return bucketed_df.withColumn(
            explode_col, explode(sequence(lit(0), lit(block_counts[explode_col] - 1)))
        ).groupBy(*block_counts)

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        matches = np.concatenate(
            [
                np.empty((3, 0), np.int64),
                *_search_block(query_block, candidate_block, k, skip_own_id),
            ],
            axis=1,
        )
        return pa.table(list(matches), names=["query_id", "vec_id", "score"])

    block_pairs = group_by_block_pair(queries, "query_block", "block").cogroup(
        group_by_block_pair(candidates, "block", "query_block")
    )
    local_top_k = block_pairs.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    ).distinct()


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` matches as an array with three rows: query IDs, candidate IDs and scores."""
    if not len(candidates):
        return
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    postings = _build_inverted_index(candidates["vector"].combine_chunks())

    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        accumulators = np.zeros((len(candidate_ids), len(batch)), np.int64)
        for term, (query_rows, query_weights) in _build_inverted_index(
            batch["vector"]
        ).items():
            if term in postings:
                candidate_rows, candidate_weights = postings[term]
                dense_query_weights = np.zeros(len(batch), np.int64)
                dense_query_weights[query_rows] = query_weights
                accumulators[candidate_rows] += (
                    candidate_weights[:, None] * dense_query_weights
                )
        for query_id, scores in zip(
            batch["vec_id"].to_numpy(), accumulators.T.copy(), strict=True
        ):
            if skip_own_id:
                scores[candidate_ids == query_id] = _EXCLUDED_SCORE
            top_indices = _top_k_indices(scores, k)
            yield np.stack(
                [
                    np.full(len(top_indices), query_id),
                    candidate_ids[top_indices],
                    scores[top_indices],
                ]
            )


def _build_inverted_index(
    vectors: pa.ListArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to the row indices and weights of its non-zero entries."""
    weights = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    terms = np.arange(len(weights)) - (np.cumsum(lengths) - lengths)[rows]
    entries = np.flatnonzero(weights)
    entries = entries[np.argsort(terms[entries], kind="stable")]
    entries_by_term = np.split(entries, np.flatnonzero(np.diff(terms[entries])) + 1)
    return {
        terms[group[0]]: (rows[group], weights[group])
        for group in entries_by_term
        if len(group)
    }


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without sorting, breaking ties by lowest index."""
    cutoff_index = max(len(scores) - k, 0)
    cutoff = np.partition(scores, cutoff_index)[cutoff_index]
    top_indices = np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]
    return top_indices[scores[top_indices] != _EXCLUDED_SCORE]
