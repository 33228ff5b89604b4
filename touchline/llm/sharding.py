"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Connected nodes start in random shards. Each sweep joins nodes to their neighbours' shard assignments and proposes
moving each node to a shard with more of its neighbours. Move quotas net out opposing moves and allocate each
shard's remaining capacity, prioritizing the highest gains. Isolated nodes do not affect the edge cut, so they are
assigned last to fill each shard to capacity.
"""

import json
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    from_json,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    sha2,
    stack,
    struct,
    unhex,
    when,
)

from touchline.llm.frames import (
    salted_join,
    store,
    store_with_cleanup,
    integer_divide,
    with_first_occurrence,
    with_cumulative_offset,
)
from touchline.llm.rows import assign_node_ids, unpack_rows, join_source_rows

# The quota matrix is quadratic in the shard count. This limit keeps it small enough for planning.
MAX_SHARDS = 1024


def text_size(text: Column) -> Column:
    """Return the UTF-8 byte length of ``text`` plus a trailing newline. Null counts as just the newline."""
    return (coalesce(octet_length(text), lit(0)) + 1).cast("long")


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, balancing shards by ``size`` and co-locating each ``group``.

    By default, the size is :func:`text_size` and documents are grouped by identical text. A row with a null group,
    such as one with null text, has no edges; a null size counts as 0. A group too large for one shard is split.
    Every row gets its own slot, including duplicates and rows without an ID. Texts are never split, regardless of
    length; see :func:`assign_balanced_shards` for the balance guarantees. Other columns pass through, and empty
    input gives empty output.
    """
    size = (
        text_size(col("text")) if size is None else coalesce(size, lit(0)).cast("long")
    )
    group = unhex(sha2("text", 256)) if group is None else group

    def assign_shards() -> DataFrame:
        nodes = store(assign_node_ids(docs, size=size, group=group), "nodes")
        edges = with_first_occurrence(nodes, "group", "node", min_rows=2).select(
            "node", col("first").alias("neighbour")
        )
        return assign_balanced_shards(
            nodes.select("node", "size"), edges, num_shards, seed=seed
        )

    sharded_df = join_source_rows(
        store_with_cleanup(docs.sparkSession, "shards", assign_shards), docs
    )
    return unpack_rows(sharded_df, shard=col("shard"), slot=col("slot"))


def assign_balanced_shards(
    nodes: DataFrame,
    edges: DataFrame,
    num_shards: int,
    max_sweeps: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Assign each unique ``node`` a ``shard`` and a zero-based ``slot``, keeping the edge cut small.

    A shard's total ``size`` differs from the mean by at most the largest node's size. With unit sizes, counts
    differ by at most one. ``edges`` (``node``, ``neighbour``) are undirected; duplicates, self-loops and edges to
    unknown nodes are ignored. ``nodes`` is read several times, so it should be materialized.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    nodes = nodes.select("node", "size")
    total_size = nodes.agg(F.sum("size")).first()[0] or 0
    capacity = [
        total_size // num_shards + (shard < total_size % num_shards)
        for shard in range(num_shards)
    ]

    both_directions = stack(lit(2), "node", "neighbour", "neighbour", "node").alias(
        "node", "neighbour"
    )
    symmetric_edges = store(
        edges.filter(col("node") != col("neighbour"))
        .select(both_directions)
        .distinct(),
        "edges",
    )
    random_shard = pmod(F.hash(lit(seed), "node"), num_shards)
    initial_labels = store(
        nodes.join(symmetric_edges.select("node").distinct(), "node").withColumn(
            "shard", random_shard
        ),
        "labels",
    )
    labels, loads = _propagate_labels(
        initial_labels, symmetric_edges, capacity, max_sweeps, seed
    )
    if any(loads[shard] > capacity[shard] for shard in loads):
        labels, loads = _evict_overflow(labels, capacity, seed)

    unassigned_df = with_cumulative_offset(
        nodes.join(labels, "node", "left_anti"), col("size"), col("node"), seed
    )
    shard_boundaries = _array_literal(
        list(
            accumulate(
                capacity[shard] - loads[shard] for shard in range(num_shards - 1)
            )
        )
    )
    midpoint = col("offset") + integer_divide(col("size"), 2)
    fill_labels = unassigned_df.select(
        "node",
        F.size(F.filter(shard_boundaries, lambda end: end <= midpoint)).alias("shard"),
    )
    assignments = store(labels.select("node", "shard").union(fill_labels), "placed")
    return with_cumulative_offset(
        assignments, lit(1), col("node"), seed + 1, ["shard"]
    ).withColumnRenamed("offset", "slot")


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, capacity: list[int], max_sweeps: int, seed: int
) -> tuple[DataFrame, Counter]:
    """Run label propagation and return the node assignments and shard loads.

    Stops when no node can improve, two sweeps bring no improvement, or ``max_sweeps`` is reached.
    """
    degrees = store(edges.groupBy("neighbour").count(), "degrees")
    local_edge_counts: list[int] = []
    while True:
        proposals = store(
            _propose_moves(
                labels, edges, degrees, towards_lesser=len(local_edge_counts) % 2 == 0
            ),
            "wishes",
        )
        aggregations = (
            F.sum("size").alias("size"),
            F.sum("links").alias("links"),
            F.max("can_gain").alias("can_gain"),
        )
        flows = proposals.groupBy("shard", "target").agg(*aggregations).collect()
        loads: Counter = Counter()
        for flow in flows:
            loads[flow.shard] += flow.size
        local_edge_counts.append(sum(flow.links for flow in flows))
        stalled = (
            len(local_edge_counts) > 2
            and local_edge_counts[-1] <= local_edge_counts[-3]
        )
        if (
            stalled
            or len(local_edge_counts) > max_sweeps
            or not any(flow.can_gain for flow in flows)
        ):
            return proposals, loads
        labels = store(
            _apply_moves(
                proposals,
                _compute_move_quotas(flows, loads, capacity),
                len(capacity),
                seed,
            ),
            "labels",
        )


def _propose_moves(
    labels: DataFrame, edges: DataFrame, degrees: DataFrame, towards_lesser: bool
) -> DataFrame:
    """Return each node's intra-shard edge count (``links``), and the ``target`` and ``gain`` of any improving move.

    Sweeps alternate between moving towards neighbours with lower IDs and those with higher IDs. Otherwise, two
    neighbours would swap shards indefinitely.
    """
    neighbour_labels = labels.select(col("node").alias("neighbour"), "shard")
    is_eligible = (
        col("neighbour") < col("node")
        if towards_lesser
        else col("neighbour") > col("node")
    )
    votes = salted_join(
        edges, neighbour_labels, "neighbour", col("node"), counts=degrees
    )
    votes = votes.groupBy("node", "shard").agg(
        count("*").alias("links"), F.max(is_eligible).alias("leads")
    )
    candidates = votes.groupBy("node").agg(
        collect_list(struct("links", "shard", "leads")).alias("options")
    )

    current = get(
        F.filter("options", lambda candidate: candidate["shard"] == col("shard")), 0
    )
    local_degree = coalesce(current["links"], lit(0))
    best = array_max(F.filter("options", lambda candidate: candidate["leads"]))
    return labels.join(candidates, "node", "left").select(
        *labels.columns,
        local_degree.alias("links"),
        when(best["links"] > local_degree, best["shard"]).alias("target"),
        (best["links"] - local_degree).alias("gain"),
        (array_max("options.links") > local_degree).alias("can_gain"),
    )


def _compute_move_quotas(
    flows: list[Row], loads: Counter, capacity: list[int]
) -> list[int]:
    """Return the total size allowed to move between each pair of shards, as a row-major source-by-target matrix."""
    requested = Counter(
        {
            (flow.shard, flow.target): flow.size
            for flow in flows
            if flow.target is not None
        }
    )
    net_flows = requested - Counter(
        {(target, shard): size for (shard, target), size in requested.items()}
    )
    demand: Counter = Counter()
    for (_, target), size in net_flows.items():
        demand[target] += size

    def compute_quota(shard: int, target: int) -> int:
        available = min(max(capacity[target] - loads[target], 0), demand[target])
        net_flow = net_flows[shard, target]
        return (
            requested[shard, target]
            - net_flow
            + net_flow * available // max(demand[target], 1)
        )

    return [
        compute_quota(shard, target)
        for shard in range(len(capacity))
        for target in range(len(capacity))
    ]


def _apply_moves(
    proposals: DataFrame, quotas: list[int], num_shards: int, seed: int
) -> DataFrame:
    moves = proposals.filter(col("target").isNotNull())
    ranked_df = with_cumulative_offset(
        moves,
        col("size"),
        col("node"),
        seed,
        ["shard", "target"],
        _priority_tier("gain"),
    )
    within_quota = (
        col("offset") + col("size")
        <= _array_literal(quotas)[col("shard") * num_shards + col("target")]
    )
    updated_df = ranked_df.select(
        "node",
        "size",
        when(within_quota, col("target")).otherwise(col("shard")).alias("shard"),
    )
    return updated_df.union(
        proposals.filter(col("target").isNull()).select(updated_df.columns)
    )


def _evict_overflow(
    labels: DataFrame, capacity: list[int], seed: int
) -> tuple[DataFrame, Counter]:
    """Trim each shard to its capacity, retaining the nodes with the most intra-shard edges first."""
    ranked_df = with_cumulative_offset(
        labels, col("size"), col("node"), seed, ["shard"], _priority_tier("links")
    )
    retained_df = store(
        ranked_df.filter(
            col("offset") + col("size") <= _array_literal(capacity)[col("shard")]
        ),
        "labels",
    )
    return retained_df, Counter(
        dict(retained_df.groupBy("shard").sum("size").collect())
    )


def _priority_tier(count_col: str) -> Column:
    """Bucket counts on a log2 scale, with higher counts sorting first."""
    return -floor(log2(col(count_col) + 1))


def _array_literal(values: list[int]) -> Column:
    """Build a constant array column from a single literal, regardless of its length."""
    return from_json(lit(json.dumps(values)), "array<long>")
