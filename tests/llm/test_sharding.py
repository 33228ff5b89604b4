import random
from collections import Counter, defaultdict

from tests.llm.corpora import (
    frame,
    random_text,
    collect_checked_rows,
    with_conflicting_columns,
)
from touchline.llm.sharding import assign_balanced_shards, shard_documents


def assert_contiguous_slots(rows):
    counts = Counter(row["shard"] for row in rows)
    expected_slots = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected_slots


def test_label_propagation_finds_communities_and_balances_shards(
    spark, stays_in_the_jvm
):
    rng = random.Random(0)
    nodes = rng.sample(range(10_000), 402)
    communities = [nodes[start : start + 6] for start in range(0, len(nodes), 6)]
    edges = [
        (src, dst)
        for members in communities
        for src in members
        for dst in members
        if src < dst
    ]
    edges += [tuple(rng.sample(nodes, 2)) for _ in range(50)]
    degenerate_edges = [
        (nodes[0], nodes[0]),
        (nodes[0], None),
        (nodes[0], -1),
        edges[0],
    ]
    nodes_df = frame(spark, [(node, 1) for node in nodes], "node long, size long")
    edges_df = frame(spark, edges + degenerate_edges, "node long, neighbour long")
    rows = assign_balanced_shards(nodes_df, edges_df, 4, max_sweeps=4).collect()
    shard_by_node = {row.node: row.shard for row in rows}
    assert sorted(Counter(shard_by_node.values()).values()) == [100, 100, 101, 101]
    assert_contiguous_slots(rows)
    # A random assignment would cut about 75% of the edges.
    assert sum(
        shard_by_node[src] != shard_by_node[dst] for src, dst in edges
    ) < 0.25 * len(edges)


def test_colocates_duplicates_and_balances_bytes_regardless_of_partitioning(
    spark, configure
):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(5, 60)) for _ in range(900)]
    docs = frame(spark, enumerate(texts + rng.choices(texts[:60], k=200)))
    rows = shard_documents(docs, 7).collect()
    shard_bytes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_bytes[row.shard] += len(row.text) + 1
        shards_by_text[row.text].add(row.shard)
    assert len(rows) == 1100 and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert all(
        abs(shard_bytes[shard] - shard_bytes.total() / 7) <= max(map(len, texts)) + 1
        for shard in range(7)
    )
    assert_contiguous_slots(rows)
    configure({"spark.sql.shuffle.partitions": 9})
    assert set(shard_documents(docs.repartition(3), 7).collect()) == set(rows)


def test_splits_oversized_duplicate_group_across_shards(spark):
    docs = frame(
        spark,
        [
            (doc_id, "copy" if doc_id % 3 == 0 else f"{doc_id:04}")
            for doc_id in range(1200)
        ],
    )
    rows = shard_documents(docs, 8).collect()
    assert set(Counter(row.shard for row in rows).values()) == {150}
    assert max(Counter(row.shard for row in rows if row.text == "copy").values()) > 140


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, None),
        (3, ""),
        *[(4, "twice")] * 2,
        (4, "other"),
        *[(None, None)] * 2,
        (5, "é" * 1_000_000),
    ]
    rows = collect_checked_rows(
        shard_documents(
            with_conflicting_columns(frame(spark, docs)).selectExpr(
                "*", "'old' AS shard"
            ),
            16,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(docs)
    assert all(0 <= row["shard"] < 16 for row in rows)
    assert_contiguous_slots(rows)
