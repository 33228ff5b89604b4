"""Tests for tokenization, salted joins, cumulative offsets, duplicate rows and connected components."""

import random
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, length, lit, spark_partition_id, when

from tests.llm.corpora import frame
from touchline.llm.components import connected_components
from touchline.llm.frames import (
    salted_join,
    with_first_occurrence,
    with_cumulative_offset,
)
from touchline.llm.rows import assign_node_ids, join_source_rows
from touchline.llm.words import PUNCTUATION, WHITESPACE, batch_texts, split_words

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@given(st.lists(st.text("aB0é中 \t\n\x0b\x00\x1f,_\xa0", max_size=40), max_size=5))
def test_split_words_matches_regex_without_hash_collisions(texts):
    patterns = {
        WHITESPACE: rb"[^\x20\x09-\x0D]+",
        PUNCTUATION: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for separators, pattern in patterns.items():
        words = split_words([text.encode() for text in texts], separators)
        tokens = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
        tokens_by_text = [
            tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        assert tokens_by_text == [
            re.findall(pattern, text.encode().lower()) for text in texts
        ]
        assert (
            len(set(zip(tokens, words.hashes())))
            == len(set(tokens))
            == len(set(words.hashes()))
        )


def test_batching_does_not_split_texts():
    assert list(
        batch_texts(pa.array(["skipped", "abc", None, "defgh", "i"])[1:], 4)
    ) == [[b"abc", b"", b"defgh"], [b"i"]]


def crowded_rows(spark):
    """Build a skewed DataFrame in which every third row has key 0."""
    return spark.range(30_000).withColumn(
        "k", when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    )


def max_partition_fraction(rows):
    return max(Counter(row.task for row in rows).values()) / len(rows)


def test_first_occurrence_spreads_hot_key_across_partitions(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    rows = (
        with_first_occurrence(crowded_rows(spark), "k", "id")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    min_id_by_key = {row.k: row.id for row in sorted(rows, key=lambda row: -row.id)}
    assert len(rows) == 30_000 and all(
        row.first == min_id_by_key[row.k] for row in rows
    )
    assert max_partition_fraction(rows) < 0.1


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    lookup_df = spark.range(4000).select(
        col("id").alias("k"), (col("id") + 1).alias("value")
    )
    joined_df = salted_join(crowded_rows(spark), lookup_df, "k", col("id"), "left")
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == 30_000 and all(
        row.value == (row.k + 1 if row.k < 4000 else None) for row in rows
    )
    assert max_partition_fraction(rows) < 0.1


def test_heavily_duplicated_row_is_numbered_and_joined_without_skew(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    doc_id = when(col("id") % 3 > 0, col("id"))
    docs = spark.range(120_000).select(
        doc_id.alias("doc_id"), concat_ws("-", lit("text"), doc_id).alias("text")
    )
    nodes_df = assign_node_ids(docs, size=length("text"))
    joined_df = join_source_rows(nodes_df, docs).filter(
        length("row.text") == col("size")
    )
    for result in (nodes_df, joined_df):
        rows = result.select(
            "node.key.doc_id", "node.repeat", spark_partition_id().alias("task")
        ).collect()
        assert sorted(row.repeat for row in rows if row.doc_id is None) == list(
            range(1, 40_001)
        )
        assert [row.repeat for row in rows if row.doc_id is not None] == [1] * 80_000
        assert max_partition_fraction(rows) < 0.1


def test_offsets_are_contiguous_per_group_regardless_of_partitioning(spark, configure):
    group = when(col("id") % 3 > 0, "large")
    weight = col("id") % 7 + 1
    df = spark.range(3000).withColumns({"group": group, "weight": weight})

    def collect_offsets():
        offsets_df = with_cumulative_offset(
            df, col("weight"), col("id"), 5, ["group"], tier=col("id") % 2
        )
        return offsets_df.withColumn("task", spark_partition_id()).collect()

    baseline_rows = collect_offsets()
    configure(MANY_PARTITIONS_CONF)
    repartitioned_rows = collect_offsets()
    assert {row.id: row.offset for row in baseline_rows} == {
        row.id: row.offset for row in repartitioned_rows
    }
    assert max_partition_fraction(repartitioned_rows) < 0.1
    for name in ("large", None):
        group_rows = sorted(
            (row for row in repartitioned_rows if row.group == name),
            key=lambda row: row.offset,
        )
        assert [row.offset for row in group_rows] == [
            0,
            *accumulate(row.weight for row in group_rows[:-1]),
        ]
        assert [row.id % 2 for row in group_rows] == sorted(
            row.id % 2 for row in group_rows
        )


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 500)),
        (7, 7),
        (8, None),
        (1, 2),
        (2, 1),
    ]
    roots = connected_components(frame(spark, edges, "node long, root long")).collect()
    expected = (
        dict.fromkeys(range(101, 140), 100)
        | dict.fromkeys(range(201, 501), 200)
        | {2: 1}
    )
    assert sorted(map(tuple, roots)) == sorted(expected.items())
