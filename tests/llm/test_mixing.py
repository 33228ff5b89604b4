import random
from collections import Counter
from math import comb, prod, sqrt
from statistics import mean, stdev

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import frame, collect_checked_rows, with_conflicting_columns
from touchline.llm.hypergeometric import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from touchline.llm.mixing import MixConfig, mix_sources, split_quotas

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    category_sizes, trials = (4, 0, 7, 1, 3), 20_000
    cumulative_sizes = lit([0, 4, 4, 11, 12, 15]).cast("array<long>")
    samples_df = spark.range(trials).select(
        sample_multivariate_hypergeometric(
            cumulative_sizes, len(category_sizes), lit(6), col("id")
        )
    )
    frequencies = Counter(
        tuple(b - a for a, b in zip(row[0], row[0][1:])) for row in samples_df.collect()
    )
    for counts, observed in frequencies.items():
        expected = (
            trials
            * prod(map(comb, category_sizes, counts))
            / comb(sum(category_sizes), 6)
        )
        assert sum(counts) == 6 and abs(observed - expected) < 5 * sqrt(expected)


def test_large_population_samples_have_expected_mean_and_stdev(spark):
    population_size, num_successes, num_draws = map(
        lit, (10**10, 10**10 - 40_000, 5 * 10**9)
    )
    samples_df = spark.range(200).select(
        sample_hypergeometric(population_size, num_successes, num_draws, col("id"))
    )
    failures = [5 * 10**9 - row[0] for row in samples_df.collect()]
    assert mean(failures) == pytest.approx(20_000, abs=30) and stdev(
        failures
    ) == pytest.approx(100, rel=0.2)


@pytest.mark.parametrize("shards", [1, 37])
def test_split_quotas_assigns_each_draw_once_and_balances_shards(spark, shards):
    quotas = [1000, 0, 3, 411, 1]
    rows = split_quotas(
        frame(spark, enumerate(quotas), "source_no int, blocks long"), shards, seed=0
    ).collect()
    assignments = [
        (row.source_no, row.first_draw + draw, row.shard)
        for row in rows
        for draw in range(row.draws)
    ]
    assert sorted(entry[:2] for entry in assignments) == [
        (source_no, draw)
        for source_no, size in enumerate(quotas)
        for draw in range(size)
    ]
    shard_counts = Counter(entry[2] for entry in assignments)
    assert (
        sorted(shard_counts) == list(range(shards))
        and max(shard_counts.values()) - min(shard_counts.values()) <= 1
    )


def test_mix_meets_targets_and_interleaves_sources_regardless_of_partitioning(
    spark, configure, stays_in_the_jvm
):
    # In code point order the weights are 5, 2, 1 and 5. "B" hits its repetition cap first, and redistributing
    # its excess pushes the null source to its cap too.
    sizes = {"a": 6000, "B": 200, "é": 2700, None: 1600}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    random.Random(0).shuffle(sources)
    docs = frame(
        spark,
        [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)],
        DOCS_SCHEMA,
    )
    config = MixConfig((5, 2, 1), shards=5, block_words=20)
    mix = mix_sources(docs, config)
    assert (
        "ShuffledHashJoin" in stays_in_the_jvm[-1]
        and "Broadcast" not in stays_in_the_jvm[-1]
    )

    usage = mix.usage().collect()
    targets = {"B": 600, None: 4800, "a": 3400, "é": 1700}
    for source, target in targets.items():
        group_rows = [row for row in usage if sources[row.doc_id] == source]
        assert {(row.size, row.source_size, row.target) for row in group_rows} == {
            (10, sizes[source], target)
        }
        assert sum(row.taken for row in group_rows) == target
        assert {row.taken for row in group_rows} <= {
            10 * (target // sizes[source]),
            -10 * (-target // sizes[source]),
        }

    sampled_rows = mix.documents().collect()
    assert (
        len({(row.doc_id, row.pass_no) for row in sampled_rows})
        == len(sampled_rows)
        == 1050
    )
    for shard in range(5):
        group_rows = [row for row in sampled_rows if row.shard == shard]
        assert sorted(row.position for row in group_rows) == list(range(210))
        assert {row.source for row in group_rows} == set(sizes)
    configure({"spark.sql.shuffle.partitions": 9})
    assert set(mix_sources(docs.repartition(3), config).documents().collect()) == set(
        sampled_rows
    )


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None, "a"),
        (2, " ", "wordless"),
        *[(3, "x\ty", "a")] * 2,
        (None, "z", "a"),
        (4, "unnamed source", "b"),
    ]
    docs.append((5, "w " * 299_993, None))
    config = MixConfig({"a": 1, None: 1, "wordless": 9}, total_share=0.75)
    mix = mix_sources(with_conflicting_columns(frame(spark, docs, DOCS_SCHEMA)), config)
    small_doc_usage = [
        (1, 0, 15, 0),
        (2, 0, 0, 0),
        *[(3, 2, 15, 6)] * 2,
        (None, 1, 15, 3),
        (4, 2, 0, 0),
    ]
    assert Counter(
        (row.doc_id, row.size, row.target, row.taken) for row in mix.usage().collect()
    ) == Counter([*small_doc_usage, (5, 299_993, 224_985, 224_985)])
    assert Counter(
        tuple(row.values()) for row in collect_checked_rows(mix.resampled())
    ) == {docs[2]: 6, docs[4]: 3, docs[6]: 1}
