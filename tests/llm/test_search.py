import math
import random

from pyspark.sql.functions import col

from tests.llm.corpora import frame, plan_of, with_conflicting_columns
from touchline.llm.search import quantize, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def test_blockwise_search_matches_brute_force_including_ties(spark):
    rng = random.Random(0)
    ids = rng.sample(range(-500, 500), 300)
    rows = [
        (vec_id, rng.choices([0, 0, 0, 1, -1, 2], k=rng.randint(0, 9)))
        for vec_id in ids
    ]
    expected = []
    for query_id, query in rows[:70]:
        scores = [
            (sum(x * y for x, y in zip(query, vector)), -vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank + 1, -neg_id, score)
            for rank, (score, neg_id) in enumerate(sorted(scores)[:-8:-1])
        ]
    result = top_inner_products(
        frame(spark, rows[:70], VECTORS_SCHEMA),
        frame(spark, rows, VECTORS_SCHEMA),
        k=7,
        block_rows=40,
    )
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert "Broadcast" not in plan_of(result) and "Cartesian" not in plan_of(result)


def test_handles_edge_case_rows(spark):
    large_value = 3_000_000_001
    valid_rows = [
        (1, [large_value]),
        (2, [large_value, 1]),
        (2, [large_value, 1]),
        (3, []),
        (4, [0] * 100_000 + [5]),
    ]
    vectors_df = with_conflicting_columns(
        frame(
            spark,
            [*valid_rows, (None, [1]), (5, None), (6, [1, None]), (7, [2**40])],
            VECTORS_SCHEMA,
        )
    )
    result = top_inner_products(
        vectors_df.filter("vec_id IN (1, 5, 6, 7)"), vectors_df, k=9, skip_own_id=False
    ).collect()
    assert sorted(map(tuple, result)) == [
        (1, 1, 1, large_value**2),
        (1, 2, 2, large_value**2),
        (1, 3, 3, 0),
        (1, 4, 4, 0),
    ]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = frame(
        spark,
        [([0.5, -0.001, 0.999, None, math.nan, -math.inf],)],
        "embedding array<float>",
    )
    assert df.select(quantize(col("embedding"), 256)).first()[0] == [
        128,
        -1,
        255,
        None,
        None,
        None,
    ]
