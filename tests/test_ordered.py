"""Tests for running aggregates over sliced partitions and joins on skewed keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lag,
    last,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tests.builders import values
from touchline.operators import ordered
from touchline.operators.joins import join_lookup, with_rank
from touchline.operators.ordered import (
    SLICE,
    KeyOrder,
    running_max,
    latest,
    running_row_number,
    previous_row,
    total,
)
from touchline.session import SLICE_ROWS_KEY


@pytest.fixture
def rows(spark):
    rng = random.Random(0)
    data = [
        (
            rng.choice(["hot", "hot", None, "", f"k{rng.randrange(30)}"]),
            rng.choice([-(2**62), 0, 5, n]),
            n,
            value,
        )
        for n in range(900)
        for value in [rng.choice([None, None, None, rng.randrange(-50, 50)])]
    ]
    return spark.createDataFrame(
        data, "key string, major bigint, minor int, value bigint"
    )


@pytest.mark.parametrize("slice_rows", [1, 40, 10**6])
@pytest.mark.parametrize("direction", [asc, desc])
def test_scan_matches_native_window_functions(configure, rows, slice_rows, direction):
    configure({SLICE_ROWS_KEY: slice_rows})
    order = KeyOrder.measure(rows, ["key"], ["major", "minor"])
    value = col("value")
    window = Window.partitionBy("key").orderBy(direction("major"), direction("minor"))
    cases = {
        "number": (running_row_number(), row_number()),
        "sum": (total(value), F.sum(zeroifnull(value))),
        "peak": (running_max(value), F.max(value)),
        "known": (latest(value), last(value, ignorenulls=True)),
        "before": (previous_row("value"), lag(struct("value"))),
    }
    actual = (order.backward() if direction is desc else order).scan(
        rows, **{n: s for n, (s, _) in cases.items()}
    )
    expected = rows.withColumns(
        {name: function.over(window) for name, (_, function) in cases.items()}
    )
    assert values(actual, "minor", *cases) == values(expected, "minor", *cases)


def test_hot_key_is_sliced_evenly_despite_bursty_rows(spark, configure):
    configure({SLICE_ROWS_KEY: 2_000})
    row_id = col("id")
    is_hot = (row_id < 30_000) | (row_id > 89_990)
    key = when(is_hot, -1).otherwise((row_id / 100).cast("int"))
    position = when(row_id < 30_000, row_id).otherwise(row_id * 10**9)
    df = spark.range(90_000).select(key.alias("key"), position.alias("at"))
    order = KeyOrder.measure(df, ["key"], ["at"])
    assert len(order.cuts) == 1
    assert (
        order.sliced(df).groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < 4_000
    )


@pytest.mark.parametrize("crowded_rows", [0, 10_000])
def test_large_table_scans_share_one_shuffle_with_bounded_partitions(
    spark, configure, crowded_rows
):
    configure({SLICE_ROWS_KEY: 1_000})
    row_count = 30_000 + 4_000 * spark.sparkContext.defaultParallelism
    row_id = col("id")
    df = spark.range(row_count).withColumn(
        "key", when(row_id >= crowded_rows, (row_id / 10).cast("int"))
    )
    order = KeyOrder.measure(df, ["key"], ["id"])
    scanned = order.scan(
        order.backward().scan(df, left=running_row_number()),
        number=running_row_number(),
    )
    result = scanned.select(
        spark_partition_id().alias("task"),
        (col("left") + col("number") - 1).alias("size"),
    )
    assert (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    actual = result.toPandas()
    assert (
        sorted(actual["size"])
        == [10] * (row_count - crowded_rows) + [crowded_rows] * crowded_rows
    )
    assert actual["task"].value_counts().max() < 7_000


def test_slice_count_is_bounded(spark, configure, monkeypatch):
    configure({SLICE_ROWS_KEY: 10})
    monkeypatch.setattr(ordered, "MAX_SLICES", 16)
    order = KeyOrder.measure(
        spark.range(100_000).withColumn("key", lit(1)), ["key"], ["id"]
    )
    assert 12 <= sum(map(len, order.cuts.values())) <= 20


def test_lookup_against_large_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(90_000).withColumn("key", when(col("id") >= 30_000, col("id")))
    joined = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert sum(row["count"] == 30_000 for row in joined.collect()) == 30_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_ties_share_a_rank_and_leave_a_gap(spark):
    df = spark.createDataFrame(
        [(1, 9, 0), (1, 9, 0), (1, 9, -1), (1, 3, 8), (2, 0, 0)],
        "group int, a int, b int",
    )
    ranked = with_rank(df, "group", ["a", "b"])
    assert values(ranked, "group", "standing") == [
        (1, 1),
        (1, 1),
        (1, 3),
        (1, 4),
        (2, 1),
    ]
