"""Joins and rankings that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has at most one row per join key.

    The join is null-safe. This lets null keys match and forces a separate shuffle for an aggregated
    ``lookup_df``, without which adaptive query execution (AQE) cannot split a skewed join.
    Spark decides whether to broadcast ``lookup_df`` based on its measured size.
    """
    renamed_lookup = lookup_df.withColumnsRenamed(
        {key: f"_key_{key}" for key in join_keys}
    )
    join_condition = [col(key).eqNullSafe(col(f"_key_{key}")) for key in join_keys]
    return df.join(renamed_lookup, join_condition, how).drop(
        *(f"_key_{key}" for key in join_keys)
    )


def with_rank(df: DataFrame, group_col: str, score_cols: Sequence[str]) -> DataFrame:
    """Add ``standing``, each row's rank within its group by descending ``score_cols``, like SQL ``RANK``.

    The window runs over the group's distinct scores, whose cardinality stays low regardless of row count.
    """
    window = (
        Window.partitionBy(group_col)
        .orderBy(*map(desc, score_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (coalesce(F.sum("count").over(window), lit(0)) + 1).cast("int")
    score_ranks = (
        df.groupBy(group_col, *score_cols)
        .count()
        .select(group_col, *score_cols, rank.alias("standing"))
    )
    return join_lookup(df, score_ranks, [group_col, *score_cols], "inner")
