"""Utilities for avoiding repeated evaluation of expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive expression as a column, evaluating it only once per row.

    Catalyst inlines a projected expression into each filter that uses it, but does not inline generator output.
    """
    return df.withColumn(col_name, explode(array(expr)))
