"""Shared classifier utilities: time-based train/test split, model fitting and probability clipping."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

# Data published at or after this timestamp is held out for out-of-time evaluation.
HOLDOUT_FROM = datetime(2026, 3, 1, tzinfo=UTC)

_PRIOR_WEIGHT = 1e-3
_MIN_PROBABILITY = 1e-9


def fit_classifier(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    classes: int = 2,
    penalty: float = 1e-3,
) -> PipelineModel:
    """Fit a logistic regression on the rows of ``df`` where ``is_test`` is false.

    A low-weight pseudo-observation is added per class, so fitting works even if a class has no examples.
    """
    train_df = df.filter(~col("is_test")).select(
        label.cast("double").alias("label"), lit(1.0), *feature_cols
    )
    prior_df = df.sparkSession.range(0, classes, numPartitions=1).select(
        "id", lit(_PRIOR_WEIGHT), *(lit(0.0) for _ in feature_cols)
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(
            weightCol="weight",
            regParam=penalty,
            maxIter=50,
            tol=1e-5,
            probabilityCol="chances",
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.union(prior_df).toDF("label", "weight", *feature_cols)
    )


def class_probability(label: int) -> Column:
    """Return the predicted probability of class ``label``, clipped to exclude 0 and 1."""
    return clamp(
        vector_to_array(col("chances"))[label], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))
