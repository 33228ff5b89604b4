"""Cluster players into roles by action location and shot frequency."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from touchline.functions.events import is_type
from touchline.functions.pitch import cell_x, cell_y, grid_cell, has_grid_position
from touchline.models.similarity import MIN_ACTIONS
from touchline.sources.files import materialize

FEATURES = ("depth", "width", "shot_share")


def build_style_features(
    events: DataFrame, min_actions: int = MIN_ACTIONS
) -> DataFrame:
    """Compute the mean grid column, mean grid row and shot share of players with at least ``min_actions`` on the grid."""
    return (
        events.filter(has_grid_position() & col("from_player.id").isNotNull())
        .withColumn("cell", grid_cell("start_loc"))
        .groupBy(col("from_player.id").alias("player_id"))
        .agg(
            count("*").alias("actions"),
            avg(cell_x()).alias("depth"),
            avg(cell_y()).alias("width"),
            avg(is_type("SHOT").cast("int")).alias("shot_share"),
        )
        .filter(col("actions") >= min_actions)
    )


def cluster_player_roles(
    events: DataFrame, num_roles: int = 8, seed: int = 0
) -> DataFrame:
    """Add ``role_no`` to the output of :func:`build_style_features`, using k-means on the standardised features."""
    style_features = materialize(build_style_features(events), "styles")
    if style_features.isEmpty():
        return style_features.withColumn("role_no", lit(0))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="style"),
        StandardScaler(inputCol="style", outputCol="features", withMean=True),
        KMeans(k=num_roles, seed=seed, maxIter=60, tol=5e-3, predictionCol="role_no"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(style_features)
        .transform(style_features)
        .select(*style_features.columns, "role_no")
    )
