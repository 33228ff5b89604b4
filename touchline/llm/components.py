"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Both steps reconnect nodes to the minimum node in a neighbourhood and never increase the edge count. They
converge to one star per component, in a logarithmic number of iterations in practice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from touchline.llm.frames import store, with_first_occurrence


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node in the undirected ``input_edges`` (``node``, ``root``) to the minimum node of its component.

    The minimum node itself has no row. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    ordered_endpoints = (
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    )
    edges = store(
        input_edges.filter(col("node") != col("root"))
        .select(*ordered_endpoints)
        .distinct(),
        "links",
    )
    while not _is_star_forest(edges):
        edges = store(_small_star_step(_large_star_step(edges)), "links")
    return edges


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = with_first_occurrence(
        _symmetrize_edges(edges), "centre", "neighbour"
    ).filter(col("neighbour") > col("centre"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("first", "centre").alias("root")
    ).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("root") == col("first"), col("node")).otherwise(col("root"))
    return (
        with_first_occurrence(edges, "node", "root")
        .select(source_node.alias("node"), col("first").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return (
        nodes.filter((col("degree") > 1) & (col("least") < col("centre"))).count() == 0
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "neighbour")
    )
