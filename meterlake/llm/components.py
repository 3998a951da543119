"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from meterlake.session import Store


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Map each vertex ``id`` to its ``component``'s smallest id, omitting that root vertex.

    ``input_edges`` has two vertex id columns. Each iteration uses pointer jumping to halve path
    lengths: every vertex is pointed at its smallest neighbour's smallest neighbour, and its other
    edges are rewired to the pointer targets. The edge count never grows, and no adjacency lists
    are collected.
    """
    edges = store(
        _canonicalize_edges(
            input_edges.toDF("one", "other").withColumn("moved", lit(True))
        )
    )
    while not edges.filter("moved").isEmpty():
        # Materialize the aggregate so Spark can split join partitions skewed by high-degree vertices.
        min_neighbours = store(edges.groupBy("id").agg(F.min("component")))
        rewired_edges = (
            edges.join(min_neighbours.toDF("id", "own"), "id")
            .join(min_neighbours.toDF("component", "further"), "component", "left")
            .selectExpr(
                "if(component = own, id, own) AS one",
                "coalesce(further, component) AS other",
                "component <> own OR further IS NOT NULL AS moved",
            )
        )
        edges = store(_canonicalize_edges(rewired_edges))
    return edges.select("id", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger to the smaller id, and deduplicate them."""
    return (
        edges.filter("one <> other")
        .groupBy(
            greatest("one", "other").alias("id"),
            least("one", "other").alias("component"),
        )
        .agg(F.max("moved").alias("moved"))
    )
