"""Connected components by alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the size of a component, regardless of its diameter, and the
number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from loadgate.operators.joins import hash_salt, join_skewed
from loadgate.storage import materialize_parquet


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect every edge to the smallest neighbour of its lower endpoint."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return join_skewed(
        edges, min_neighbours, ["low"], hash_salt("high"), "left"
    ).select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        join_skewed(edges, min_neighbours, ["high"], hash_salt("low"))
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("leaf")
    )
    return degrees.where((col("leaf") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each connected `node` to its `component`, identified by the component's smallest node.

    Args:
        edge_list: Two columns of the same orderable type, the endpoints of each undirected edge.
    """
    src, dst = edge_list.columns
    edges = materialize_parquet(
        edge_list.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .where(col("high") != col("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_parquet(_small_star(_large_star(edges)))
    return edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    ).distinct()
