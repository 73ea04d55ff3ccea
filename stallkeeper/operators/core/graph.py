"""Connected components of a large graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    when,
)

from stallkeeper.functions.documents import record
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.session import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to the smallest node of its component, `root`. The roots themselves have no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration halves long paths, and the edge count never grows.
    """
    directed = input_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(directed.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    joined = lookup_join(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    source = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, "high")
    return joined.select(source.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an edge to a smaller node has degree one."""
    endpoints = array(
        record(node=col("high"), points=True), record(node=col("low"), points=False)
    )
    nodes = (
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(F.max("points").alias("points"), count("*").alias("degree"))
    )
    return nodes.filter(col("points") & (col("degree") > 1)).isEmpty()
