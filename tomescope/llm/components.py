"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tomescope.llm.columns import join_stats
from tomescope.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the (`left`, `right`) edges with a representative node as `component`, ignoring self-loops.

    Each iteration merges every node into the minimum of itself and its neighbours. Ordering nodes by value collapses
    star graphs immediately. Every third iteration orders by a reseeded hash, so long chains need only a logarithmic
    number of iterations (Bögeholz, Brand and Todor 2020). Neighbours are aggregated before the shuffle, and label joins
    are broadcast or salted, so no single task receives all edges of a high-degree node. Reads `edges_df` several times.
    """
    edges_df = edges_df.select("left", "right").filter(col("left") != col("right"))
    contractions = []
    while not edges_df.isEmpty():
        contractions.append(materialize(_min_neighbours(edges_df, len(contractions))))
        relabelled_df = relabel(
            edges_df.withColumn("origin", col("left")),
            contractions[-1],
            "left",
            spread_by="right",
        )
        relabelled_df = relabel(
            relabelled_df, contractions[-1], "right", spread_by="origin"
        ).filter(col("left") != col("right"))
        canonical_df = relabelled_df.select(
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        edges_df = materialize(canonical_df.distinct())
    if not contractions:
        return edges_df.toDF("node", "component").limit(0)
    components_df = contractions.pop()
    while contractions:
        components_df = materialize(
            relabel(contractions.pop(), components_df, "component")
        )
    return components_df


def relabel(
    df: DataFrame, components_df: DataFrame, column: str, spread_by: str = "node"
) -> DataFrame:
    """Replace nodes in `column` with their labels from the materialised `components_df`; unmatched nodes are unchanged.

    `spread_by` is the salting column, used to distribute the rows of a skewed node across tasks.
    """
    labels_df = components_df.select(
        col("node").alias(column), col("component").alias("new_label")
    )
    labelled_df = join_stats(df, labels_df, column, spread_by, how="left")
    return labelled_df.withColumn(column, coalesce("new_label", column)).select(
        df.columns
    )


def _min_neighbours(edges_df: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return (
            xxhash64(node_col, lit(iteration)) if iteration % 3 == 2 else col(node_col)
        )

    min_endpoint = when(sort_key("left") < sort_key("right"), col("left")).otherwise(
        col("right")
    )
    endpoints_df = edges_df.select(
        explode(array("left", "right")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints_df.groupBy("node").agg(
        min_by("first", sort_key("first")).alias("component")
    )
