"""Connected components using only DataFrame operations.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond".
The edge count never grows, a chain of n nodes converges in about log n iterations, and the neighbours
of a high-degree node are spread across many tasks.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from hitloom.functions.columns import alias_columns
from hitloom.operators.skew import with_group_aggregates
from hitloom.workspace import materialize, temporary_folder


def connected_components(edges_df: DataFrame, path: str | None = None) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. That smallest node gets no row itself.

    ``edges_df`` has two columns of the same orderable type. Direction, duplicates, self-loops and edges with a
    null endpoint are ignored. The result is materialized at ``path``, by default in a new shared table.
    """
    with temporary_folder(edges_df.sparkSession, "components") as temp_dir:
        oriented_df = _orient_edges(
            edges_df, *(edges_df[name] for name in edges_df.columns)
        ).distinct()
        for iteration in count():
            oriented_df = materialize(oriented_df, f"{temp_dir}/{iteration}")
            if _is_star_forest(oriented_df):
                break
            oriented_df = _small_star(_large_star(oriented_df))
        return materialize(oriented_df, path)


def _orient_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient each edge from its larger endpoint to its smaller one."""
    return edges_df.filter(src != dst).select(
        *alias_columns(node=greatest(src, dst), component=least(src, dst))
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, component, component, node) AS (centre, neighbour)"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges_df),
        ["centre"],
        ["neighbour"],
        alias_columns(lowest=F.min("neighbour")),
    )
    return neighbours_df.filter("neighbour > centre").select(
        *alias_columns(node="neighbour", component=least("centre", "lowest"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_aggregates(
        edges_df, ["node"], ["component"], alias_columns(lowest=F.min("component"))
    )
    return neighbours_df.select(
        *alias_columns(
            node="if(component = lowest, node, component)", component="lowest"
        )
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("centre")
        .agg(*alias_columns(degree=F.count("*"), lowest=F.min("neighbour")))
    )
    return nodes_df.filter("degree > 1 AND lowest < centre").isEmpty()
