"""Connected components by graph contraction, in a logarithmic number of iterations regardless of graph diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.runtime.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges between nodes `a` and `b`, map each `node` to `root`, the minimum node of its component.

    Root nodes are omitted from the result. Each iteration points every node at its minimum neighbour, compresses the
    paths and merges nodes that share a root. Neighbours are only aggregated, never collected into adjacency lists.
    """
    mapping_dfs = []
    remaining_df = _normalise_edges(edges_df)
    while not remaining_df.isEmpty():
        mapping_dfs.append(
            _compress_paths(
                remaining_df.groupBy(F.col("a").alias("node")).agg(
                    F.min("b").alias("root")
                )
            )
        )
        remaining_df = _normalise_edges(
            _remap_nodes(
                _remap_nodes(remaining_df, "a", mapping_dfs[-1]), "b", mapping_dfs[-1]
            )
        )

    # Compose the mappings in reverse, so each node is remapped once and the large early mappings are joined last.
    roots_df = mapping_dfs.pop() if mapping_dfs else remaining_df.toDF("node", "root")
    for mapping_df in reversed(mapping_dfs):
        roots_df = materialize(
            _remap_nodes(mapping_df, "root", roots_df).unionByName(roots_df)
        )
    return roots_df


def _normalise_edges(edges_df: DataFrame) -> DataFrame:
    """Orient each edge from its higher node `a` to its lower node `b`, dropping self-loops and duplicates."""
    oriented_df = edges_df.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return materialize(oriented_df.filter(F.col("a") != F.col("b")).distinct())


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    """Map every node to its root by pointer jumping. Each iteration doubles the distance covered."""
    parents_df = materialize(parents_df)
    while not parents_df.join(
        parents_df.select(F.col("node").alias("root")), "root", "left_semi"
    ).isEmpty():
        parents_df = materialize(_remap_nodes(parents_df, "root", parents_df))
    return parents_df


def _remap_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `root` from `mapping_df`, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        F.col("node").alias(column), F.col("root").alias("target")
    )
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("target", column)).select(df.columns)
