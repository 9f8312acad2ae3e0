"""Connected components by graph contraction, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.operators.joins import join_broadcast_or_salted
from adloom.sources.scratch import materialize_to_parquet


def connected_components(
    new_edges: DataFrame, prior_result: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    ``new_edges`` has columns ``one`` and ``other`` of any orderable type. The smallest node of
    each component is omitted. Pass ``prior_result`` to add the edges to existing components.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees to
    their roots. The number of iterations is logarithmic in component size, and no step collects
    all of a node's neighbours in one task.
    """
    components = prior_result
    edges = _contract_edges(new_edges, prior_result)
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("one").alias("node")).agg(
            F.min("other").alias("component")
        )
        roots = _find_roots(materialize_to_parquet(parents))
        if components is None:
            components = roots
        else:
            components = materialize_to_parquet(
                with_component(components, roots, "component").unionByName(roots)
            )
        edges = _contract_edges(edges, roots)
    if components is None:
        return edges.toDF("node", "component")
    return components.select("node", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str = "component"
) -> DataFrame:
    """Set ``output_col`` to the component of ``node_col``, defaulting to the node itself."""
    lookup_df = components.select(
        F.col("node").alias(node_col), F.col("component").alias("found")
    )
    joined_df = join_broadcast_or_salted(df, lookup_df, [node_col], "left")
    return joined_df.withColumn(output_col, F.coalesce("found", node_col)).drop("found")


def _contract_edges(edges: DataFrame, components: DataFrame | None) -> DataFrame:
    """Return the distinct edges between different components, directed from larger to smaller ID."""
    if components is not None:
        for endpoint in ("one", "other"):
            edges = with_component(edges, components, endpoint, endpoint)
    endpoints = F.greatest("one", "other").alias("one"), F.least("one", "other").alias(
        "other"
    )
    return materialize_to_parquet(
        edges.filter(F.col("one") != F.col("other")).select(*endpoints).distinct()
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Map each node of a forest to its root by pointer jumping, halving the depth each step."""
    while True:
        non_root_nodes = parents.select(F.col("node").alias("component"))
        if join_broadcast_or_salted(
            parents, non_root_nodes, ["component"], "left_semi"
        ).isEmpty():
            return parents
        parents = materialize_to_parquet(with_component(parents, parents, "component"))
