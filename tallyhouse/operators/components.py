"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.scratch import Workspace


def connected_components(
    edges: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never grows, and each iteration halves the length of a chain. Every iteration is
    checkpointed, so losing an executor costs at most one iteration, and each checkpoint is deleted once the next is
    written. The result is valid for the lifetime of ``workspace``, or until the process exits if none is given.
    """
    workspace = workspace or Workspace.until_exit(edges.sparkSession)
    current_workspace = workspace.nested()
    next_workspace = workspace.nested()
    directed_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    directed_edges = current_workspace.store(directed_edges.distinct(), "links")
    while not _has_converged(directed_edges):
        directed_edges = next_workspace.store(
            _small_star(_large_star(directed_edges)), "links"
        )
        current_workspace.clear()
        current_workspace, next_workspace = next_workspace, current_workspace
    return directed_edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_neighbours, "root", "left").selectExpr(
        "node", "nvl(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    star_edges = join_lookup(edges, _get_min_neighbours(edges), "node").selectExpr(
        "explode(array(node, root)) AS member", "smallest"
    )
    return star_edges.where("member != smallest").distinct().toDF("node", "root")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    node_status = endpoints.groupBy("id").agg(
        F.expr("any(has_root) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()
