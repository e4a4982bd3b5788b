"""Graph reachability in a logarithmic number of joins. Each iteration is materialized before the next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, xxhash64

from carparc.operators.scratch import materialize_with_metrics


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow edges from ``node`` to ``target`` until reaching a node with a self-loop or no outgoing edge.

    Each ``node`` must have one outgoing edge. Returns its terminal node (``end``) and path length (``hops``),
    both null if the chain enters a cycle. Uses pointer jumping to double the distance covered per iteration.
    """
    metric_exprs = {"unfinished": count_if(~col("finished"))}
    initial_paths = edges.selectExpr(
        "node",
        "target AS reached",
        "int(node <> target) AS hops",
        "node = target AS finished",
    )
    paths, metrics = materialize_with_metrics(initial_paths, "chains", **metric_exprs)
    previous_metrics = None
    # If an iteration resolves no new paths, all remaining paths lead into cycles.
    while metrics["unfinished"] and metrics != previous_metrics:
        successors = paths.selectExpr(
            "node AS reached", "reached AS next", "hops AS more", "finished AS ends"
        )
        extended_paths = paths.join(successors, "reached", "left").selectExpr(
            "node",
            "coalesce(next, reached) AS reached",
            "hops + coalesce(more, 0) AS hops",
            "coalesce(ends, true) AS finished",
        )
        previous_metrics = metrics
        paths, metrics = materialize_with_metrics(
            extended_paths, "chains", **metric_exprs
        )
    return paths.selectExpr(
        "node", "if(finished, reached, NULL) AS end", "if(finished, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum ID in its ``component``, given undirected numeric edges (``a``, ``b``).

    Isolated nodes and the minimum node of each component are omitted. Implements the alternating algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), with aggregations and joins
    instead of adjacency lists, so a high-degree node's neighbours are never collected in one task.
    """
    metric_exprs = {"edges": count("*"), "checksum": bit_xor(xxhash64("high", "low"))}
    oriented_edges = (
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    current_edges, metrics = materialize_with_metrics(
        oriented_edges, "edges", **metric_exprs
    )
    previous_metrics = None
    while metrics["edges"] and metrics != previous_metrics:
        previous_metrics = metrics
        current_edges, metrics = materialize_with_metrics(
            _small_star(_large_star(current_edges)), "edges", **metric_exprs
        )
    return current_edges.selectExpr("high AS node", "low AS component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = edges.join(_get_min_neighbours(edges), "high")
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
