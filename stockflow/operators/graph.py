"""Connected components of entities linked through shared attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.sources.sinks import workspace


def connected_components(
    links: DataFrame, node: str = "node", attribute: str = "attribute", max_rounds: int | None = None
) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``links`` holds (node, attribute) pairs; two nodes are connected when they share an
    attribute value, transitively.  Every node is linked to the smallest node of each of
    its attributes, so an attribute shared by many nodes costs one link per node instead
    of every pair of them.  :func:`components_of_links` labels these links.
    """
    workspace(links.sparkSession)  # makes sure a checkpoint folder exists
    pairs = links.select(F.col(node).alias("node"), F.col(attribute).alias("attribute")).distinct().checkpoint()
    smallest = pairs.groupBy("attribute").agg(F.min("node").alias("b"))
    labels = components_of_links(pairs.join(smallest, "attribute").select(F.col("node").alias("a"), "b"), max_rounds)
    nodes = pairs.select("node").distinct().join(labels, "node", "left")
    return nodes.select("node", F.coalesce("component", "node").alias("label"))


def components_of_links(links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label the nodes of an edge list (``a``, ``b``) with the smallest node they connect to.

    Returns (``node``, ``component``) for every node that has a link.  Each round moves
    links towards the smallest neighbour twice: first those to larger neighbours, then
    those to smaller ones.  Long chains shrink by half a round, so the number of rounds
    grows with the logarithm of the longest chain, and the number of links never grows.
    Rounds repeat until the links no longer change; each is checkpointed, so a lost
    executor costs part of one round.  With ``max_rounds`` a run that has not converged by
    then fails instead of returning partial labels.
    """
    workspace(links.sparkSession)  # makes sure a checkpoint folder exists
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state, rounds = _edge_state(edges), 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        rounds += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outward = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(nearest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = inward.unionByName(nearest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        previous, state = state, _edge_state(edges)
        if state == previous:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _edge_state(edges: DataFrame) -> tuple:
    """Number of links and a sum of their hashes: equal for equal sets of links."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())
