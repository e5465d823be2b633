"""Connected components in Spark.

``bipartite_components`` labels the left nodes of a two-sided graph;
``connected_components`` labels the nodes of a general one.  Both shorten
paths while they spread the smallest label, so the number of rounds grows
with the logarithm of the longest chain.  Minima are grouped with map-side
partial aggregation, so a node with very many edges is pre-combined before
the shuffle.  Lineage is cut with ``checkpoint()`` (to the session's shared
checkpoint folder) every round, so a lost executor never forces a
recomputation from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.session import checkpoint_root


def bipartite_components(
    edges: DataFrame, left: str, right: str, left_nodes: DataFrame | None = None
) -> DataFrame:
    """Label every left node with the smallest left id of its component.

    ``edges`` holds (left, right) pairs; ``left_nodes`` (column ``left``)
    adds isolated nodes.  Returns (left, component).

    Each round sends every left label to its right neighbours and back,
    keeping minima, then replaces each label by the label of the node it
    names, which doubles the distance a label travels."""
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct().checkpoint()
    nodes = pairs.select("l")
    if left_nodes is not None:
        nodes = nodes.unionByName(left_nodes.select(F.col(left).alias("l")))
    labels = nodes.distinct().select("l", F.col("l").alias("label")).checkpoint()
    moved = True
    while moved:
        right_labels = pairs.join(labels, "l").groupBy("r").agg(F.min("label").alias("rlabel"))
        pulled = pairs.join(right_labels, "r").groupBy("l").agg(F.min("rlabel").alias("pulled"))
        spread = labels.join(pulled, "l", "left").select(
            "l", F.col("label").alias("old"), F.least("label", F.coalesce("pulled", "label")).alias("label")
        ).checkpoint()
        hop = spread.select(F.col("l").alias("label"), F.col("label").alias("next"))
        updated = spread.join(hop, "label").select("l", "old", F.col("next").alias("label")).checkpoint()
        moved = not updated.where(F.col("label") < F.col("old")).isEmpty()
        labels = updated.drop("old")
    return labels.select(F.col("l").alias(left), F.col("label").alias("component"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` holds pairs (a, b) of the same orderable type in any direction;
    pairs with a NULL end and loops are ignored, repeats are harmless.
    Returns (node, component); no edges give no rows.

    Each round hangs the larger neighbours of every node, then its smaller
    ones, on the smallest node around it, until the edges are stars around
    each component's smallest node.  Minima are stored before they are joined
    back, so adaptive execution can split a node that has very many edges."""
    checkpoint_root(edges.sparkSession)
    stars = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = stars.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
        upper = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint()
        low = upper.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        lower = upper.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = lower.unionByName(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
