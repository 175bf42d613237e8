"""Connected components and influence in a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bilby.operators.joins import attach_scalar
from bilby.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Each ``node`` on edges ``a``, ``b`` of different nodes, with ``root``, the least node that it is linked
    with, directly or through others. Roots have a row too.

    Every node is linked to the least node around it, first from its larger neighbours and then from
    itself and its smaller ones, until nothing changes. The number of rounds grows with the
    logarithm of a component's size, also for long chains.
    """
    edges = materialize(edges.select("a", "b").filter("a != b").distinct(), "edges")
    while True:
        around = edges.union(edges.select("b", "a")).toDF("node", "near")
        # Written, so that Spark can split a node with very many neighbours in the join.
        least = materialize(around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root")), "least")
        large = (around.filter("near > node").join(least, "node")
                 .select(F.col("near").alias("node"), F.col("root").alias("near")).filter("node != near").distinct())
        large = materialize(large, "edges")
        least = materialize(large.groupBy("node").agg(F.min("near").alias("root")), "least")
        small = materialize(large.join(least, "node").select(F.explode(F.array("node", "near")).alias("a"), F.col("root").alias("b"))
                            .filter("a != b").distinct(), "edges")
        # Every node has one edge, to a node without any, once the components are stars.
        if small.count() == small.select("a").distinct().count() and small.join(
                small.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty():
            return small.union(small.select("b", "b").distinct()).toDF("node", "root")
        edges = small


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, steps: int = 5) -> DataFrame:
    """Each ``node`` on edges ``a`` to ``b`` of different nodes, its ``audience`` (the nodes pointing to it) and
    ``score``: where a walk is found that follows an edge with probability ``damping`` and else starts anew anywhere.

    A walk without an edge to follow starts anew too, which scales all scores alike. So they are solved
    without it and divided by their sum in the end. Scores only rise from round to round. Once none rises by
    more than ``tolerance`` of what every node has at least, each is that near to its solution.
    """
    edges = materialize(edges.select("a", "b").filter("a != b").distinct(), "edges")
    audience = edges.groupBy(F.col("b").alias("node")).agg(F.count("*").alias("audience"))
    shares = materialize(
        edges.join(edges.groupBy("a").agg((F.lit(damping) / F.count("*")).alias("share")), "a")
        .join(audience.select(F.col("node").alias("a"), F.lit(True).alias("followed")), "a", "left"), "edge-shares")
    # Nodes without an audience keep the score 1, so what they pass on is summed once.
    fixed = materialize(shares.groupBy(F.col("b").alias("node")).agg(
        (1 + F.sum(F.when(F.col("followed"), 0.0).otherwise(F.col("share")))).alias("score")), "fixed-scores")
    inner = shares.filter("followed").select(F.col("a").alias("node"), "b", "share")
    scores = fixed
    while True:
        new = scores
        for _ in range(steps):
            passed = inner.join(new, "node").select(F.col("b").alias("node"), (F.col("share") * F.col("score")).alias("score"))
            new = fixed.union(passed).groupBy("node").agg(F.sum("score").alias("score"))
        new = materialize(new, "scores")
        rise = new.join(scores.withColumnRenamed("score", "old"), "node").agg(F.max(F.col("score") - F.col("old"))).first()[0]
        scores = new
        if (rise or 0) <= tolerance:
            break
    nodes = (edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(audience, "node", "left").join(scores, "node", "left")
             .select("node", F.coalesce("audience", F.lit(0)).alias("audience"), F.coalesce("score", F.lit(1.0)).alias("score")))
    nodes = materialize(nodes, "node-scores")
    return attach_scalar(nodes, nodes.agg(F.sum("score").alias("_sum"))).withColumn("score", F.col("score") / F.col("_sum")).drop("_sum")
