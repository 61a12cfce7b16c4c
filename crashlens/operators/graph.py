"""Connected components of an undirected graph held as an edge DataFrame.

Minimum-label propagation with pointer jumping: every node starts labelled
with its own id; each round a node takes the smallest label among itself and
its neighbours, then jumps to the label of its label. Labels only ever point
to nodes of the same component and only decrease, so the rounds end with
every node labelled by its component's smallest id. Pointer jumping makes
the number of rounds grow with the logarithm of the component diameter
rather than with the diameter itself.

Each round is a few joins and one grouped minimum. The label table is
checkpointed every round, which cuts the lineage and lets a lost executor
recompute one round instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; component = smallest node id."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        # Smallest label among a node and its neighbours.
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        best = offered.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: take the label of the label.
        parent = best.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = best.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = jumped.join(labels, ["node", "label"], "left_anti").limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
