"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantsift.functions.sizing import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for the nodes of the edges ``a``, ``b``.

    Every node points to a smaller one of its component. In each round, nodes and the nodes that
    they point to take the smallest pointer among their neighbours, and pointers reach twice as
    far, so the rounds grow with the logarithm of the longest path. Each round is checkpointed.
    """
    shared_dir(edges.sparkSession)
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    links = edges.filter("a != b").select(both.alias("link")).select("link.*").distinct().checkpoint()
    now = links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("up")).checkpoint()
    while True:
        further = now.alias("n").join(now.select(F.col("node").alias("up"), F.col("up").alias("far")), "up")
        near = links.join(further.select(F.col("node").alias("b"), "far"), "b").groupBy("a").agg(F.min("far").alias("far"))
        seen = further.join(near.withColumnRenamed("a", "node").withColumnRenamed("far", "beside"), "node")
        offers = seen.select(F.explode(F.array(
            F.struct("node", F.least("far", "beside").alias("up"), F.col("up").alias("old")),
            F.struct(F.col("up").alias("node"), F.col("beside").alias("up"), F.lit(None).cast(edges.schema["a"].dataType).alias("old")),
        )).alias("offer")).select("offer.*")
        now = offers.groupBy("node").agg(F.min("up").alias("up"), F.max("old").alias("old")).checkpoint()
        if now.filter("up != old").isEmpty():
            return now.select("node", F.col("up").alias("component"))
