"""Connected components and lineage cuts for iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlens.session import checkpoint_root


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    The copy survives lost executors.  The folder is the one the cluster names; it is set
    here only where none is.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``edges`` (columns ``a``, ``b``).

    The component is its smallest node.  Alternates two steps until nothing changes: each
    node hands its larger, then its smaller neighbours to the smallest node it knows.  Only
    minima are gathered per node, so a node with a large share of all edges is no burden
    beyond a skewed join, which adaptive execution splits.  Loops and null ends are ignored.
    """
    kept = edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                        F.least("a", "b").alias("b"))
    links, seen = settle(kept.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        links = (both.join(least, both.a == least.k).where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "k")
        joined = links.join(least, links.a == least.k)
        links = settle(joined.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
            .select("x.a", "x.b").where("a <> b").distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
