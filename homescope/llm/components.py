"""Connected components by randomised contraction, in DataFrame operations only.

Every round gives each vertex a pseudo-random priority and merges it into the
neighbour (or itself) of least priority. A constant share of the vertices
disappears in each round whatever the shape of the graph, so long chains and
large stars both end after a number of rounds that grows with the logarithm of
the vertex count. Work is one aggregation and two equi-joins a round; nothing
but one row count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.llm.storage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every vertex of the undirected edges ``a``-``b`` (longs).

    Vertices of one component share one ``root``, which is some vertex of it.
    Edges with a null end and loops are ignored: a vertex with no other edge
    has no row. An empty edge table gives an empty result.
    """
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    left = stored(edges.select(*pair(F.col(a).cast("long"), F.col(b).cast("long")))
                  .where(F.col("a") != F.col("b")).distinct(), "links")
    steps = []
    while not left.isEmpty():
        salt = F.lit(len(steps))
        both = left.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            left.select(F.col("b"), F.col("a")))
        order = lambda c: F.struct(F.xxhash64(salt, c).alias("p"), F.col(c).alias("v"))
        step = stored(both.groupBy("node").agg(F.min(order("other")).alias("m"))
                      .select("node", F.least(F.col("m"), order("node"))["v"].alias("root")), "merge")
        steps.append(step)
        to_a = step.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        to_b = step.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        left = stored(left.join(to_a, "a").join(to_b, "b").where(F.col("ra") != F.col("rb"))
                      .select(*pair(F.col("ra"), F.col("rb"))).distinct(), "links")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps.pop()
    while steps:  # a vertex that an earlier round merged follows what became of its root
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = steps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return stored(found, "components")
