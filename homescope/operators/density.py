"""Density clustering (DBSCAN) and a grid-summarised silhouette.

Both work on the distinct points of a table, so a location shared by many
rows (one large development, say) is a single weighted point and never a hot
key. Neighbour search is an equi-join on grid cells.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.session import checkpoint_root

#: Cells that can hold a neighbour: their sides are a little under eps / sqrt(2), so all points of one cell are neighbours.
_AROUND = list(itertools.product(range(-2, 3), repeat=2))
_SIDE = 1 / 1.4143
#: Parts of a cell's side; one point of each part usually shows that two cells are linked.
_PARTS = 4


def _around(points: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """``points`` once for each cell ``gx + a, gy + b`` of ``offsets``."""
    return points.withColumn("_o", F.explode(F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in offsets]))).withColumns(
        {"gx": F.col("gx") + F.col("_o")[0], "gy": F.col("gy") + F.col("_o")[1]}).drop("_o")


def _named(df: DataFrame, prefix: str, *kept: str) -> DataFrame:
    return df.select(*[F.col(c) if c in kept else F.col(c).alias(prefix + c) for c in df.columns])


def _near(eps: float) -> Column:
    """Whether the points ``a_x, a_y`` and ``b_x, b_y`` are neighbours."""
    return F.sqrt(F.pow(F.col("a_x") - F.col("b_x"), 2) + F.pow(F.col("a_y") - F.col("b_y"), 2)) <= eps


def _linked_cells(core: DataFrame, eps: float) -> DataFrame:
    """``(a, b)``: cells, named by their ``label``, with core points that are neighbours; each pair once.

    Cells are compared by one point for each of their parts first. For the pairs
    left, only parts whose boxes come within ``eps`` compare all their points.
    """
    part = [F.floor(F.col(c) / (eps * _SIDE / _PARTS)).alias(p) for c, p in (("x", "px"), ("y", "py"))]
    core = core.select("*", *part)
    parts = core.groupBy("label", "gx", "gy", "px", "py").agg(
        F.min(F.struct("pid", "x", "y")).alias("p"), *[f(c).alias(f"{n}{c}") for c in "xy" for f, n in ((F.min, "lo"), (F.max, "hi"))]
    ).select("*", "p.x", "p.y").drop("p").checkpoint()
    half = [o for o in _AROUND if o > (0, 0)]
    pairs = _named(_around(parts, half), "a_", "gx", "gy").join(_named(parts, "b_", "gx", "gy"), ["gx", "gy"])
    ab = [F.col("a_label").alias("a"), F.col("b_label").alias("b")]
    linked = pairs.where(_near(eps)).select(*ab).distinct().checkpoint()
    gap = lambda c: F.greatest(F.lit(0.0), F.col(f"a_lo{c}") - F.col(f"b_hi{c}"), F.col(f"b_lo{c}") - F.col(f"a_hi{c}"))
    cells = parts.select("label", "gx", "gy").distinct()
    unsure = (_named(_around(cells, half), "a_", "gx", "gy").join(_named(cells, "b_", "gx", "gy"), ["gx", "gy"]).select(*ab)
              .join(linked, ["a", "b"], "left_anti").select(F.col("a").alias("a_label"), F.col("b").alias("b_label")))
    boxes = parts.drop("gx", "gy", "x", "y")
    close = (unsure.join(_named(boxes, "a_"), "a_label").join(_named(boxes, "b_"), "b_label")
             .where(F.sqrt(F.pow(gap("x"), 2) + F.pow(gap("y"), 2)) <= eps)
             .select(*[f"{s}_{c}" for s in "ab" for c in ("label", "px", "py")]))
    points = core.select("label", "px", "py", "x", "y")
    found = (close.join(_named(points, "a_"), ["a_label", "a_px", "a_py"])
             .join(_named(points, "b_"), ["b_label", "b_px", "b_py"]).where(_near(eps)).select(*ab).distinct())
    return linked.unionByName(found)


def dbscan(rows: DataFrame, id_col: str, eps: float, min_points: int) -> DataFrame:
    """``(id_col, cluster, is_noise)`` for rows with planar ``x, y``.

    Core points have at least ``min_points`` rows within ``eps`` (themselves
    included). Core points joined by chains of core neighbours form a
    cluster labelled by the smallest id among its core rows; a border point
    takes the lowest label among its core neighbours; the rest are -1.

    All points of a map cell are neighbours. So those of a cell with
    ``min_points`` rows are core without being compared, other cells have few
    points to compare, and clusters are components of linked cells: no pairs
    of points are stored. Components are found by minimum-label propagation
    with pointer jumping, until no label changes; every round is checkpointed.
    """
    checkpoint_root(rows.sparkSession)
    x, y = F.col("x"), F.col("y")
    points = (rows.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"), F.min(id_col).alias("pid"))
              .select("*", F.floor(x / (eps * _SIDE)).alias("gx"), F.floor(y / (eps * _SIDE)).alias("gy")).checkpoint())
    # Points that are not at a finite place have no neighbours.
    placed = points.where((x - x == 0) & (y - y == 0))
    full = placed.groupBy("gx", "gy").agg(F.sum("w").alias("n")).where(F.col("n") >= min_points).select("gx", "gy")
    sparse = placed.join(full, ["gx", "gy"], "left_anti").checkpoint()
    near = (_named(_around(sparse, _AROUND), "a_", "gx", "gy").join(_named(placed, "b_", "gx", "gy"), ["gx", "gy"])
            .where(_near(eps)))
    lone = near.groupBy(F.col("a_pid").alias("pid")).agg(F.sum("b_w").alias("n")).where(F.col("n") >= min_points).select("pid")
    core = placed.join(full, ["gx", "gy"], "left_semi").unionByName(sparse.join(lone, "pid", "left_semi").select(*placed.columns))
    core = core.select("pid", "x", "y", "gx", "gy").checkpoint()
    cells = core.groupBy("gx", "gy").agg(F.min("pid").alias("label")).checkpoint()
    core = core.join(cells, ["gx", "gy"])
    links = _linked_cells(core, eps)
    own = cells.select(F.col("label").alias("pid"), F.col("label").alias("qid"))
    edges = (links.select(F.col("a").alias("pid"), F.col("b").alias("qid"))
             .unionByName(links.select(F.col("b").alias("pid"), F.col("a").alias("qid"))).unionByName(own).checkpoint())
    labels = own.select("pid", F.col("qid").alias("label"))
    while True:
        hop = (edges.join(labels.withColumnRenamed("pid", "qid"), "qid")
               .groupBy("pid").agg(F.min("label").alias("label")))
        jumped = (hop.join(hop.select(F.col("pid").alias("label"), F.col("label").alias("l2")), "label", "left")
                  .select("pid", F.least("label", F.coalesce("l2", "label")).alias("label")))
        new = jumped.checkpoint()
        changed = (new.join(labels.withColumnRenamed("label", "old"), "pid")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    core = (core.withColumnRenamed("label", "cell").join(labels.withColumnRenamed("pid", "cell"), "cell")
            .select("pid", "x", "y", "gx", "gy", "label").checkpoint())
    rest = sparse.join(core, "pid", "left_anti")
    border = (_named(_around(rest, _AROUND), "a_", "gx", "gy").join(_named(core, "b_", "gx", "gy"), ["gx", "gy"]).where(_near(eps))
              .groupBy(F.col("a_pid").alias("pid")).agg(F.min("b_label").alias("label")))
    point_labels = core.select("pid", "label").unionByName(border)
    out = (rows.select(id_col, "x", "y").join(points.select("x", "y", "pid"), ["x", "y"])
           .join(point_labels, "pid", "left")
           .select(id_col, F.coalesce("label", F.lit(-1)).cast("long").alias("cluster")))
    return out.withColumn("is_noise", (F.col("cluster") == -1).cast("int"))


def silhouette(rows: DataFrame, cols: tuple[str, str], cluster: str, cell: float) -> DataFrame:
    """Mean Euclidean silhouette, with points summarised on a grid of side ``cell``.

    Rows sharing a (cluster, cell) become one weighted group at the mean of
    their coordinates; distances between groups stand for distances between
    their rows (the group itself counts at distance 0). Each group is paired
    with every cluster through an equi-join on the cluster id, against an
    array of that cluster's groups, so the work is bounded by the grid size
    and the number of clusters, not by the row count.
    Returns one row ``(silhouette, clusters)``.
    """
    x, y = cols
    groups = (rows.groupBy(cluster, F.floor(F.col(x) / cell).alias("gx"), F.floor(F.col(y) / cell).alias("gy"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
              .select(F.col(cluster).alias("c"), "gx", "gy", "n", "mx", "my"))
    sizes = groups.groupBy("c").agg(F.sum("n").alias("size"))
    per_cluster = (groups.groupBy("c").agg(F.collect_list(F.struct("gx", "gy", "n", "mx", "my")).alias("members"))
                   .join(sizes, "c"))
    targets = per_cluster.select(F.col("c").alias("t"), "members", F.col("size").alias("tsize"))
    cluster_ids = sizes.agg(F.collect_list("c")).scalar()
    queries = groups.join(sizes, "c").withColumn("t", F.explode(cluster_ids))
    mx, my = F.col("mx"), F.col("my")
    total = F.aggregate(F.col("members"), F.lit(0.0),
                        lambda acc, h: acc + h["n"] * F.sqrt(F.pow(h["mx"] - mx, 2) + F.pow(h["my"] - my, 2)))
    pair = queries.join(targets, "t").select("c", "gx", "gy", "n", "size", "t", "tsize", total.alias("sum_d"))
    own = F.col("t") == F.col("c")
    per_group = pair.groupBy("c", "gx", "gy", "n", "size").agg(
        F.max(F.when(own, F.try_divide(F.col("sum_d"), F.col("size") - 1))).alias("a"),
        F.min(F.when(~own, F.col("sum_d") / F.col("tsize"))).alias("b"))
    s = (F.when(F.col("size") <= 1, F.lit(0.0))
         .when(F.greatest("a", "b") == 0, F.lit(0.0))
         .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b")))
    return per_group.agg((F.sum(F.col("n") * s) / F.sum("n")).alias("silhouette"),
                         F.countDistinct("c").alias("clusters"))
