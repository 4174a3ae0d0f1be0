"""Clustering and dimension reduction on DataFrames.

Centroid models are small (k rows), so assignments compare each row against
the centroids held as a literal array inside the plan: no join, no shuffle,
and the work stays in the JVM. MLlib fits the models; a few Lloyd steps
written as one aggregate each then settle the centroids exactly on the means
of their points.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.operators.cluster_curve import START_POINTS, settled_start

MAX_LITERAL_CENTROIDS = 10_000


def _sqdist(cols: list[str], center) -> Column:
    expr = None
    for c, v in zip(cols, center):
        term = F.pow(F.col(c) - F.lit(float(v)), 2)
        expr = term if expr is None else expr + term
    return expr


def assign(df: DataFrame, cols: list[str], centers: list[tuple[int, list[float]]],
           out: str = "cluster", dist2: str | None = None) -> DataFrame:
    """Nearest centre of each row by squared Euclidean distance; ties to the lower id."""
    if len(centers) > MAX_LITERAL_CENTROIDS:
        raise ValueError("too many centroids to inline")
    best = F.least(*[F.struct(_sqdist(cols, c).alias("d2"), F.lit(int(i)).alias("id")) for i, c in centers]) \
        if len(centers) > 1 else F.struct(_sqdist(cols, centers[0][1]).alias("d2"), F.lit(int(centers[0][0])).alias("id"))
    df = df.withColumn("_best", best).withColumn(out, F.col("_best.id").cast("int"))
    if dist2:
        df = df.withColumn(dist2, F.col("_best.d2"))
    return df.drop("_best")


def centres_from_table(table: DataFrame, id_col: str, cols: list[str]) -> list[tuple[int, list[float]]]:
    """Read a small centroid table (bounded by ``MAX_LITERAL_CENTROIDS``)."""
    rows = table.select(id_col, *cols).limit(MAX_LITERAL_CENTROIDS + 1).collect()
    if len(rows) > MAX_LITERAL_CENTROIDS:
        raise ValueError("centroid table too large")
    return sorted((int(r[0]), [float(r[c]) for c in cols]) for r in rows)


def lloyd(points: DataFrame, cols: list[str],
          centers: list[tuple[int, list[float]]]) -> tuple[list[tuple[int, list[float]]], float]:
    """Lloyd steps until no row changes its cluster; returns (centres, cost).

    Each step is one aggregate over the cached points. Empty clusters keep
    their previous centre. The cost falls in every step; where rounding keeps
    it from falling, rows only change between equally near centres, so the
    steps end there too.
    """
    before, least = None, float("inf")
    while True:
        placed = assign(points, cols, centers, "_c", "_d2")
        placed = assign(placed, cols, before, "_was") if before else placed.withColumn("_was", F.lit(None).cast("int"))
        stats = placed.groupBy("_c").agg(
            F.sum("_d2").alias("_cost"), F.count(F.when(~F.col("_c").eqNullSafe(F.col("_was")), 1)).alias("_moved"),
            *[F.avg(c).alias(c) for c in cols]).collect()
        now = float(sum(r["_cost"] or 0.0 for r in stats))
        if not any(r["_moved"] for r in stats) or now >= least:
            return centers, now
        means = {int(r["_c"]): [float(r[c]) for c in cols] for r in stats}
        before, least, centers = centers, now, [(i, means.get(i, c)) for i, c in centers]


def kmeans(points: DataFrame, cols: list[str], k: int, seed: int = 0, max_iter: int = 300,
           restarts: int = 1) -> tuple[list[tuple[int, list[float]]], float]:
    """K-means, settled by Lloyd steps over all points.

    One start is MLlib's (k-means||). Of several ``restarts`` the best is found on
    up to ``START_POINTS`` places, so the table is read only for the last steps,
    from centres that are nearly right. Returns the centres as
    ``(cluster, coordinates)`` and the final cost.
    """
    if restarts > 1:
        places = points.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).orderBy(F.xxhash64(*cols), *cols)
        sample = np.array(places.limit(START_POINTS).collect(), float)
        start = settled_start(sample[:, :-1], sample[:, -1], k, seed, restarts).tolist()
    else:
        vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(points)
        start = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features").fit(vec).clusterCenters()
    return lloyd(points, cols, [(i, [float(v) for v in c]) for i, c in enumerate(start)])


def bisecting(points: DataFrame, cols: list[str], k: int, seed: int = 0) -> list[tuple[int, list[float]]]:
    vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(points)
    model = BisectingKMeans(k=k, seed=seed, featuresCol="_features", maxIter=50).fit(vec)
    return [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]


def total_variance_cost(points: DataFrame, cols: list[str]) -> float:
    """n times the sum of population variances: the k = 1 cost."""
    row = points.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(c).alias(c) for c in cols]).first()
    return float(row["n"]) * sum(float(row[c] or 0.0) for c in cols)


def costs(points: DataFrame, cols: list[str], models: list[list[list[float]]]) -> list[float]:
    """Total squared distance of the points to the nearest centre of each model, in one pass."""
    nearest = lambda centres: F.array_min(F.array(*[_sqdist(cols, c) for c in centres]))
    return [float(v or 0.0) for v in points.agg(*[F.sum(nearest(m)).alias(f"c{i}") for i, m in enumerate(models)]).first()]


def covariance_matrix(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """(means, sample covariance, n) in one aggregation pass (d x d is bounded by the column count)."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_samp(a, b).alias(f"c{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = df.agg(*aggs).first()
    d = len(cols)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = float(row[f"c{i}_{j}"] or 0.0)
    return np.array([float(row[f"m{i}"] or 0.0) for i in range(d)]), cov, int(row["n"])


def principal_components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (rows), each signed so its largest |entry| is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order].T
    for i in range(len(vecs)):
        if vecs[i][np.argmax(np.abs(vecs[i]))] < 0:
            vecs[i] = -vecs[i]
    return vals, vecs
