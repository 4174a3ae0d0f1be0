"""Clustering and PCA jobs over listings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homescope.functions import geo
from homescope.operators import cluster_curve, clustering, density
from homescope.operators.features import size_per_room
from homescope.operators.order_statistics import exact_quantiles
from homescope.session import work_path
from homescope.sources.tables import read_current_listings, read_table

LOCATION_COLS = ["lat", "lng"]
LAT_WINDOW, LNG_WINDOW = (1.1, 1.6), (103.5, 104.2)
PCA_COLUMNS = ["built_year", "num_beds", "num_baths", "size_sqft", "total_num_units"]
DBSCAN_EPS_KM = 0.25
DBSCAN_MIN_POINTS = 4
SILHOUETTE_CELL_DEG = 0.002


def fixed_centroids(spark: SparkSession, data_dir: str) -> list[tuple[int, list[float]]]:
    return clustering.centres_from_table(read_table(spark, data_dir, "area_centroids"), "cluster", LOCATION_COLS)


def clustered_listings(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Located current listings with ``cluster`` (nearest fixed centroid) and ``distance``."""
    cur = read_current_listings(spark, data_dir, list(dict.fromkeys(LOCATION_COLS + cols)))
    cur = cur.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    out = clustering.assign(cur, LOCATION_COLS, fixed_centroids(spark, data_dir), "cluster", "_d2")
    return out.withColumn("distance", F.sqrt("_d2")).drop("_d2")


def assign_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustered_listings(spark, data_dir, []).select("listing_id", "cluster", "distance")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["price", "size_sqft", "num_beds", "num_baths"]
    df = clustered_listings(spark, data_dir, cols)
    spr = size_per_room(F.col("size_sqft"), F.col("num_beds"), F.col("num_baths"))
    return df.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"),
        F.avg("size_sqft").alias("mean_size_sqft"), F.avg("num_beds").alias("mean_num_beds"),
        F.avg("num_baths").alias("mean_num_baths"), F.avg(spr).alias("mean_size_per_room"))


def _in_window(df: DataFrame) -> DataFrame:
    return df.where(F.col("lat").between(*LAT_WINDOW) & F.col("lng").between(*LNG_WINDOW))


def location_kmeans(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 0) -> DataFrame:
    """k-means on listing coordinates: centroid and size of each cluster."""
    pts = _in_window(read_current_listings(spark, data_dir, LOCATION_COLS)).select(*LOCATION_COLS).persist()
    centers, _ = clustering.kmeans(pts, LOCATION_COLS, k, seed=seed, restarts=3)
    sizes = (clustering.assign(pts, LOCATION_COLS, centers, "cluster").groupBy("cluster")
             .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"), F.count(F.lit(1)).alias("size")))
    return sizes.select("cluster", "lat", "lng", "size")


def _price_size_points(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = read_current_listings(spark, data_dir, ["price", "size_sqft"])
    return cur.where((F.col("price") > 0) & F.col("size_sqft").isNotNull())


def elbow_curve(spark: SparkSession, data_dir: str, k_max: int = 9, seed: int = 0) -> DataFrame:
    """Within-cluster sum of squares for k = 1..k_max on (size_sqft, price)."""
    cols = ["size_sqft", "price"]
    pts = _price_size_points(spark, data_dir).select(*cols).persist()
    rows = [(1, clustering.total_variance_cost(pts, cols))]
    centres = cluster_curve.settled_curve(pts.toDF("x", "y"), list(range(2, k_max + 1)), seed)
    if centres:
        rows += zip(centres, clustering.costs(pts, cols, [c.tolist() for c in centres.values()]))
    pts.unpersist()
    return spark.createDataFrame(rows, "k int, wcss double")


def hierarchical_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 0) -> DataFrame:
    """Four clusters on (size_sqft, price), split top-down by variance.

    Bisecting k-means gives the split; it is compared with the partition at
    the price quartiles refined by Lloyd steps, and the cheaper one is kept.
    """
    cols = ["size_sqft", "price"]
    df = _price_size_points(spark, data_dir).persist()
    pts = df.select(*cols)
    candidates = []
    bis = clustering.bisecting(pts, cols, k, seed)
    candidates.append(clustering.lloyd(pts, cols, bis))
    prices = df.select(F.lit("price").alias("column_name"), F.col("price").alias("value"))
    qs = exact_quantiles(prices, [0.25, 0.5, 0.75])["price"]
    band = (F.when(F.col("price") <= qs[0], 0).when(F.col("price") <= qs[1], 1)
            .when(F.col("price") <= qs[2], 2).otherwise(3))
    means = {int(r["b"]): [float(r["size_sqft"]), float(r["price"])]
             for r in pts.groupBy(band.alias("b")).agg(F.avg("size_sqft").alias("size_sqft"),
                                                        F.avg("price").alias("price")).collect()}
    if len(means) == k:
        candidates.append(clustering.lloyd(pts, cols, sorted(means.items())))
    centers, _ = min(candidates, key=lambda c: c[1])
    return clustering.assign(df, cols, centers, "cluster").select("listing_id", "cluster")


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of listings under the fixed location clusters (grid summarised)."""
    df = clustered_listings(spark, data_dir, [])
    return density.silhouette(df, ("lat", "lng"), "cluster", SILHOUETTE_CELL_DEG)


def silhouette_curve(spark: SparkSession, data_dir: str, most: int = 29) -> DataFrame:
    """Centres and silhouette of location clusters for 2 to ``most`` clusters, the best number marked."""
    located = _in_window(read_current_listings(spark, data_dir, LOCATION_COLS))
    path = work_path(spark, "places")
    located.groupBy(F.col("lat").alias("x"), F.col("lng").alias("y")).agg(F.count(F.lit(1)).alias("n")) \
        .write.mode("overwrite").parquet(path)
    points = spark.read.parquet(path)
    centres = cluster_curve.kmeans_curve(points, list(range(2, most + 1)))
    scores = cluster_curve.silhouette_curve(points, centres, SILHOUETTE_CELL_DEG)
    best = max(scores, key=lambda k: (scores[k], -k), default=None)
    rows = [(k, scores[k], [tuple(map(float, c)) for c in centres[k]], int(k == best)) for k in sorted(scores)]
    return spark.createDataFrame(rows, "k int, silhouette double, centroids array<struct<lat:double,lng:double>>, best int")


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = read_current_listings(spark, data_dir, LOCATION_COLS)
    cur = cur.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    km = geo.WEB_MERCATOR_RADIUS_M / 1000.0
    pts = cur.select("listing_id", geo.mercator_x(F.col("lng"), km).alias("x"),
                     geo.mercator_y(F.col("lat"), km).alias("y"))
    return density.dbscan(pts, "listing_id", DBSCAN_EPS_KM, DBSCAN_MIN_POINTS)


def _pca_input(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = read_current_listings(spark, data_dir, PCA_COLUMNS)
    cond = None
    for c in PCA_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cur.where(cond)


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained and cumulative variance and loadings of the principal components."""
    _, cov, _ = clustering.covariance_matrix(_pca_input(spark, data_dir), PCA_COLUMNS)
    vals, vecs = clustering.principal_components(cov)
    total = float(np.sum(vals))
    rows, cum = [], 0.0
    for i, (v, vec) in enumerate(zip(vals, vecs)):
        ratio = float(v) / total if total else None
        cum += ratio or 0.0
        rows.append((i + 1, float(v), ratio, cum if total else None, [float(x) for x in vec]))
    schema = T.StructType([
        T.StructField("component", T.IntegerType()), T.StructField("explained_variance", T.DoubleType()),
        T.StructField("explained_ratio", T.DoubleType()), T.StructField("cumulative_ratio", T.DoubleType()),
        T.StructField("loadings", T.ArrayType(T.DoubleType()))])
    return spark.createDataFrame(rows, schema)


def pca_project_cluster(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 0) -> DataFrame:
    """Projection on the first two components (centred), then k-means with k = 3."""
    df = _pca_input(spark, data_dir)
    means, cov, _ = clustering.covariance_matrix(df, PCA_COLUMNS)
    _, vecs = clustering.principal_components(cov)

    def project(vec):
        expr = None
        for c, m, w in zip(PCA_COLUMNS, means, vec):
            term = (F.col(c) - F.lit(float(m))) * F.lit(float(w))
            expr = term if expr is None else expr + term
        return expr

    proj = df.select("listing_id", project(vecs[0]).alias("pc1"), project(vecs[1]).alias("pc2")).persist()
    centers, _ = clustering.kmeans(proj.select("pc1", "pc2"), ["pc1", "pc2"], k, seed=seed)
    return clustering.assign(proj, ["pc1", "pc2"], centers, "cluster").select("listing_id", "pc1", "pc2", "cluster")
