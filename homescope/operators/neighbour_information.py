"""Mutual information of categories with a number, from distances to nearest neighbours.

For every row, the distance to its k-th neighbour in the number among rows of
the same category is compared with how many rows of any category lie as near.
The number's range is cut into slices of limited size. A slice passes its edge
rows to its neighbours, so no task holds all rows of a category.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.session import work_path

#: Neighbours that set the distance, and rows of a slice (on average).
NEIGHBOURS, SLICE_ROWS = 3, 50_000
NEAR = "feature string, id long, y double, part int, low double, low_part int, high double, high_part int, fixed double"


def digamma(x: np.ndarray) -> np.ndarray:
    """The logarithmic derivative of the gamma function for positive numbers."""
    x, total = np.array(x, float), np.zeros(len(x))
    while (small := x < 8).any():
        total[small] -= 1 / x[small]
        x[small] += 1
    return total + np.log(x) - 1 / (2 * x) - 1 / (12 * x ** 2) + 1 / (120 * x ** 4) - 1 / (252 * x ** 6)


def neighbour_distances(y: np.ndarray, k: int) -> np.ndarray:
    """Distance of each of the sorted numbers ``y`` to its ``k``-th nearest other one."""
    wide = np.concatenate([np.full(k, -np.inf), y, np.full(k, np.inf)])
    at = np.arange(len(y)) + k
    return np.min([np.maximum(y - wide[at - j], wide[at + k - j] - y) for j in range(k + 1)], 0)


def neighbour_information(df: DataFrame, features: list[str], target: str, key: str) -> DataFrame:
    """``feature, mi, rank`` (natural logarithm, highest first) of each column of ``features`` with ``target``.

    NULL is a category of its own; rows without a target do not count, nor do
    categories with a single row. Equal targets are told apart by a tiny shift
    that a hash of ``key``, the rows' unique id, fixes.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, "neighbours")
    shift = 1 + 1e-10 * (F.pmod(F.xxhash64(key), F.lit(1 << 20)) / (1 << 20))
    encoded = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("x")) for f in features])
    df.where(F.col(target).isNotNull()).select(F.col(key).alias("id"), (F.col(target) * shift).alias("y"),
                                               encoded.alias("e")).write.mode("overwrite").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    parts = rows.count() // SLICE_ROWS + 1
    cuts = np.array(rows.agg(F.percentile_approx("y", [i / parts for i in range(1, parts)], 20 * parts)).first()[0]
                    if parts > 1 else [], float)
    k = NEIGHBOURS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.searchsorted(cuts, np.asarray(batch.column("y")), "right").astype(np.int32)
            yield batch.append_column("part", pa.array(part))

    long = rows.mapInArrow(place, "id long, y double, e array<struct<feature:string,x:string>>, part int") \
        .select("id", "y", "part", F.explode("e").alias("e")).select("id", "y", "part", "e.*")
    slices = long.groupBy("feature", "x", "part").agg(F.sort_array(F.collect_list(F.struct("y", "id"))).alias("rows"))
    ys = F.col("rows")["y"]
    order, whole = Window.partitionBy("feature", "x").orderBy("part"), Window.partitionBy("feature", "x")
    edge = lambda first: F.slice(ys, first, k)
    slices = slices.select(
        "feature", "part", "rows", F.sum(F.size("rows")).over(whole).alias("n"),
        F.flatten(F.collect_list(edge(F.greatest(F.size("rows") - k + 1, F.lit(1)))).over(order.rowsBetween(-k, -1))).alias("before"),
        F.flatten(F.collect_list(edge(F.lit(1))).over(order.rowsBetween(1, k))).alias("after")).where("n > 1")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                feature, part, _, n, _, _ = (c[i].as_py() if j not in (2, 4, 5) else None for j, c in enumerate(batch.columns))
                mine, before, after = (batch.column(c)[i].values for c in (2, 4, 5))
                y, ids = np.asarray(mine.field(0)), mine.field(1)
                around = np.concatenate([np.asarray(before, float), y, np.asarray(after, float)])
                near = min(k, n - 1)
                # A hair less than the distance, so that the neighbour itself stays outside.
                distance = neighbour_distances(around, near)[len(before):len(before) + len(y)]
                hair = np.spacing(np.abs(y) + distance)
                reach = np.maximum(distance - 4 * hair, 2 * hair)
                low, high = y - reach, y + reach
                low_part, high_part = (np.searchsorted(cuts, b, "right").astype(np.int32) for b in (low, high))
                fixed = float((digamma([near]) - digamma([n]))[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([feature] * len(y)), ids, pa.array(y), pa.array(np.full(len(y), part, np.int32)), pa.array(low),
                     pa.array(low_part), pa.array(high), pa.array(high_part), pa.array(np.full(len(y), fixed))],
                    ["feature", "id", "y", "part", "low", "low_part", "high", "high_part", "fixed"])

    slices.mapInArrow(measure, NEAR).write.mode("overwrite").parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near")
    held = {(r.feature, r.part): r["count"] for r in near.groupBy("feature", "part").count().collect()}
    first = {f: np.cumsum([0] + [held.get((f, p), 0) for p in range(parts)]) for f in features}
    bounds = near.select("feature", "id", F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("low").alias("bound"), F.col("low_part").alias("part")),
        F.struct(F.lit(1).alias("sign"), F.col("high").alias("bound"), F.col("high_part").alias("part")))).alias("b")).select("feature", "id", "b.*")

    def count(key: tuple, rows: pa.Table, bounds: pa.Table) -> pa.Table:
        feature, part = (v.as_py() for v in key)
        below = np.searchsorted(np.sort(np.asarray(rows.column("y"))), np.asarray(bounds.column("bound"))) + first[feature][part]
        return pa.table({"feature": bounds.column("feature"), "id": bounds.column("id"),
                         "m": pa.array(below * np.asarray(bounds.column("sign")))})

    as_near = near.groupBy("feature", "part").cogroup(bounds.groupBy("feature", "part")).applyInArrow(
        count, "feature string, id long, m long").groupBy("feature", "id").agg(F.sum("m").alias("m"))

    def logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digamma(np.asarray(batch.column(2))))], ["feature", "log"])

    other = as_near.mapInArrow(logs, "feature string, log double").groupBy("feature").agg(F.avg("log").alias("log"))
    fixed = near.groupBy("feature").agg(F.avg("fixed").alias("fixed"), F.count(F.lit(1)).alias("n"))
    found = {r.feature: max(0.0, float(digamma([r.n])[0]) + r.fixed - r.log) for r in fixed.join(other, "feature").collect()}
    ranked = sorted(features, key=lambda f: (-found.get(f, 0.0), f))
    return spark.createDataFrame([(f, found.get(f, 0.0), i + 1) for i, f in enumerate(ranked)], "feature string, mi double, rank int")
