"""Spatial operators: nearest facility search, radius coverage and map grids.

Nearest search never pairs every point with every facility. Facilities are
placed in cubic cells of Earth-centred space and copied to the 27 cells around
their own; a point joins only the facilities of its cell. The best candidate
is final when its ellipsoidal distance is below the cell side, because any
facility outside the 3 x 3 x 3 block is at least a cell side away in a straight
line and so at least as far along the ellipsoid. Unresolved points retry with
a larger cell, so far-off points (such as (0, 0)) are still answered exactly.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions import geo
from homescope.session import checkpoint_root

# Cell sides tried in turn (metres). The last one exceeds the Earth's
# diameter, so every facility of a kind is a candidate there.
NEAREST_CELL_SIDES_M = (2_000.0, 16_000.0, 128_000.0, 1_024_000.0, 8_192_000.0, 65_536_000.0)

_OFFSETS3 = list(itertools.product((-1, 0, 1), repeat=3))
_OFFSETS2 = list(itertools.product((-1, 0, 1), repeat=2))


def _with_ecef(df: DataFrame, lat: str, lng: str, prefix: str) -> DataFrame:
    x, y, z = geo.ecef(F.col(lat), F.col(lng))
    return df.withColumn(prefix + "x", x).withColumn(prefix + "y", y).withColumn(prefix + "z", z)


def _cells(prefix: str, side: float):
    return [F.floor(F.col(prefix + a) / F.lit(side)).alias("c" + a) for a in "xyz"]


def nearest_facility(points: DataFrame, facilities: DataFrame,
                     cell_sides: tuple[float, ...] = NEAREST_CELL_SIDES_M) -> DataFrame:
    """Nearest facility of every kind to every distinct point.

    ``points``: distinct ``(lat, lng)`` (non-NULL). ``facilities``:
    ``facility_id, kind, lat, lng``; rows with NULL coordinates are ignored.
    Returns ``lat, lng, kind, facility_id, distance_m`` with one row per point
    and kind; ties at equal distance go to the lowest ``facility_id``.

    Each level is checkpointed, which cuts lineage between levels and keeps
    points already answered from being recomputed.
    """
    checkpoint_root(points.sparkSession)
    fac = (facilities.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
           .select("facility_id", "kind", F.col("lat").alias("flat"), F.col("lng").alias("flng")))
    fac = _with_ecef(fac, "flat", "flng", "f")
    kinds = fac.select("kind").distinct()
    pending = _with_ecef(points.select("lat", "lng"), "lat", "lng", "p")
    pending = pending.withColumn("kind", F.explode(F.array(*[F.lit(k) for k in _kinds(kinds)])))
    resolved: list[DataFrame] = []
    for level, side in enumerate(cell_sides):
        last = level == len(cell_sides) - 1
        offsets = F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in _OFFSETS3])).alias("o")
        fcells = (fac.select("facility_id", "kind", "flat", "flng", *_cells("f", side), offsets)
                  .select("facility_id", "kind", "flat", "flng",
                          *[(F.col("c" + a) + F.col("o")[i]).alias("c" + a) for i, a in enumerate("xyz")]))
        probe = pending.select("lat", "lng", "kind", *_cells("p", side))
        cand = probe.join(fcells, ["kind", "cx", "cy", "cz"])
        cand = cand.withColumn("d", geo.geodesic_distance("lat", "lng", "flat", "flng"))
        best = (cand.groupBy("lat", "lng", "kind")
                .agg(F.min(F.struct("d", "facility_id")).alias("b"))
                .select("lat", "lng", "kind", F.col("b.facility_id").alias("facility_id"),
                        F.col("b.d").alias("distance_m")))
        done = best if last else best.where(F.col("distance_m") < F.lit(side))
        done = done.checkpoint()
        resolved.append(done)
        if last:
            break
        pending = pending.join(done.select("lat", "lng", "kind"), ["lat", "lng", "kind"], "left_anti").checkpoint()
        if pending.isEmpty():
            break
    out = resolved[0]
    for part in resolved[1:]:
        out = out.unionByName(part)
    return out


def _kinds(kinds: DataFrame) -> list[str]:
    """Distinct facility kinds: a small categorical domain, read once."""
    values = sorted(r[0] for r in kinds.limit(10_000).collect())
    if len(values) >= 10_000:
        raise ValueError("too many facility kinds for a nearest search")
    return values


def coverage_flag(points: DataFrame, centres: DataFrame, radius_m: float,
                  x: str = "x", y: str = "y", out: str = "covered") -> DataFrame:
    """1 when a point lies strictly within ``radius_m`` of any centre, else 0.

    Planar coordinates (e.g. Web Mercator metres). Centres are placed in
    square cells of side ``radius_m`` and copied to the 3 x 3 block around
    their cell, then grouped to one array per cell; each point looks up its
    own cell by an equi-join and tests the few centres listed there. Nothing
    is shuffled per point and no point is paired with far-away centres.
    """
    r = float(radius_m)
    offsets = F.explode(F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in _OFFSETS2])).alias("o")
    cells = (centres.select(F.col(x).alias("hx"), F.col(y).alias("hy"))
             .where(F.col("hx").isNotNull() & F.col("hy").isNotNull())
             .select("hx", "hy", F.floor(F.col("hx") / r).alias("gx"), F.floor(F.col("hy") / r).alias("gy"), offsets)
             .select((F.col("gx") + F.col("o")[0]).alias("_gx"), (F.col("gy") + F.col("o")[1]).alias("_gy"),
                     F.struct("hx", "hy").alias("h"))
             .groupBy("_gx", "_gy").agg(F.collect_list("h").alias("_near")))
    probe = points.withColumn("_gx", F.floor(F.col(x) / r)).withColumn("_gy", F.floor(F.col(y) / r))
    joined = probe.join(cells, ["_gx", "_gy"], "left")
    px, py = F.col(x), F.col(y)
    hit = F.exists(F.col("_near"), lambda h: F.sqrt(F.pow(h["hx"] - px, 2) + F.pow(h["hy"] - py, 2)) < F.lit(r))
    return joined.withColumn(out, F.coalesce(hit, F.lit(False)).cast("int")).drop("_gx", "_gy", "_near")


def with_mercator(df: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    return (df.withColumn("x", geo.mercator_x(F.col(lng)))
              .withColumn("y", geo.mercator_y(F.col(lat))))


def density_grid(df: DataFrame, cell_m: float) -> DataFrame:
    """Rows per square map cell of side ``cell_m`` (needs columns x, y)."""
    return (df.groupBy(F.floor(F.col("x") / cell_m).alias("cell_x"), F.floor(F.col("y") / cell_m).alias("cell_y"))
              .agg(F.count(F.lit(1)).alias("listings")))
