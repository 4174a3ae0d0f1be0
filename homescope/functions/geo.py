"""Geodesy as Spark column expressions.

* Web Mercator (EPSG:3857) projection and its inverse.
* WGS-84 Earth-centred coordinates, whose straight-line (chord) distance is a
  lower bound of the distance along the ellipsoid and is used for grid search.
* Vincenty's inverse formula for the distance along the WGS-84 ellipsoid, as a
  vectorised helper applied by an Arrow-batched pandas UDF (it needs a
  per-pair convergence loop), used only on short candidate lists.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEB_MERCATOR_RADIUS_M = 6378137.0

# WGS-84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_B = WGS84_A * (1.0 - WGS84_F)
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)


def mercator_x(lng: Column, radius: float = WEB_MERCATOR_RADIUS_M) -> Column:
    return F.radians(lng) * F.lit(radius)


def mercator_y(lat: Column, radius: float = WEB_MERCATOR_RADIUS_M) -> Column:
    return F.log(F.tan(F.lit(math.pi / 4.0) + F.radians(lat) / 2.0)) * F.lit(radius)


def mercator_lat(y: Column, radius: float = WEB_MERCATOR_RADIUS_M) -> Column:
    return F.degrees(F.atan(F.exp(y / F.lit(radius))) * 2.0 - F.lit(math.pi / 2.0))


def mercator_lng(x: Column, radius: float = WEB_MERCATOR_RADIUS_M) -> Column:
    return F.degrees(x / F.lit(radius))


def ecef(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """Earth-centred, Earth-fixed WGS-84 coordinates in metres (height 0)."""
    phi, lam = F.radians(lat), F.radians(lng)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2))
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * F.lit(1.0 - WGS84_E2) * F.sin(phi)
    return x, y, z


def vincenty_inverse(lat1: np.ndarray, lng1: np.ndarray, lat2: np.ndarray, lng2: np.ndarray,
                     tol: float = 1e-13, max_iter: int = 200) -> np.ndarray:
    """Metres along the WGS-84 ellipsoid between arrays of points (Vincenty, 1975).

    Vectorised over a batch; each pair iterates until its longitude term
    converges. Coincident points give 0; pairs that do not converge (nearly
    antipodal) keep the last iterate.
    """
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    big_l = np.radians(lng2 - lng1)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    active = np.ones(lam.shape, dtype=bool)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iter):
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cs = su1 * su2 + cu1 * cu2 * cl
            sig = np.arctan2(ss, cs)
            sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / ss)
            c2a = 1.0 - sa * sa
            c2m = np.where(c2a == 0, 0.0, cs - 2.0 * su1 * su2 / c2a)
            cc = f / 16.0 * c2a * (4.0 + f * (4.0 - 3.0 * c2a))
            new = big_l + (1.0 - cc) * f * sa * (sig + cc * ss * (c2m + cc * cs * (-1.0 + 2.0 * c2m * c2m)))
            moved = np.abs(new - lam)
            lam = np.where(active, new, lam)
            active &= moved > tol
            if not active.any():
                break
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = np.arctan2(ss, cs)
        sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / ss)
        c2a = 1.0 - sa * sa
        c2m = np.where(c2a == 0, 0.0, cs - 2.0 * su1 * su2 / c2a)
        usq = c2a * (a * a - b * b) / (b * b)
        big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
        big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
        ds = big_b * ss * (c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m)
                                              - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
        return np.where(ss == 0, 0.0, b * big_a * (sig - ds))


# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.DoubleType())
def geodesic_distance(lat1: pd.Series, lng1: pd.Series, lat2: pd.Series, lng2: pd.Series) -> pd.Series:
    """WGS-84 ellipsoidal distance in metres, Arrow-batched (NULL in, NULL out)."""
    out = vincenty_inverse(lat1.to_numpy(dtype=float, na_value=np.nan), lng1.to_numpy(dtype=float, na_value=np.nan),
                           lat2.to_numpy(dtype=float, na_value=np.nan), lng2.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(out).where(~np.isnan(out), None)
