"""Right-closed band labels used by the recommender and the rule miner."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF_YEAR = 2022
HDB_LEASE_YEARS = 99

# Price bands: upper edges (right-closed, the first band excludes 0) and labels.
PRICE_EDGES = (300000.0, 500000.0, 700000.0, 900000.0, math.inf)
PRICE_LABELS = ("Below 300K", "300K-500K", "500K-700K", "700K-900K", "Above 900K")

# Size bands in square feet.
SIZE_EDGES = (2000.0, 5000.0, 8000.0, 10000.0, math.inf)
SIZE_LABELS = ("Below 2000", "2000-5000", "5000-8000", "8000-10000", "Above 10000")

# Remaining-lease bands in years; non-HDB types use a 999-year term.
LEASE_EDGES = (60.0, 70.0, 80.0, 90.0, 99.0, 999.0)
LEASE_LABELS = ("Below 60", "60-70", "70-80", "80-90", "90-99", "Non-HDB")


def band(value: Column, edges: tuple[float, ...], labels: tuple[str, ...]) -> Column:
    """Label of the right-closed band (prev, edge] holding ``value``.

    NULL, NaN, zero, negative and values above the last edge give NULL.
    """
    out = F.lit(None).cast("string")
    for edge, label in reversed(list(zip(edges, labels))):
        cond = value <= F.lit(edge) if math.isfinite(edge) else F.lit(True)
        out = F.when(cond, F.lit(label)).otherwise(out)
    return F.when(value.isNull() | F.isnan(value) | (value <= 0), F.lit(None).cast("string")).otherwise(out)


def sales_type(built_year: Column, as_of_year: int = AS_OF_YEAR) -> Column:
    return F.when(built_year > F.lit(as_of_year), F.lit("New")).otherwise(F.lit("Resale"))


def price_cat(price: Column) -> Column:
    return band(price, PRICE_EDGES, PRICE_LABELS)


def size_cat(size_sqft: Column) -> Column:
    return band(size_sqft, SIZE_EDGES, SIZE_LABELS)


def remaining_hdb_lease(property_type: Column, built_year: Column,
                        as_of_year: int = AS_OF_YEAR) -> Column:
    """Years of lease left for type 'hdb', else 999 (freehold-like)."""
    return F.when(property_type == F.lit("hdb"),
                  built_year + F.lit(HDB_LEASE_YEARS - as_of_year)).otherwise(F.lit(999.0))


def lease_cat(property_type: Column, built_year: Column, as_of_year: int = AS_OF_YEAR) -> Column:
    return band(remaining_hdb_lease(property_type, built_year, as_of_year), LEASE_EDGES, LEASE_LABELS)
