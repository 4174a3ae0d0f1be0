"""Cleaning, imputation, corrections and validation of listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions import text
from homescope.functions.bands import AS_OF_YEAR

HDB_TYPES = ("hdb", "hdb executive")


def clean_listing_text(df: DataFrame) -> DataFrame:
    """Clean ``property_type`` and ``tenure`` in place."""
    return (df.withColumn("property_type", text.clean_property_type(F.col("property_type")))
              .withColumn("tenure", text.clean_tenure(F.col("tenure"))))


def impute_listings(df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Fill missing tenure, beds, baths, built year and unit count.

    Statistics come from the non-NULL values of ``df`` itself, in this order:
    tenure of HDB types is 99-year leasehold; other missing tenure takes the
    most frequent tenure of its type (ties: smallest text); beds and baths take
    their type's median; built year its subzone's median, then ``as_of_year``;
    unit count the overall mean. NULL keys find no statistic.

    Per-type and per-subzone statistics are small lookups (one row per key),
    so they join back by broadcast when their measured size allows it.
    """
    df = df.withColumn(
        "tenure",
        F.coalesce(F.col("tenure"),
                   F.when(F.col("property_type").isin(*HDB_TYPES), F.lit(text.LEASEHOLD))))
    by_type = (df.where(F.col("property_type").isNotNull())
               .groupBy("property_type")
               .agg(F.mode("tenure", True).alias("_tenure"),
                    F.median("num_beds").alias("_beds"),
                    F.median("num_baths").alias("_baths")))
    by_subzone = (df.where(F.col("subzone").isNotNull())
                  .groupBy("subzone").agg(F.median("built_year").alias("_year")))
    mean_units = df.agg(F.avg("total_num_units")).scalar()
    return (df.join(by_type, "property_type", "left")
              .join(by_subzone, "subzone", "left")
              .withColumn("tenure", F.coalesce("tenure", "_tenure"))
              .withColumn("num_beds", F.coalesce("num_beds", "_beds"))
              .withColumn("num_baths", F.coalesce("num_baths", "_baths"))
              .withColumn("built_year", F.coalesce("built_year", "_year", F.lit(float(as_of_year))))
              .withColumn("total_num_units", F.coalesce(F.col("total_num_units"), mean_units))
              .drop("_tenure", "_beds", "_baths", "_year"))


def apply_address_fixes(df: DataFrame, fixes: DataFrame) -> DataFrame:
    """Replace coordinates and fill missing subzone / planning area by address.

    A fix overwrites ``lat`` and ``lng`` but only fills NULL ``subzone`` and
    ``planning_area``. Addresses match as exact text. One left join; the fix
    table is unique by address, so rows are never multiplied.
    """
    f = fixes.select(F.col("address"), F.col("lat").alias("_flat"), F.col("lng").alias("_flng"),
                     F.col("subzone").alias("_fsub"), F.col("planning_area").alias("_fpa"),
                     F.lit(True).alias("_fixed"))
    out = df.join(f, "address", "left")
    return (out.withColumn("lat", F.when(F.col("_fixed"), F.col("_flat")).otherwise(F.col("lat")))
               .withColumn("lng", F.when(F.col("_fixed"), F.col("_flng")).otherwise(F.col("lng")))
               .withColumn("subzone", F.coalesce("subzone", "_fsub"))
               .withColumn("planning_area", F.coalesce("planning_area", "_fpa"))
               .drop("_flat", "_flng", "_fsub", "_fpa", "_fixed"))


# Validity window for coordinates of the city.
LAT_RANGE = (1.1, 1.6)
LNG_RANGE = (103.5, 104.2)


def _outside(c, lo: float, hi: float):
    return c.isNull() | F.isnan(c) | (c < lo) | (c > hi)


def validation_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing rule, or NULL for a valid row.

    Rules in order: bad_coordinates, bad_size, bad_price (a NULL price is a
    listing still to be priced and is valid), bad_type.
    """
    lat, lng, size, price = F.col("lat"), F.col("lng"), F.col("size_sqft"), F.col("price")
    reason = (F.when(_outside(lat, *LAT_RANGE) | _outside(lng, *LNG_RANGE), F.lit("bad_coordinates"))
              .when(size.isNull() | F.isnan(size) | (size <= 0), F.lit("bad_size"))
              .when(price.isNotNull() & (F.isnan(price) | (price <= 0)), F.lit("bad_price"))
              .when(F.coalesce(text.strip(F.col("property_type")), F.lit("")) == "", F.lit("bad_type")))
    return df.withColumn("reason", reason)


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, failing rows with their reason)."""
    judged = validation_reason(df)
    clean = judged.where(F.col("reason").isNull()).drop("reason")
    quarantine = judged.where(F.col("reason").isNotNull())
    return clean, quarantine


def borrow_encoding(df: DataFrame, key: str, value: str, donors: DataFrame) -> DataFrame:
    """Give keys listed in ``donors(key, donor)`` the largest ``value`` of their donor key.

    Rows whose key has no donor keep their value. The donor values are one
    aggregate over ``df``, joined back by key.
    """
    donor_values = (df.where(F.col(value).isNotNull())
                    .groupBy(F.col(key).alias("donor")).agg(F.max(value).alias("_borrowed")))
    table = donors.join(donor_values, "donor", "left").select(F.col("key").alias(key), "donor", "_borrowed")
    return (df.join(table, key, "left")
              .withColumn(value, F.when(F.col("donor").isNotNull(), F.col("_borrowed")).otherwise(F.col(value)))
              .withColumnRenamed("donor", "borrowed_from")
              .drop("_borrowed"))
