"""Profiling jobs over the listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.functions import bands, text
from homescope.operators import profiling
from homescope.operators.cleaning import clean_listing_text
from homescope.operators.drift import drift
from homescope.operators.neighbour_information import neighbour_information
from homescope.session import checkpoint_root
from homescope.sources.tables import read_current_listings, read_table

NUMERIC_ATTRIBUTES = ["built_year", "num_beds", "num_baths", "size_sqft", "total_num_units", "price"]
BOX_COLUMNS = ["price", "size_sqft"]
MI_FEATURES = ["property_type", "tenure", "planning_area", "subzone", "furnishing", "floor_level",
               "num_beds", "num_baths", "built_year"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_profile(read_table(spark, data_dir, "listings"))


def missing_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_values(read_table(spark, data_dir, "listings"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = read_current_listings(spark, data_dir, NUMERIC_ATTRIBUTES)
    return profiling.describe_numeric(cur, NUMERIC_ATTRIBUTES)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = read_current_listings(spark, data_dir, BOX_COLUMNS)
    return profiling.box_stats(cur, BOX_COLUMNS)


def mutual_information_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information of listing attributes with the price band (priced listings)."""
    cur = read_current_listings(spark, data_dir, MI_FEATURES + ["price"])
    cur = (cur.where(F.col("price") > 0)
              .withColumn("property_type", text.clean_property_type(F.col("property_type")))
              .withColumn("tenure", text.clean_tenure(F.col("tenure")))
              .withColumn("price_cat", bands.price_cat(F.col("price"))))
    return profiling.mutual_information_binned(cur, MI_FEATURES, "price_cat").select("feature", "mi", "rank")


def mutual_information_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing attributes ranked by their nearest-neighbour mutual information with the price itself."""
    cur = read_current_listings(spark, data_dir, MI_FEATURES + ["price"]).where(F.col("price") > 0)
    cur = cur.withColumns({"property_type": text.clean_property_type(F.col("property_type")),
                           "tenure": text.clean_tenure(F.col("tenure"))})
    return neighbour_information(cur, MI_FEATURES, "price", "listing_id")


DRIFT_NUMBERS = ["built_year", "num_beds", "num_baths", "size_sqft", "total_num_units", "lat", "lng"]
DRIFT_TEXTS = ["property_type", "tenure", "subzone", "planning_area"]


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the listings still to be priced differ from the priced ones, attribute by attribute.

    A model learns from priced listings only, so large distances and values it
    has never seen warn that its prices will be less reliable.
    """
    cur = clean_listing_text(read_current_listings(spark, data_dir, DRIFT_NUMBERS + DRIFT_TEXTS + ["price"]))
    groups = cur.where("price > 0 OR price IS NULL").withColumn("priced", F.col("price").isNotNull())
    checkpoint_root(spark)
    return drift(groups, "priced", DRIFT_NUMBERS, DRIFT_TEXTS).select(
        "attribute", F.col("missing_a").alias("missing_priced"), F.col("missing_b").alias("missing_unpriced"), "distance", "unseen")
