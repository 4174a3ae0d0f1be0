"""Jobs that value listings by what is known of others, without a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.functions import text
from homescope.operators.recommend import knn
from homescope.operators.spatial import with_mercator
from homescope.sources.tables import read_current_listings

COMPARABLES = 10
#: Sides of the search cells in metres, from a street to the whole country.
CELL_SIDES = (250.0, 1000.0, 4000.0, 16000.0, 64000.0)


def comparable_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each listing without a price is worth by the ten nearest priced ones of its type.

    The estimate is the median price per square foot of these comparables times
    the listing's own size. Listings without a type, coordinates, a size or any
    comparable are returned with none.
    """
    cur = read_current_listings(spark, data_dir, ["property_type", "size_sqft", "lat", "lng", "price"])
    cur = with_mercator(cur.withColumn("property_type", text.clean_property_type(F.col("property_type"))))
    usable = cur.where((F.col("size_sqft") > 0) & F.col("property_type").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
    priced = usable.where("price > 0")
    found = knn(usable.where("price IS NULL").withColumnRenamed("listing_id", "qid"), priced.withColumnRenamed("listing_id", "iid"),
                ["x", "y"], ("x", "y"), COMPARABLES, ["property_type"], CELL_SIDES)
    rates = priced.select(F.col("listing_id").alias("iid"), (F.col("price") / F.col("size_sqft")).alias("rate"))
    valued = found.join(rates, "iid").groupBy(F.col("qid").alias("listing_id")).agg(
        F.count(F.lit(1)).alias("comparables"), F.median("rate").alias("price_per_sqft"), F.max("distance").alias("farthest_m"))
    return (cur.where("price IS NULL").select("listing_id", "size_sqft").join(valued, "listing_id", "left")
            .select("listing_id", F.coalesce("comparables", F.lit(0)).alias("comparables"), "price_per_sqft",
                    (F.col("price_per_sqft") * F.col("size_sqft")).alias("estimate"), "farthest_m"))
