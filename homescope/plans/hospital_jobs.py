"""Hospital table built from stored directory pages and stored geocoder replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.session import work_path
from homescope.sources import directory
from homescope.sources.tables import read_table


def hospital_name_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "directory_pages")
    return directory.extract_span_names(pages)


def hospital_geocode_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates per distinct query from its latest stored reply."""
    replies = read_table(spark, data_dir, "geocode_replies")
    latest = directory.latest_reply(replies, "query")
    return directory.parse_geocode(latest).select(F.col("_k").alias("query"), "lat", "lng")


def build_hospital_table(pages: DataFrame, replies: DataFrame, facilities: DataFrame) -> DataFrame:
    """``(name, lat, lng, source)`` per distinct provider name.

    Names come from the pages; each takes the latest reply whose query equals
    it ignoring case; names still lacking a coordinate take both from the
    known hospital of the same name (ignoring case, lowest id).
    """
    names = (directory.extract_span_names(pages).where(F.col("name") != "")
             .select("name").distinct().withColumn("_k", F.lower("name")))
    geo = (directory.parse_geocode(directory.latest_reply(replies, F.lower("query")))
           .select("_k", F.col("lat").alias("glat"), F.col("lng").alias("glng")))
    known = (facilities.where(F.col("kind") == "hospital")
             .groupBy(F.lower("name").alias("_k"))
             .agg(F.min(F.struct("facility_id", "lat", "lng")).alias("h"))
             .select("_k", F.col("h.lat").alias("hlat"), F.col("h.lng").alias("hlng")))
    j = names.join(geo, "_k", "left").join(known, "_k", "left")
    need = F.col("glat").isNull() | F.col("glng").isNull()
    repair = need & F.col("hlat").isNotNull() & F.col("hlng").isNotNull()
    lat = F.when(repair, F.col("hlat")).otherwise(F.col("glat"))
    lng = F.when(repair, F.col("hlng")).otherwise(F.col("glng"))
    source = (F.when(repair, F.lit("repaired"))
              .when(F.col("glat").isNotNull() | F.col("glng").isNotNull(), F.lit("geocoder")))
    return j.select("name", lat.alias("lat"), lng.alias("lng"), source.alias("source"))


def hospital_directory_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hospital table, write it, and return it as written."""
    table = build_hospital_table(read_table(spark, data_dir, "directory_pages"),
                                 read_table(spark, data_dir, "geocode_replies"),
                                 read_table(spark, data_dir, "facilities"))
    path = work_path(spark, "hospitals")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
