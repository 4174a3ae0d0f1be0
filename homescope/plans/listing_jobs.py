"""Jobs over the listings table: cleaning, imputation, lookups and features.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables, and returns a DataFrame. Jobs that must persist something write it
under the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.functions import bands, text
from homescope.operators import cleaning, features
from homescope.operators.history import ScrapeStore, versions
from homescope.operators.imputation import ListingImputer
from homescope.operators.snapshot import SnapshotTable
from homescope.session import work_path
from homescope.sources.lookup_store import LookupStore
from homescope.sources.tables import read_current_listings, read_table


def _current(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return read_current_listings(spark, data_dir, cols)


def property_type_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised property type of every current listing."""
    cur = _current(spark, data_dir, ["property_type"])
    return cur.select("listing_id", text.clean_property_type(F.col("property_type")).alias("property_type"))


def tenure_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure reduced to 99-year leasehold or freehold."""
    cur = _current(spark, data_dir, ["tenure"])
    return cur.select("listing_id", text.clean_tenure(F.col("tenure")).alias("tenure"))


IMPUTE_COLUMNS = ["property_type", "tenure", "num_beds", "num_baths", "built_year", "total_num_units"]


def listing_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing tenure, rooms, build year and unit count filled from group statistics."""
    cur = _current(spark, data_dir, IMPUTE_COLUMNS + ["subzone"])
    out = cleaning.impute_listings(cleaning.clean_listing_text(cur))
    return out.select("listing_id", *IMPUTE_COLUMNS)


def unpriced_listing_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of listings without a price filled from stored statistics of the priced ones.

    The unit count alone takes the mean of the listings being filled.
    """
    cur = cleaning.clean_listing_text(_current(spark, data_dir, IMPUTE_COLUMNS + ["subzone", "price"]))
    folder = work_path(spark, "imputer")
    ListingImputer.fit(cur.where(F.col("price") > 0)).save(folder)
    unpriced = cur.where(F.col("price").isNull())
    imputer = replace(ListingImputer.load(spark, folder), overall=unpriced.agg(F.avg("total_num_units").alias("usual_units")))
    return imputer.fill(unpriced).select("listing_id", *IMPUTE_COLUMNS)


def address_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual address corrections applied to the current listings."""
    cur = _current(spark, data_dir, ["address", "lat", "lng", "subzone", "planning_area"])
    fixed = cleaning.apply_address_fixes(cur, read_table(spark, data_dir, "address_fixes"))
    return fixed.select("listing_id", "lat", "lng", "subzone", "planning_area")


LOOKUP_INPUT = ["property_type", "subzone", "planning_area", "price", "size_sqft",
                "built_year", "num_beds", "num_baths"]


def priced_listings(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Current listings with a positive price and a cleaned property type."""
    cur = _current(spark, data_dir, list(dict.fromkeys(cols + ["price", "property_type"])))
    return (cur.where(F.col("price") > 0)
               .withColumn("property_type", text.clean_property_type(F.col("property_type"))))


def fitted_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the named lookups on priced listings, store them, and read them back by name."""
    lookups = features.fit_lookups(priced_listings(spark, data_dir, LOOKUP_INPUT))
    names = list(features.MEAN_LOOKUPS) + list(features.MEDIAN_LOOKUPS)
    store = LookupStore(spark, work_path(spark, "lookups"))
    store.save_all(lookups, names)
    return store.load_all(names)


def factorize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw property type as an integer code numbered by first appearance."""
    cur = _current(spark, data_dir, ["property_type"])
    return features.factorize(cur, "property_type", "listing_id").select("listing_id", "code")


def lease_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, ["tenure", "built_year"])
    out = features.lease_features(cur.withColumn("tenure", text.clean_tenure(F.col("tenure"))))
    return out.select("listing_id", "active_years", "remaining_lease")


def room_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, ["num_beds", "num_baths", "size_sqft"])
    return features.room_features(cur).select("listing_id", "total_rooms", "size_per_room")


def _cleaned_current(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    cur = _current(spark, data_dir, list(dict.fromkeys(cols + ["property_type"])))
    return cur.withColumn("property_type", text.clean_property_type(F.col("property_type")))


def group_stat_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and size of each listing's subzone, type and planning area."""
    lookups = features.fit_lookups(priced_listings(spark, data_dir, LOOKUP_INPUT))
    cur = _cleaned_current(spark, data_dir, ["subzone", "planning_area"])
    out = features.group_stat_encode(cur, lookups)
    return out.select("listing_id", "mean_subzone_price", "mean_subzone_sqft",
                      "mean_property_sqft", "mean_planning_sqft")


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups = features.fit_lookups(priced_listings(spark, data_dir, LOOKUP_INPUT))
    cur = _cleaned_current(spark, data_dir, ["planning_area"])
    return features.target_encode(cur, lookups).select("listing_id", "planning_area_mean", "mean_property_type")


def area_density(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, ["planning_area"])
    out = features.area_density(cur, read_table(spark, data_dir, "subzones"))
    return out.select("listing_id", "planning_area_density")


def mall_count_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, ["planning_area"])
    out = features.mall_count(cur, read_table(spark, data_dir, "facilities"))
    return out.select("listing_id", "num_shopping_malls")


def listing_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales type and price, size and lease bands used by the recommender."""
    cur = _cleaned_current(spark, data_dir, ["built_year", "price", "size_sqft"])
    return band_columns(cur).select("listing_id", "sales_type", "price_cat", "size_cat", "lease_cat")


def band_columns(df: DataFrame) -> DataFrame:
    """Add sales_type, price_cat, size_cat and lease_cat (cleaned property_type expected)."""
    return (df.withColumn("sales_type", bands.sales_type(F.col("built_year")))
              .withColumn("price_cat", bands.price_cat(F.col("price")))
              .withColumn("size_cat", bands.size_cat(F.col("size_sqft")))
              .withColumn("lease_cat", bands.lease_cat(F.col("property_type"), F.col("built_year"))))


def listing_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(listing_id, items)``: the token basket of every current listing."""
    cur = _current(spark, data_dir, ["size_sqft", "num_beds", "num_baths", "planning_area"])
    with_malls = features.mall_count(cur, read_table(spark, data_dir, "facilities"))
    return with_malls.select("listing_id", features.basket(with_malls).alias("items"))


def listing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_baskets(spark, data_dir)


def nearest_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, ["lat", "lng"])
    out = features.nearest_quoted_distance(cur, read_table(spark, data_dir, "coord_distances"))
    return out.select("listing_id", "distance")


def property_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _cleaned_current(spark, data_dir, [])
    return (cur.where(F.col("property_type").isNotNull())
               .groupBy("property_type").agg(F.count(F.lit(1)).alias("listings")))


def top_area_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per planning area, flagging every area tied for the most."""
    counts = (_current(spark, data_dir, ["planning_area"])
              .where(F.col("planning_area").isNotNull())
              .groupBy("planning_area").agg(F.count(F.lit(1)).alias("listings")))
    top = counts.agg(F.max("listings")).scalar()
    return counts.withColumn("is_top", (F.col("listings") == top).cast("int"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of price per planning area.

    ``percentile_approx`` keeps a bounded sketch per area (rank error at most
    1/accuracy of the area's count) instead of every value.
    """
    cur = _current(spark, data_dir, ["planning_area", "price"])
    q = F.percentile_approx("price", [0.5, 0.9], 10_000)
    return (cur.where(F.col("planning_area").isNotNull() & (F.col("price") > 0))
               .groupBy("planning_area")
               .agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
               .select("planning_area", "listings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def listing_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a current listings table by merging scraped batches in turn.

    The listings file is read with its declared schema and cut into batches
    by calendar year of ``scraped_at``; each batch is upserted into a
    versioned table with a commit log, and the final table is returned.
    """
    listings = read_table(spark, data_dir, "listings")
    table = SnapshotTable(spark, work_path(spark, "current_listings"))
    years = [r[0] for r in listings.select(F.year("scraped_at").alias("y")).distinct().orderBy("y").collect()]
    for y in years:
        cond = F.year("scraped_at").isNull() if y is None else (F.year("scraped_at") == y)
        table.merge(f"scraped-{y}", listings.where(cond))
    return table.current()


def listing_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each listing: when it was valid, what changed and by how much the price did.

    Scrapes are added to a store by calendar year, the latest first, as batches
    may come in any order; the history is written as a table and read back.
    """
    listings = read_table(spark, data_dir, "listings")
    store, table = ScrapeStore(spark, work_path(spark, "scrapes")), work_path(spark, "listing_history")
    for (year,) in listings.select(F.year("scraped_at").alias("y")).distinct().orderBy(F.desc("y")).collect():
        store.add(listings.where(F.year("scraped_at").eqNullSafe(F.lit(year))))
    history = versions(listings.limit(0) if (scrapes := store.scrapes()) is None else scrapes)
    history.write.mode("overwrite").parquet(table)
    return spark.read.schema(history.schema).parquet(table)


def listing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every distinct listing row; write clean and quarantine tables.

    Returns ``(listing_id, scraped_at, reason)`` for every distinct row, read
    back from the two written tables.
    """
    rows = read_table(spark, data_dir, "listings").dropDuplicates(["listing_id", "scraped_at"])
    clean, quarantine = cleaning.split_valid(rows)
    root = work_path(spark, "listing_validation")
    clean.write.mode("overwrite").parquet(f"{root}/clean")
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    back_clean = spark.read.parquet(f"{root}/clean").select("listing_id", "scraped_at",
                                                            F.lit(None).cast("string").alias("reason"))
    back_bad = spark.read.parquet(f"{root}/quarantine").select("listing_id", "scraped_at", "reason")
    return back_clean.unionByName(back_bad)
