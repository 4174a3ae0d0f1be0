"""Versions of records that are scraped again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homescope.sources.tables import LISTINGS, read_if_present


class ScrapeStore:
    """All scrapes of the listings, each once, in a Parquet folder that batches are added to.

    Batches may come in any order and more than once. A batch that failed half
    way leaves nothing behind and is added again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def scrapes(self) -> DataFrame | None:
        return read_if_present(lambda: self.spark.read.schema(LISTINGS).parquet(self.folder))

    def add(self, batch: DataFrame) -> None:
        key, stored = ["listing_id", "scraped_at"], self.scrapes()
        new = batch.select(*LISTINGS.fieldNames()).dropDuplicates(key)
        if stored is not None:
            new = new.join(stored.select(*key), key, "left_anti").select(*LISTINGS.fieldNames())
        new.write.mode("append").parquet(self.folder)


def versions(scrapes: DataFrame, key: str = "listing_id", at: str = "scraped_at", price: str = "price") -> DataFrame:
    """``key, version, valid_from, valid_to, price, price_change, changed`` for every change of a record.

    ``scrapes`` has one row per ``key`` and ``at``. A scrape that differs from
    the one before it in any other column begins a version; NULL equals NULL.
    ``changed`` names the columns that differ, in alphabetical order. The last
    version has no ``valid_to``; a change from or to a NULL price has no amount.
    """
    by_time = Window.partitionBy(key).orderBy(at)
    others = sorted(c for c in scrapes.columns if c not in (key, at))
    before = F.lag(F.struct(*others)).over(by_time)
    differs = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in others]),
                       lambda name: name.isNotNull())
    changes = (scrapes.withColumn("before", before)
               .select(key, at, price, F.col("before").isNull().alias("first"), F.col("before")[price].alias("old"),
                       F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(differs).alias("changed"))
               .where(F.col("first") | (F.size("changed") > 0)))
    return changes.select(
        key, F.row_number().over(by_time).alias("version"), F.col(at).alias("valid_from"),
        F.lead(at).over(by_time).alias("valid_to"), price, (F.col(price) - F.col("old")).alias("price_change"), "changed")
