"""A folder of named lookup tables stored as Parquet.

Fitted lookups (key -> value) are written once by a training job and read by
later feature builds, one table per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class LookupStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/lookup={name}"

    def save(self, name: str, table: DataFrame) -> None:
        table.select(F.col("key").cast("string"), F.col("value").cast("double")) \
            .write.mode("overwrite").parquet(self.path(name))

    def load(self, name: str) -> DataFrame:
        return self.spark.read.schema("key string, value double").parquet(self.path(name))

    def save_all(self, lookups: DataFrame, names: list[str]) -> None:
        """Store each named lookup of a long ``(lookup, key, value)`` table.

        One write partitioned by lookup name, so the fitted table is computed
        once; each partition folder is one named table.
        """
        lookups.where(F.col("lookup").isin(*names)) \
            .select(F.col("key").cast("string"), F.col("value").cast("double"), "lookup") \
            .write.mode("overwrite").partitionBy("lookup").parquet(self.root)

    def load_all(self, names: list[str]) -> DataFrame:
        parts = [self.spark.read.schema("key string, value double")
                 .parquet(self.path(name)).select(F.lit(name).alias("lookup"), "key", "value")
                 for name in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
