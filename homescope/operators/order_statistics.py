"""Exact quantiles found by narrowing value ranges, with bounded memory in every task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts into which a pass cuts each range.
PARTS = 1000


def exact_quantiles(values: DataFrame, shares: list[float]) -> dict[str, list[float]]:
    """For every ``column_name`` of ``values``, the quantiles of its ``value`` at ``shares``.

    Quantiles lie at position ``share * (rows - 1)``, interpolated between
    neighbours. Every pass counts the rows of all open ranges by part and goes
    on with the part that holds the wanted place, until one value is left.
    Only these counts reach the driver. Values that are not finite count as the
    largest ones and are NaN in the result. ``values`` is read several times,
    so pass a stored table; NULL values do not count.
    """
    number = F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value"))
    whole = values.groupBy("column_name").agg(F.count("value").alias("n"), F.count(number).alias("finite"),
                                              F.min(number).alias("low"), F.max(number).alias("high")).where("n > 0").collect()
    places = {r.column_name: [share * (r.n - 1) for share in shares] for r in whole}
    # For each wanted place the range that holds it, and the rows below that range.
    ranges = {(r.column_name, rank): (r.low, r.high, 0) if rank < r.finite else (math.nan, math.nan, 0)
              for r in whole for p in places[r.column_name] for rank in (math.floor(p), math.ceil(p))}
    while open_ := sorted({(c, low, high) for (c, _), (low, high, _) in ranges.items() if low < high}):
        spans = values.sparkSession.createDataFrame(open_, "column_name string, low double, high double")
        share = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        part = F.when(F.col("value") == F.col("high"), PARTS).otherwise(F.floor(share * PARTS))
        found = values.join(F.broadcast(spans), "column_name").where("value BETWEEN low AND high").groupBy(
            "column_name", "low", "high", part.alias("part")).agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("first"), F.max("value").alias("last")).collect()
        parts = {}
        for r in sorted(found, key=lambda r: r.first):
            parts.setdefault((r.column_name, r.low, r.high), []).append(r)
        for (column, rank), (low, high, below) in ranges.items():
            if low < high:
                for r in parts[column, low, high]:
                    if rank < below + r.n:
                        ranges[column, rank] = r.first, r.last, below
                        break
                    below += r.n
    at = lambda column, rank: ranges[column, rank][0]
    return {c: [at(c, math.floor(p)) + (at(c, math.ceil(p)) - at(c, math.floor(p))) * (p - math.floor(p)) for p in wanted]
            for c, wanted in places.items()}
