"""How far the values of two groups of rows lie apart, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that the distinct values of a numeric column are cut into for running totals.
RANGES = 200


def _value_counts(rows: DataFrame, in_a: str, numbers: list[str], texts: list[str]) -> DataFrame:
    """``attribute, number, text, a, b``: how often each value occurs in either group; missing values have neither."""
    cell = lambda name, number, text: F.struct(F.lit(name).alias("attribute"), number.alias("number"), text.alias("text"))
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    cells = ([cell(c, number(c), F.lit(None).cast("string")) for c in numbers]
             + [cell(c, F.lit(None).cast("double"), F.col(c)) for c in texts])
    return (rows.select(in_a, F.explode(F.array(*cells)).alias("cell")).groupBy("cell.attribute", "cell.number", "cell.text")
            .agg(F.count_if(F.col(in_a)).alias("a"), F.count_if(~F.col(in_a)).alias("b")))


def _largest_gaps(counts: DataFrame) -> DataFrame:
    """``attribute, gap``: the largest difference between the two groups' shares of numbers up to any value.

    Running totals are taken within ranges of values and start from those of the
    ranges before, so no task sorts a whole column.
    """
    shares = [k / RANGES for k in range(1, RANGES)]
    limits = counts.groupBy("attribute").agg(F.percentile_approx("number", shares).alias("limits"))
    parts = counts.join(F.broadcast(limits), "attribute").withColumn(
        "part", F.size(F.filter("limits", lambda limit: limit < F.col("number")))).drop("limits")
    earlier = Window.partitionBy("attribute").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("attribute")
    before = parts.groupBy("attribute", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "attribute", "part", *[F.coalesce(F.sum(g).over(earlier), F.lit(0)).alias(f"{g}_before") for g in "ab"],
        *[F.sum(g).over(whole).alias(f"{g}_all") for g in "ab"])
    up_to = Window.partitionBy("attribute", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda g: (F.sum(g).over(up_to) + F.col(f"{g}_before")) / F.nullif(F.col(f"{g}_all"), F.lit(0))
    return (parts.join(F.broadcast(before), ["attribute", "part"])
            .select("attribute", F.abs(share("a") - share("b")).alias("gap")).groupBy("attribute").agg(F.max("gap").alias("gap")))


def drift(rows: DataFrame, in_a: str, numbers: list[str], texts: list[str]) -> DataFrame:
    """One row per column: how group b (``in_a`` false) differs from group a.

    ``missing_a, missing_b``: shares of NULL or NaN values, NULL for an empty
    group; missing values count nowhere else. ``distance`` (0 to 1): for numbers
    the largest gap between the cumulative shares, for texts half the summed
    differences of the shares; NULL if a group has no values. ``unseen``: rows
    of b with a number outside the range of a, or a text that a lacks.
    """
    counts = _value_counts(rows, in_a, numbers, texts).checkpoint()
    value = F.col("number").isNotNull() | F.col("text").isNotNull()
    ends = counts.where("a > 0").groupBy("attribute").agg(F.min("number").alias("low"), F.max("number").alias("high"))
    sums = counts.groupBy("attribute").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"), *[F.sum(F.when(value, F.col(g))).alias(f"{g}_known") for g in "ab"])
    share = lambda g: F.col(g) / F.nullif(F.col(f"{g}_known"), F.lit(0))
    known = counts.where(value).join(F.broadcast(sums.select("attribute", "a_known", "b_known")), "attribute").join(
        F.broadcast(ends), "attribute", "left")
    inside = F.when(F.col("text").isNotNull(), F.col("a") > 0).otherwise(F.coalesce(F.col("number").between(
        F.col("low"), F.col("high")), F.lit(False)))
    found = known.groupBy("attribute").agg((F.sum(F.when(F.col("text").isNotNull(), F.abs(share("a") - share("b")))) / 2).alias("half"),
                                           F.sum(F.when(~inside, F.col("b")).otherwise(0)).alias("unseen"))
    names = rows.sparkSession.createDataFrame([(c,) for c in numbers + texts], "attribute string")
    missing = lambda g: (1 - F.coalesce(f"{g}_known", F.lit(0)) / F.nullif(F.col(g), F.lit(0))).alias(f"missing_{g}")
    return (names.join(sums, "attribute", "left").join(found, "attribute", "left")
            .join(_largest_gaps(counts.where("number IS NOT NULL")), "attribute", "left")
            .select("attribute", missing("a"), missing("b"), F.coalesce("gap", "half").alias("distance"),
                    F.coalesce("unseen", F.lit(0)).alias("unseen")))
