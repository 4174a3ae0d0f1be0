"""Table profiling: column counts, missing values, summaries, box plots, MI.

Every profile is one aggregation pass over the table; per-column results are
rotated to rows with ``stack`` afterwards, so the number of scans does not
grow with the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homescope.operators.order_statistics import exact_quantiles
from homescope.session import work_path

_FLOAT_TYPES = (T.DoubleType, T.FloatType)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the work folder, as several passes read it."""
    path = work_path(df.sparkSession, "profiled")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_profile(df: DataFrame) -> DataFrame:
    """``(column_name, data_type, non_null, rows)`` for every column (NaN counts as present)."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)])
    st = F.stack(F.lit(len(fields)), *[x for i, f in enumerate(fields) for x in
                                       (F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"_n{i}"))])
    return agg.select(st.alias("column_name", "data_type", "non_null"), F.col("_rows").alias("rows"))


def missing_values(df: DataFrame, decimals: int = 1) -> DataFrame:
    """Columns with NULL or NaN values: count and rounded percentage, most missing first."""
    fields = df.schema.fields

    def missing(f):
        c = F.col(f.name)
        cond = c.isNull() | F.isnan(c) if isinstance(f.dataType, _FLOAT_TYPES) else c.isNull()
        return F.count(F.when(cond, F.lit(1)))

    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(f).alias(f"_m{i}") for i, f in enumerate(fields)])
    st = F.stack(F.lit(len(fields)), *[x for i, f in enumerate(fields) for x in (F.lit(f.name), F.col(f"_m{i}"))])
    out = agg.select(st.alias("column_name", "missing"), "_rows").where(F.col("missing") > 0)
    return (out.select("column_name", "missing",
                       F.bround(F.col("missing") * 100.0 / F.col("_rows"), decimals).alias("missing_pct"))
               .orderBy(F.desc("missing"), "column_name"))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    Quartiles are exact, with linear interpolation at p*(n-1).
    """
    df = _stored(df.select(columns))
    quartiles = exact_quantiles(long_values(df, columns), [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [F.count(col).alias(f"n{i}"), F.avg(col).alias(f"a{i}"), F.stddev_samp(col).alias(f"s{i}"),
                 F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}")]
    agg = df.agg(*aggs)
    parts = []
    for i, c in enumerate(columns):
        parts += [F.lit(c), F.col(f"n{i}"), F.col(f"a{i}"), F.col(f"s{i}"), F.col(f"lo{i}").cast("double"),
                  *[F.lit(q).cast("double") for q in quartiles.get(c, [None] * 3)], F.col(f"hi{i}").cast("double")]
    return agg.select(F.stack(F.lit(len(columns)), *parts).alias(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value)`` rows for the non-NULL values of ``columns``."""
    st = F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c).cast("double"))])
    return df.select(st.alias("column_name", "value")).where(F.col("value").isNotNull())


def box_stats(df: DataFrame, columns: list[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per column.

    Exact quartiles per column, then one conditional aggregate of
    the values against their column's fences (a join to a one-row-per-column
    table, which is broadcast).
    """
    vals = long_values(_stored(df.select(columns)), columns)
    quartiles = [(c, *q) for c, q in exact_quantiles(vals, [0.25, 0.75]).items()]
    quart = (df.sparkSession.createDataFrame(quartiles, "column_name string, q1 double, q3 double")
             .withColumn("iqr", F.col("q3") - F.col("q1"))
             .withColumn("lo", F.col("q1") - whisker * F.col("iqr"))
             .withColumn("hi", F.col("q3") + whisker * F.col("iqr")))
    v = F.col("value")
    return (vals.join(F.broadcast(quart), "column_name")
                .groupBy("column_name", "q1", "q3", "iqr")
                .agg(F.min(F.when(v >= F.col("lo"), v)).alias("lower_whisker"),
                     F.max(F.when(v <= F.col("hi"), v)).alias("upper_whisker"),
                     F.count(F.when((v < F.col("lo")) | (v > F.col("hi")), F.lit(1))).alias("outliers")))


def mutual_information_binned(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Plug-in mutual information (natural log) of each categorical feature with ``target``.

    NULL is a category of its own. One long-form table of (feature, x, y)
    is counted once; marginals come from the joint counts.
    """
    enc = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("x"),
                             F.col(f).isNull().alias("xnull")) for f in features])
    y = F.col(target).cast("string")
    longf = df.select(F.explode(enc).alias("e"), y.alias("y"), F.col(target).isNull().alias("ynull")).select(
        "e.feature", "e.x", "e.xnull", "y", "ynull")
    joint = longf.groupBy("feature", "x", "xnull", "y", "ynull").agg(F.count(F.lit(1)).alias("nxy"))
    from pyspark.sql import Window
    by_f = Window.partitionBy("feature")
    j = (joint.withColumn("n", F.sum("nxy").over(by_f))
              .withColumn("nx", F.sum("nxy").over(Window.partitionBy("feature", "x", "xnull")))
              .withColumn("ny", F.sum("nxy").over(Window.partitionBy("feature", "y", "ynull"))))
    term = (F.col("nxy") / F.col("n")) * F.log((F.col("nxy") * F.col("n")) / (F.col("nx") * F.col("ny")))
    mi = j.groupBy("feature").agg(F.sum(term).alias("mi"))
    return mi.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mi"), "feature")).cast("int"))
