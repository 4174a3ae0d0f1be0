"""Feature operators: fitted lookups, encodings, lease and room features, tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.functions import text
from homescope.functions.bands import AS_OF_YEAR

# Named lookups fitted from priced listings: name -> (key column, value column).
MEAN_LOOKUPS = {
    "subzone_price": ("subzone", "price"),
    "subzone_sqft": ("subzone", "size_sqft"),
    "property_sqft": ("property_type", "size_sqft"),
    "planning_sqft": ("planning_area", "size_sqft"),
    "planning_price": ("planning_area", "price"),
    "property_price": ("property_type", "price"),
}
MEDIAN_LOOKUPS = {
    "built_year_subzone": ("subzone", "built_year"),
    "beds_property": ("property_type", "num_beds"),
    "baths_property": ("property_type", "num_baths"),
}


def _long_form(df: DataFrame, lookups: dict[str, tuple[str, str]]) -> DataFrame:
    """One (lookup, key, value) row per input row and lookup, NULLs skipped."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("lookup"), F.col(k).cast("string").alias("key"),
                 F.col(v).cast("double").alias("value"))
        for name, (k, v) in lookups.items()
    ])
    return (df.select(F.explode(entries).alias("e")).select("e.*")
              .where(F.col("key").isNotNull() & F.col("value").isNotNull()))


def fit_lookups(priced: DataFrame) -> DataFrame:
    """All named lookups as one ``(lookup, key, value)`` table.

    The mean lookups share one aggregation over a long-form table and the
    median lookups another, so the input is shuffled twice, not once per
    lookup. Partial aggregation keeps hot keys from concentrating rows.
    """
    means = (_long_form(priced, MEAN_LOOKUPS).groupBy("lookup", "key")
             .agg(F.avg("value").alias("value")))
    medians = (_long_form(priced, MEDIAN_LOOKUPS).groupBy("lookup", "key")
               .agg(F.median("value").alias("value")))
    return means.unionByName(medians)


def lookup(lookups: DataFrame, name: str, key_col: str, out: str) -> DataFrame:
    """One named lookup as a ``(key_col, out)`` table ready to join."""
    return (lookups.where(F.col("lookup") == name)
            .select(F.col("key").alias(key_col), F.col("value").alias(out)))


def encode_with_fallback(df: DataFrame, table: DataFrame, key_col: str, out: str,
                         fallback: bool = True) -> DataFrame:
    """Left-join a ``(key_col, out)`` lookup; unmatched rows get the mean of matched ones.

    The fallback is the mean of ``out`` over the output rows that found a
    value (each row counts once), evaluated as a scalar subquery.
    """
    joined = df.join(table, key_col, "left")
    if not fallback:
        return joined
    mean = joined.agg(F.avg(out)).scalar()
    return joined.withColumn(out, F.coalesce(F.col(out), mean))


def fill_with_means(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULLs of each column by that column's mean over ``df``.

    All means come from one aggregate row, evaluated once as a scalar subquery.
    """
    means = df.agg(F.struct(*[F.avg(c).alias(c) for c in cols]).alias("m")).scalar()
    return df.select(*[F.coalesce(F.col(c), means[c]).alias(c) if c in cols else F.col(c) for c in df.columns])


GROUP_STAT_SPECS = [("subzone_price", "subzone", "mean_subzone_price"),
                    ("subzone_sqft", "subzone", "mean_subzone_sqft"),
                    ("property_sqft", "property_type", "mean_property_sqft"),
                    ("planning_sqft", "planning_area", "mean_planning_sqft")]


def group_stat_encode(df: DataFrame, lookups: DataFrame, fallback: bool = True) -> DataFrame:
    """Mean price and size of each row's subzone, type and planning area."""
    out = df
    for name, key, col in GROUP_STAT_SPECS:
        out = out.join(lookup(lookups, name, key, col), key, "left")
    return fill_with_means(out, [c for _, _, c in GROUP_STAT_SPECS]) if fallback else out


def target_encode(df: DataFrame, lookups: DataFrame, fallback: bool = True) -> DataFrame:
    """Unsmoothed mean price by planning area (with fallback) and by type (without)."""
    out = encode_with_fallback(df, lookup(lookups, "planning_price", "planning_area", "planning_area_mean"),
                               "planning_area", "planning_area_mean", fallback)
    return out.join(lookup(lookups, "property_price", "property_type", "mean_property_type"),
                    "property_type", "left")


def area_density(df: DataFrame, subzones: DataFrame) -> DataFrame:
    """Population per km² of each row's planning area; NULL without a match."""
    density = (subzones.groupBy("planning_area")
               .agg(F.try_divide(F.sum("population").cast("double"), F.sum("area_size"))
                    .alias("planning_area_density")))
    return df.join(density, "planning_area", "left")


def malls_by_area(facilities: DataFrame) -> DataFrame:
    """Number of malls of each planning area that has one."""
    return (facilities.where(F.col("kind") == "mall")
            .groupBy("planning_area").agg(F.count(F.lit(1)).cast("double").alias("num_shopping_malls")))


def mall_count(df: DataFrame, facilities: DataFrame, fallback: bool = True) -> DataFrame:
    """Malls in each row's planning area; areas without a mall get the mean."""
    return encode_with_fallback(df, malls_by_area(facilities), "planning_area", "num_shopping_malls", fallback)


def lease_features(df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """active_years and remaining_lease (99- or 999-year terms from cleaned tenure)."""
    term = (F.when(F.col("tenure") == text.LEASEHOLD, F.lit(99.0))
            .when(F.col("tenure") == text.FREEHOLD, F.lit(999.0)))
    return (df.withColumn("active_years", F.lit(float(as_of_year)) - F.col("built_year"))
              .withColumn("remaining_lease", F.col("built_year") + term - F.lit(float(as_of_year))))


def total_rooms(beds: Column, baths: Column) -> Column:
    return beds + baths


def size_per_room(size: Column, beds: Column, baths: Column) -> Column:
    rooms = total_rooms(beds, baths)
    return F.when(rooms == 0, F.lit(None).cast("double")).otherwise(size / rooms)


def room_features(df: DataFrame) -> DataFrame:
    return (df.withColumn("total_rooms", total_rooms(F.col("num_beds"), F.col("num_baths")))
              .withColumn("size_per_room", size_per_room(F.col("size_sqft"), F.col("num_beds"),
                                                         F.col("num_baths"))))


# Token prefixes of a listing basket.
SIZE_PER_ROOM_TOKEN = "size_per_room_binned_str_"
MAX_SIZE_PER_ROOM = 2900.0
SIZE_PER_ROOM_BIN = 100.0


def basket(df: DataFrame) -> Column:
    """Sorted, distinct array of the five prefixed tokens of a listing.

    Needs ``size_sqft``, ``num_beds``, ``num_baths`` and ``num_shopping_malls``.
    """
    spr = size_per_room(F.col("size_sqft"), F.col("num_beds"), F.col("num_baths"))
    spr_token = F.when((spr > 0) & (spr <= MAX_SIZE_PER_ROOM) & ~F.isnan(spr),
                       F.concat(F.lit(SIZE_PER_ROOM_TOKEN),
                                F.ceil(spr / SIZE_PER_ROOM_BIN).cast("long").cast("string")))

    def tok(name: str) -> Column:
        return F.concat(F.lit(name + "_"), text.whole_number_text(F.col(name)))

    tokens = F.array(spr_token, tok("num_baths"), tok("num_beds"), tok("size_sqft"),
                     tok("num_shopping_malls"))
    return F.array_sort(F.array_distinct(F.array_compact(tokens)))


def parse_quoted_km(col: Column) -> Column:
    """'1.2 km', '0.8km', ' 3.4 km ' -> kilometres; unreadable or NULL -> NULL."""
    body = F.regexp_replace(text.strip(col), r"\s*km$", "")
    number = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
    return F.when(body.rlike(number), body.try_cast("double"))


def quoted_distances(quotes: DataFrame) -> DataFrame:
    """Smallest readable quote of each coordinate, one row per coordinate."""
    return (quotes.select(F.col("lat_x").alias("lat"), F.col("lng_x").alias("lng"),
                          parse_quoted_km(F.col("distance")).alias("d"))
            .where(F.col("d").isNotNull())
            .groupBy("lat", "lng").agg(F.min("d").alias("distance")))


def nearest_quoted_distance(df: DataFrame, quotes: DataFrame, fallback: bool = True) -> DataFrame:
    """Smallest parsed quote at each row's exact (lat, lng), mean fallback."""
    joined = df.join(quoted_distances(quotes), ["lat", "lng"], "left")
    return fill_with_means(joined, ["distance"]) if fallback else joined


def factorize(df: DataFrame, col: str, order_key: str, out: str = "code") -> DataFrame:
    """Integer codes numbered by first appearance (smallest ``order_key``); NULL -> -1.

    The code table holds one row per distinct value; numbering it is a small
    window over that dictionary, joined back by value.
    """
    from pyspark.sql import Window
    codes = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.min(order_key).alias("_first"))
             .withColumn(out, (F.row_number().over(Window.orderBy("_first", col)) - 1).cast("int"))
             .drop("_first"))
    return (df.join(codes, col, "left")
              .withColumn(out, F.coalesce(F.col(out), F.lit(-1))))


def one_hot(df: DataFrame, col: str, levels: list[str], prefix: str | None = None,
            drop: bool = True) -> DataFrame:
    """Replace ``col`` by 0/1 columns ``<prefix>_<level>``; NULL gives all zeros."""
    prefix = prefix or col
    out = df.select("*", *[F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{prefix}_{v}")
                           for v in levels])
    return out.drop(col) if drop else out
