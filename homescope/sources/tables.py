"""Declared schemas and readers for the listing tables.

Every table is read with a declared schema so that column types never depend
on inference, and so that Parquet scans prune to the columns a job selects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _L, _I, _TS = (T.StringType(), T.DoubleType(), T.LongType(),
                       T.IntegerType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTINGS = _schema(
    ("listing_id", _L), ("title", _S), ("address", _S), ("property_name", _S),
    ("property_type", _S), ("tenure", _S), ("built_year", _D), ("num_beds", _D),
    ("num_baths", _D), ("size_sqft", _D), ("floor_level", _S), ("furnishing", _S),
    ("available_unit_types", _S), ("total_num_units", _D), ("lat", _D), ("lng", _D),
    ("subzone", _S), ("planning_area", _S), ("elevation", _D),
    ("property_details_url", _S), ("price", _D), ("listed_at", _TS), ("scraped_at", _TS),
)

FACILITIES = _schema(
    ("facility_id", _L), ("kind", _S), ("code", _S), ("line", _S), ("name", _S),
    ("opening_year", _I), ("centre_type", _S), ("lat", _D), ("lng", _D),
    ("subzone", _S), ("planning_area", _S),
)

SUBZONES = _schema(("name", _S), ("area_size", _D), ("population", _L), ("planning_area", _S))

AREA_CENTROIDS = _schema(("cluster", _I), ("lat", _D), ("lng", _D))

ADDRESS_FIXES = _schema(("address", _S), ("lat", _D), ("lng", _D), ("subzone", _S),
                        ("planning_area", _S))

COORD_DISTANCES = _schema(("lat_x", _D), ("lng_x", _D), ("distance", _S))

PAGE_VIEWS = _schema(
    ("event_id", _L), ("user_id", _L), ("listing_id", _L), ("event_type", _S),
    ("ts", _TS), ("ingested_at", _TS), ("session_id", _S), ("device", _S), ("referrer", _S),
)

PREFERENCES = _schema(
    ("request_id", _L), ("user_id", _L), ("location", _S), ("sales_type", _S),
    ("price_cat", _S), ("size_cat", _S), ("num_beds", _I), ("num_baths", _I),
    ("lease_cat", _S), ("n", _I), ("requested_at", _TS),
)

DIRECTORY_PAGES = _schema(("page_id", _L), ("url", _S), ("html", _S), ("fetched_at", _TS))

GEOCODE_REPLIES = _schema(("query", _S), ("reply", _S), ("fetched_at", _TS))

SUBMISSIONS = _schema(("model", _S), ("Id", _L), ("Predicted", _D))

TRIAL_PARAM = T.StructType([
    T.StructField("name", _S, True), T.StructField("value", _D, True),
    T.StructField("choice", _S, True),
])

TRIALS = _schema(
    ("study", _S), ("trial", _I), ("params", T.ArrayType(TRIAL_PARAM, True)),
    ("value", _D), ("state", _S), ("started_at", _TS), ("finished_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "facilities": FACILITIES,
    "subzones": SUBZONES,
    "area_centroids": AREA_CENTROIDS,
    "address_fixes": ADDRESS_FIXES,
    "coord_distances": COORD_DISTANCES,
    "page_views": PAGE_VIEWS,
    "preferences": PREFERENCES,
    "directory_pages": DIRECTORY_PAGES,
    "geocode_replies": GEOCODE_REPLIES,
    "submissions": SUBMISSIONS,
    "trials": TRIALS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def latest_rows(df: DataFrame, key: str, order: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Written as a ``max_by`` aggregate so that it runs as a partial (map-side)
    plus final hash aggregate rather than a sort-based window. Only the
    requested columns travel through the shuffle.
    """
    cols = [c for c in (columns or df.columns) if c != key]
    if order not in cols:
        cols.append(order)
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return df.groupBy(key).agg(latest.alias("_r")).select(key, *[F.col("_r")[c].alias(c) for c in cols])


def current_listings(listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current listings: per ``listing_id`` the row with the latest ``scraped_at``.

    Rows equal in ``listing_id`` and ``scraped_at`` are identical, so the pick
    is deterministic. ``columns`` limits the columns carried (``listing_id``
    is always kept); the result keeps ``listing_id`` first.
    """
    cols = list(columns) if columns else [c for c in listings.columns if c != "listing_id"]
    out = latest_rows(listings, "listing_id", "scraped_at", cols)
    keep = ["listing_id"] + [c for c in cols if c != "listing_id"]
    return out.select(*keep)


def read_current_listings(spark: SparkSession, data_dir: str,
                          columns: list[str] | None = None) -> DataFrame:
    return current_listings(read_table(spark, data_dir, "listings"), columns)


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist; any other failure is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
