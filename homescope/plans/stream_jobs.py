"""Streaming jobs over the browsing events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.session import work_path
from homescope.sources.tables import table_path
from homescope.streaming import page_views

LATENESS_HOURS = 2


def page_view_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page views into an events table without repeated deliveries.

    The stream is run, then started again from its checkpoint (a restart with
    nothing new to read), and the table is returned as stored.
    """
    root = work_path(spark, "events")
    source = table_path(data_dir, "page_views")
    for _ in range(2):
        page_views.ingest_page_views(spark, source, f"{root}/table", f"{root}/checkpoint")
    return page_views.read_events_table(spark, f"{root}/table")


def hourly_listing_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per listing and event hour, as emitted by the stream plus the hours still open.

    Page views are first ingested into an events table (earliest delivery per
    event id); the hourly stream reads that table.

    The stream emits each hour once its lateness limit has passed. Hours the
    final watermark has not yet closed are counted from the same events with
    the same rules, so the result covers every hour.
    """
    root = work_path(spark, "hourly_views")
    source = table_path(data_dir, "page_views")
    page_views.ingest_page_views(spark, source, f"{root}/events", f"{root}/ingest_checkpoint")
    mark = page_views.hourly_views(spark, f"{root}/events/batch=*", f"{root}/sink", f"{root}/checkpoint",
                                   LATENESS_HOURS)
    emitted = spark.read.schema("listing_id long, hour_start timestamp_ntz, views long").parquet(f"{root}/sink")
    events = page_views.read_events_table(spark, f"{root}/events")
    counted = page_views.countable_views(events, LATENESS_HOURS)
    end = F.unix_timestamp(F.col("hour_start") + F.expr("INTERVAL 1 HOURS"))
    still_open = counted.where(end > F.lit(mark)) if mark is not None else counted
    rest = still_open.groupBy("listing_id", "hour_start").agg(F.count(F.lit(1)).alias("views"))
    return emitted.unionByName(rest.join(emitted.select("listing_id", "hour_start"),
                                         ["listing_id", "hour_start"], "left_anti"))
