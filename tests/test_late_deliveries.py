"""Browsing events whose first delivery arrives in a later file than the second."""

import datetime as dt
import os
import time

from homescope.session import work_path
from homescope.sources.tables import PAGE_VIEWS
from homescope.streaming import page_views


def test_the_earliest_delivery_counts_whatever_file_brings_it(spark, tmp_path):
    at = lambda minute: dt.datetime(2022, 5, 1, 10, minute)
    event = lambda i, ingested, session: (i, 7, 70, "view", at(1), at(ingested), session, None, None)
    evening = dt.datetime(2022, 5, 1, 20, 0)
    files = [[event(1, 20, "late"), event(2, 5, "only")], [event(1, 10, "first"), event(2, 30, "again")],
             [event(1, 10, "first"), (3, 7, 70, "view", evening, evening, "evening", None, None)]]
    source = tmp_path / "events"
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, PAGE_VIEWS).coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
        source.mkdir(exist_ok=True)
        name = next(f for f in os.listdir(tmp_path / f"part{k}") if f.endswith(".parquet"))
        os.link(tmp_path / f"part{k}" / name, source / f"{k}.parquet")
        os.utime(source / f"{k}.parquet", (time.time() - 100 + 10 * k,) * 2)
    root = work_path(spark, "late")
    for _ in range(2):
        page_views.ingest_page_views(spark, str(source), f"{root}/table", f"{root}/checkpoint")
    found = page_views.read_events_table(spark, f"{root}/table").collect()
    assert sorted((r.event_id, r.session_id) for r in found) == [(1, "first"), (2, "only"), (3, "evening")]
    page_views.hourly_views(spark, f"{root}/table/batch=*", f"{root}/sink", f"{root}/hours")
    counted = spark.read.parquet(f"{root}/sink").collect()
    assert [(r.listing_id, r.hour_start.hour, r.views) for r in counted] == [(70, 10, 2)]
