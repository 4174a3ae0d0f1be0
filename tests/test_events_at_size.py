"""Browsing events that come in several files, and listings with many viewers."""

import datetime as dt
import os

import pytest
from homescope.sources.tables import PAGE_VIEWS
from homescope.streaming import page_views


def _views(spark, rows):
    """Made-up views ``(event_id, user_id, listing_id, hour)`` that arrive at once."""
    at = lambda hour: dt.datetime(2022, 3, 1) + dt.timedelta(hours=hour)
    return spark.createDataFrame([(e, u, i, "view", at(h), at(h), "s", None, None) for e, u, i, h in rows], PAGE_VIEWS)


@pytest.fixture
def files(spark, tmp_path):
    """Two files, of which the second holds the earlier hours."""
    for name, first in (("a", 100), ("b", 0)):
        _views(spark, [(first + k, 1, 7, first // 2 + k // 2) for k in range(20)]).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/source")
    return tmp_path


def test_files_that_wait_form_one_batch(spark, files):
    page_views.ingest_page_views(spark, f"{files}/source", f"{files}/table", f"{files}/ingested")
    assert os.listdir(f"{files}/table") == ["batch=0"]
    assert page_views.read_events_table(spark, f"{files}/table").count() == 40


def test_no_hour_closes_before_all_waiting_files_are_read(spark, files):
    mark = page_views.hourly_views(spark, f"{files}/source", f"{files}/sink", f"{files}/counted")
    found = spark.read.parquet(f"{files}/sink").orderBy("hour_start").collect()
    closed = [h for h in [*range(10), *range(50, 60)] if dt.datetime(2022, 3, 1, tzinfo=dt.UTC).timestamp() + 3600 * (h + 1) <= mark]
    assert len(closed) > 10 and [r.views for r in found] == [2] * len(closed)


def test_state_has_no_more_partitions_than_cores(spark, files):
    name = "spark.sql.shuffle.partitions"
    before, cores = spark.conf.get(name), spark.sparkContext.defaultParallelism
    spark.conf.set(name, str(3 * cores))
    page_views.hourly_views(spark, f"{files}/source", f"{files}/sink", f"{files}/counted")
    after = spark.conf.get(name)
    spark.conf.set(name, before)
    assert after == str(3 * cores)
    assert len([d for d in os.listdir(f"{files}/counted/state/0") if d.isdigit()]) == cores
