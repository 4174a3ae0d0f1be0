"""Hand-worked cases of counting, coverage shares, lookups, stations and long chains of points."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from homescope.operators import clustering
from homescope.operators.density import dbscan
from homescope.operators.snapshot import SnapshotTable
from homescope.session import work_path
from homescope.sources.directory import extract_span_names
from homescope.sources.lookup_store import LookupStore
from homescope.sources.tables import read_if_present


def test_a_lookup_stored_with_others_loads_by_name(spark):
    store = LookupStore(spark, work_path(spark, "lookups"))
    rows = [("price", "a", 1.0), ("size", "a", 2.0)]
    store.save_all(spark.createDataFrame(rows, "lookup string, key string, value double"), ["price", "size"])
    assert [tuple(r) for r in store.load("size").collect()] == [("a", 2.0)]


def test_a_long_chain_of_points_is_one_cluster(spark):
    points = spark.createDataFrame([(i, float(i), 0.0) for i in range(300)], "id long, x double, y double")
    assert {r.cluster for r in dbscan(points, "id", 1.0, 2).collect()} == {0}


def test_lloyd_steps_go_on_until_no_row_changes_cluster(spark):
    points = spark.createDataFrame([(float(i), 0.0) for i in range(400)], "x double, y double").persist()
    centres, cost = clustering.lloyd(points, ["x", "y"], [(0, [0.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0])])
    placed = {}
    for x in range(400):
        placed.setdefault(min(centres, key=lambda c: (abs(c[1][0] - x), c[0]))[0], []).append(x)
    assert all(abs(c[0] - sum(placed[i]) / len(placed[i])) < 1e-9 for i, c in centres)
    assert cost == pytest.approx(sum((x - dict(centres)[i][0]) ** 2 for i, xs in placed.items() for x in xs))


def test_merging_goes_on_after_a_stop_and_takes_batches_in_any_order(spark):
    root, rows = work_path(spark, "snapshot"), "id long, at long, price double"
    schema = spark.createDataFrame([], rows).schema
    batches = {"late": [(1, 5, 50.0), (2, 5, 20.0)], "early": [(1, 3, 30.0), (3, 3, 33.0)], "last": [(2, 9, 90.0)]}
    for name in ("late", "early", "early", "last"):  # a new table object each time, as after a restart
        SnapshotTable(spark, root, "id", "at", schema).merge(name, spark.createDataFrame(batches[name], rows))
    table = SnapshotTable(spark, root, "id", "at", schema)
    assert len(table.commits()) == 3
    assert sorted(map(tuple, table.current().collect())) == [(1, 5, 50.0), (2, 9, 90.0), (3, 3, 33.0)]


def test_only_a_missing_path_counts_as_an_absent_table(spark):
    assert read_if_present(lambda: spark.read.text(work_path(spark, "none") + "/missing")) is None
    with pytest.raises(AnalysisException):
        read_if_present(lambda: spark.range(1).select("no_such_column"))


def test_names_of_nested_spans_are_whole(spark):
    # Made-up markup: a span within a name, a name within a name, other classes, and one span left open.
    html = ('<span class="big app_ment">Mount <span>Elm</span> Hospital\nextra</span><SPAN class=\'app_ment\'>Outer '
            '<span class="app_ment">Inner</span> end</SPAN><span class="app_mental">No</span><span data-class="app_ment">No</span>'
            '<span class=app_ment>Last <b>one</b>')
    pages = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    assert [tuple(r) for r in extract_span_names(pages).orderBy("pos").collect()] == [
        (1, 0, "Mount Elm Hospital"), (1, 1, "Outer Inner end"), (1, 2, "Inner"), (1, 3, "Last one")]
