"""Listing histories that grow by batches, and drift between two groups of rows."""

import datetime

from homescope.operators.drift import drift
from homescope.operators.history import ScrapeStore, versions
from homescope.sources.tables import LISTINGS


def _scrapes(spark, rows):
    blank = dict.fromkeys(LISTINGS.fieldNames())
    return spark.createDataFrame([tuple((blank | {
        "listing_id": i, "scraped_at": datetime.datetime(2022, 1, day), "price": price, "title": title}).values())
        for i, day, price, title in rows], LISTINGS)


def test_history_does_not_depend_on_the_order_of_batches(spark, tmp_path):
    first = [(1, 1, 100.0, "a"), (1, 5, 100.0, "a"), (1, 9, 120.0, "A"), (2, 3, None, "b")]
    late = [(1, 3, 90.0, "a"), (2, 4, 50.0, "b"), (1, 5, 100.0, "a")]
    found = []
    for name, batches in (("x", [first, late]), ("y", [late, first, late, late + late])):
        store = ScrapeStore(spark, str(tmp_path / name))
        for batch in batches:
            store.add(_scrapes(spark, batch))
        found.append(sorted((r.listing_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.price, r.price_change, r.changed)
                            for r in versions(store.scrapes()).collect()))
    assert found[0] == found[1] == [
        (1, 1, 1, 3, 100.0, None, []), (1, 2, 3, 5, 90.0, -10.0, ["price"]), (1, 3, 5, 9, 100.0, 10.0, ["price"]),
        (1, 4, 9, None, 120.0, 20.0, ["price", "title"]), (2, 1, 3, 4, None, None, []), (2, 2, 4, None, 50.0, None, ["price"])]


def test_drift_of_known_distances_and_empty_groups(spark):
    rows = [(True, 1.0, "x"), (True, 2.0, "x"), (True, float("nan"), "y"), (True, 3.0, None),
            (False, 3.0, "x"), (False, 4.0, "z")]
    table = spark.createDataFrame(rows, "old boolean, n double, t string")
    found = {r.attribute: tuple(r)[1:] for r in drift(table, "old", ["n"], ["t"]).collect()}
    assert found["n"] == (0.25, 0.0, 2 / 3, 1)
    assert found["t"][:2] == (0.25, 0.0) and abs(found["t"][2] - 0.5) < 1e-12 and found["t"][3] == 1
    alone = {r.attribute: tuple(r)[1:] for r in drift(table.where("NOT old"), "old", ["n"], ["t"]).collect()}
    assert alone == {"n": (None, 0.0, None, 2), "t": (None, 0.0, None, 2)}
    assert {tuple(r)[1:] for r in drift(table.limit(0), "old", ["n"], ["t"]).collect()} == {(None, None, None, 0)}
