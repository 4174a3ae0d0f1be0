"""Neighbour search among many items."""

import numpy as np

from homescope.operators import recommend


def test_neighbours_among_many_items_are_exact_from_narrow_cells(spark):
    x = np.random.default_rng(5).uniform(100, 130, (3000, 2)).round(2)
    items = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)], "iid long, a double, b double")
    assert recommend._narrow_sides(items, ("a", "b"), [])
    assert not recommend._narrow_sides(items.limit(20), ("a", "b"), [])
    queries = items.where("iid % 100 = 0").withColumnRenamed("iid", "qid")
    found = {(r.qid, r["rank"]): r.iid for r in recommend.knn(queries, items, ["a", "b"], ("a", "b"), 5).collect()}
    for q in range(0, 3000, 100):
        distance = np.sqrt((x[q, 0] - x[:, 0]) ** 2 + (x[q, 1] - x[:, 1]) ** 2)
        assert [found[q, k] for k in range(1, 6)] == np.lexsort((np.arange(3000), distance))[:5].tolist()
