"""Vector search and links against brute force on small tables with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from homescope.llm import vectors


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(4)
    some = rng.normal(size=(400, 16)).astype(np.float32)
    some[200:260] = some[5] + rng.normal(scale=0.05, size=(60, 16))  # near copies
    some[300:320] = some[7]
    rows = [(i, v.tolist()) for i, v in enumerate(some)] + [
        (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (904, [None] * 16), (3, some[3].tolist())]
    return some.astype(float), spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_nearest_finds_most_true_neighbours(table):
    some, rows = table
    found = {}
    for r in vectors.nearest(rows, F.col("id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 400, 20)) and all(len(v) == 10 for v in found.values())
    hits = 0
    for query, own in found.items():
        score = some @ some[query]
        score[query] = -np.inf
        hits += len(set(own) & set(np.lexsort((np.arange(400), -score))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert vectors.nearest(rows.limit(0), F.col("id") % 20 == 0).count() == 0


def test_links_equal_brute_force(table):
    some, rows = table
    unit = some / np.linalg.norm(some, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    for r in vectors.linked(rows).collect():
        if r.vec_id >= 900:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
        else:
            assert r.n_links == near[r.vec_id].sum() - 1 and r.component_id <= np.flatnonzero(near[r.vec_id])[0]
    assert vectors.linked(rows.limit(0)).count() == 0


def test_a_search_task_gets_few_queries_and_only_lists_it_holds(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES", 50)
    monkeypatch.setattr(vectors, "BUNDLE", 40)
    rng = np.random.default_rng(6)
    rows = [(i, [float(i)], i >= 300, sorted(rng.choice(9, 4 if i >= 300 else 2, replace=False).tolist()) + [9] * (i < 200 or i >= 300))
            for i in range(600)]  # list 9 is larger than a task
    data, asked = vectors._placed(spark.createDataFrame(rows, "id long, vector array<double>, asks boolean, lists array<int>"),
                                  np.arange(10))
    asked, data = asked.collect(), data.collect()
    held, groups = {}, {}
    for r in data:
        for one in r.lists:
            held.setdefault((r.bundle, r.block, one), set()).add(r.id)
    for r in asked:
        groups.setdefault((r.bundle, r.block), []).append(r.id)
    assert max(map(len, groups.values())) < 100 and max(len(own) for own in held.values()) < 80
    read = {}
    for r in asked:
        for one in r.lists:
            read.setdefault((r.id, one), []).extend(held[r.bundle, r.block, one])
    for i, _, _, lists in rows[300:]:
        for one in lists:
            assert sorted(read[i, one]) == [k for k, _, _, own in rows[:300] if one in own]


def test_vectors_are_filed_in_their_nearest_lists():
    rng = np.random.default_rng(9)
    some = rng.normal(size=(6000, 32))
    some /= np.linalg.norm(some, axis=1)[:, None]
    lists = vectors._Lists(some, 1.0, 1200)
    asked = lists.lifted(some[:1000])
    best = (asked @ lists.graph.vectors.T).argmax(1)
    found = lists.near(asked, vectors.COPIES, vectors.COPY_RATIO)
    assert max(map(len, found)) <= vectors.COPIES
    assert np.mean([own[0] == one for own, one in zip(found, best)]) > 0.995


def _groups(rng):
    """Unit vectors: a third is one large group of near copies, a tenth are pairs in a dense region, in random order."""
    some = rng.normal(size=(6000, 24))
    some[:2000] = some[0] + rng.normal(scale=0.12, size=(2000, 24))
    some[2000:2300] = some[2300:2600] + rng.normal(scale=0.1, size=(300, 24))
    some = rng.permutation(some)
    return some / np.linalg.norm(some, axis=1)[:, None]


def test_audit_notices_lost_links_of_small_groups(monkeypatch):
    some = _groups(np.random.default_rng(3))
    graph = vectors.NavigableGraph.build(some)
    near = some @ some.T >= 0.95
    few = np.flatnonzero((near.sum(1) > 1) & (near.sum(1) < 4))[-40:]
    search = graph.search

    def lossy(queries, width):  # a narrow beam finds the large group and only itself in some pairs
        ids, score = search(queries, width)
        own = ids[:, 0]
        score[np.isin(own, few) & (width < 100), 1:] = -1
        return ids, score
    monkeypatch.setattr(graph, "search", lossy)
    assert vectors._audited_width(graph, 0.95) >= 96


def test_links_found_by_searching_graphs_equal_brute_force(spark):
    some = _groups(np.random.default_rng(3))
    near = (some @ some.T >= 0.95).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(some)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vectors.linked(table).collect()}
    assert [found[i] for i in range(len(some))] == near.tolist()


def test_wide_beams_look_up_few_vectors_at_a_time(monkeypatch):
    graph = vectors.NavigableGraph.build(_groups(np.random.default_rng(3)))
    monkeypatch.setattr(vectors, "HELD", 20_000)
    search, found = graph.search, []

    def counted(queries, width):
        ids, score = search(queries, width)
        found.append(ids.size)
        score[:, 1:] = -1  # so the beam widens to the whole graph
        return ids, score
    monkeypatch.setattr(graph, "search", counted)
    assert vectors._audited_width(graph, 0.95) >= 6000
    assert max(found) <= 20_000
