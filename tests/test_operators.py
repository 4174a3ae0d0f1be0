"""Hand-worked cases and brute-force checks for the operators, on small built rows."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from homescope.functions import bands, geo, text
from homescope.operators import cleaning, density, features, recommend, rules, spatial
from tests.compare import assert_rows_match


def test_property_type_cleaning(spark):
    rows = [("Hdb 4 Rooms",), ("hdb 4 room",), ("Land Only",), ("Shophouse",), ("  Condo ",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(text.clean_property_type(F.col("t"))).collect()]
    assert got == ["hdb", "hdb 4 room", "landed", "walk-up", "condo", None]
    twice = df.select(text.clean_property_type(text.clean_property_type(F.col("t")))).collect()
    assert [r[0] for r in twice] == got


def test_tenure_cleaning(spark):
    rows = [("110-year leasehold",), ("999-year leasehold",), ("99-year leasehold",), (None,), ("freehold",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(text.clean_tenure(F.col("t"))).collect()]
    assert got == ["99-year leasehold", "freehold", "99-year leasehold", None, "freehold"]


def test_address_fix_overwrites_coordinates_but_only_fills_areas(spark):
    df = spark.createDataFrame([(1, "a", 1.0, 2.0, "kept", None), (2, "b", 1.0, 2.0, None, None)],
                               "listing_id long, address string, lat double, lng double, subzone string, "
                               "planning_area string")
    fixes = spark.createDataFrame([("a", 5.0, 6.0, "new", "pa")], "address string, lat double, lng double, "
                                                                  "subzone string, planning_area string")
    got = cleaning.apply_address_fixes(df, fixes).select("listing_id", "lat", "lng", "subzone", "planning_area")
    assert_rows_match(got.collect(), [(1, 5.0, 6.0, "kept", "pa"), (2, 1.0, 2.0, None, None)])


def test_lease_features(spark):
    df = spark.createDataFrame([(2000.0, "99-year leasehold"), (2000.0, "freehold"), (None, "freehold")],
                               "built_year double, tenure string")
    got = features.lease_features(df).select("active_years", "remaining_lease").collect()
    assert [tuple(r) for r in got] == [(22.0, 77.0), (22.0, 977.0), (None, None)]


def test_fallback_is_mean_of_matched_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "z")], "id long, k string")
    table = spark.createDataFrame([("a", 10.0), ("b", 40.0)], "k string, v double")
    got = {r.id: r.v for r in features.encode_with_fallback(df, table, "k", "v").collect()}
    assert got[4] == pytest.approx(20.0)


@pytest.mark.parametrize("price,label", [(0.0, None), (300000.0, "Below 300K"), (300001.0, "300K-500K"),
                                          (5e6, "Above 900K"), (None, None)])
def test_price_band(spark, price, label):
    df = spark.createDataFrame([(price,)], "p double")
    assert df.select(bands.price_cat(F.col("p"))).first()[0] == label


def test_lease_band(spark):
    rows = [("hdb", 1983.0), ("hdb", 2022.0), ("hdb", 2025.0), ("hdb executive", 1990.0)]
    df = spark.createDataFrame(rows, "t string, y double")
    got = [r[0] for r in df.select(bands.lease_cat(F.col("t"), F.col("y"))).collect()]
    assert got == ["Below 60", "90-99", "Non-HDB", "Non-HDB"]


def test_size_per_room_tokens(spark):
    rows = [(1, 200.0, 1.0, 0.0, 2.0), (2, 200.1, 1.0, 0.0, 2.0), (3, 2901.0, 1.0, 0.0, None)]
    df = spark.createDataFrame(rows, "listing_id long, size_sqft double, num_beds double, num_baths double, "
                                     "num_shopping_malls double")
    got = {r.listing_id: r.items for r in df.select("listing_id", features.basket(df).alias("items")).collect()}
    assert "size_per_room_binned_str_2" in got[1]
    assert "size_per_room_binned_str_3" in got[2]
    assert not any(t.startswith("size_per_room") for t in got[3])
    assert got[3] == sorted(got[3])


def test_quoted_distance_compares_numbers(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 9.0, 9.0)], "listing_id long, lat double, lng double")
    quotes = spark.createDataFrame([(1.0, 2.0, "10.2 km"), (1.0, 2.0, " 2.1km "), (1.0, 2.0, None)],
                                   "lat_x double, lng_x double, distance string")
    got = {r.listing_id: r.distance for r in features.nearest_quoted_distance(df, quotes).collect()}
    assert got == {1: 2.1, 2: 2.1}


def _vincenty(lat1, lon1, lat2, lon2):
    return float(geo.vincenty_inverse(np.array([lat1]), np.array([lon1]), np.array([lat2]), np.array([lon2]))[0])


def test_geodesic_known_values():
    # One degree of latitude at the equator and a long pair with a published value.
    assert _vincenty(0.0, 0.0, 1.0, 0.0) == pytest.approx(110574.389, abs=1e-3)
    assert _vincenty(-37.95103342, 144.42486789, -37.65282114, 143.92649554) == pytest.approx(54972.271, abs=1e-3)
    assert _vincenty(1.3, 103.8, 1.3, 103.8) == 0.0


def test_nearest_facility_ties_and_far_points(spark):
    # Three facilities share one coordinate; the point at (0, 0) is far from all.
    fac = spark.createDataFrame(
        [(5, "mrt", 1.30, 103.80), (3, "mrt", 1.30, 103.80), (4, "mrt", 1.30, 103.80), (9, "mrt", 1.40, 103.90),
         (7, "mall", 1.35, 103.85), (8, "mall", None, None)],
        "facility_id long, kind string, lat double, lng double")
    pts = spark.createDataFrame([(1.301, 103.801), (0.0, 0.0), (1.39, 103.89)], "lat double, lng double")
    got = {(r.lat, r.lng, r.kind): (r.facility_id, r.distance_m)
           for r in spatial.nearest_facility(pts, fac).collect()}
    assert got[(1.301, 103.801, "mrt")][0] == 3
    assert got[(1.39, 103.89, "mrt")][0] == 9
    for (lat, lng, kind), (fid, d) in got.items():
        cands = [r for r in fac.collect() if r.kind == kind and r.lat is not None]
        best = min(cands, key=lambda r: (_vincenty(lat, lng, r.lat, r.lng), r.facility_id))
        assert fid == best.facility_id
        assert d == pytest.approx(_vincenty(lat, lng, best.lat, best.lng), rel=1e-9)


def test_coverage_strictly_inside(spark):
    centres = spark.createDataFrame([(0.0, 0.0), (100.0, 0.0)], "x double, y double")
    pts = spark.createDataFrame([(1, 2999.0, 0.0), (2, 3001.0 + 100.0, 0.0), (3, 50.0, 0.0), (4, -3000.0, 0.0)],
                                "id long, x double, y double")
    got = {r.id: r.covered for r in spatial.coverage_flag(pts, centres, 3000.0).collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 0}


def test_coverage_matches_brute_force(spark):
    rng = random.Random(3)
    cs = [(rng.uniform(0, 20000), rng.uniform(0, 20000)) for _ in range(15)]
    ps = [(i, rng.uniform(-2000, 22000), rng.uniform(-2000, 22000)) for i in range(400)]
    got = {r.id: r.covered for r in spatial.coverage_flag(
        spark.createDataFrame(ps, "id long, x double, y double").repartition(3),
        spark.createDataFrame(cs, "x double, y double"), 3000.0).collect()}
    want = {i: int(any(math.hypot(x - a, y - b) < 3000 for a, b in cs)) for i, x, y in ps}
    assert got == want


def test_cosine_ignores_nulls(spark):
    df = spark.createDataFrame([("a", "b", "c", "d", 1, "a", "b", "c", "d", 1),
                                ("a", "b", "c", "d", 1, "a", "b", "c", "x", 1),
                                (None, None, None, None, None, "a", "b", "c", "d", 1)],
                               ",".join(f"q_{c} string" if c != "cluster" else "q_cluster int"
                                        for c in recommend.ATTRIBUTES) + ","
                               + ",".join(f"l_{c} string" if c != "cluster" else "l_cluster int"
                                          for c in recommend.ATTRIBUTES))
    got = [r[0] for r in df.select(recommend.cosine("q_", "l_")).collect()]
    assert got == [pytest.approx(1.0), pytest.approx(0.8), 0.0]


def test_history_score_is_mean_similarity(spark):
    cols = recommend.ATTRIBUTES
    listings = spark.createDataFrame(
        [(1, "New", "A", "S", "L", 1), (2, "New", "A", "S", "L", 2), (3, "New", "B", "T", "M", 1)],
        "listing_id long, sales_type string, price_cat string, size_cat string, lease_cat string, cluster int")
    history = spark.createDataFrame([(7, 1), (7, 3)], "user_id long, listing_id long")
    got = {r.listing_id: r.score for r in recommend.history_recommend(history, listings, 10, cols).collect()}
    # listing 2 matches listing 1 on 4 of 5 attributes and listing 3 on 1 of 5.
    assert got[2] == pytest.approx((0.8 + 0.2) / 2)


def test_knn_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, float(rng.choice([1, 2, 3])), float(rng.choice([1, 2])), float(rng.randint(300, 3000)))
            for i in range(300)]
    rows += [(1000, 1.0, 1.0, 500.0), (1001, 1.0, 1.0, 500.0), (1002, 2.0, 1.0, 90000.0)]
    df = spark.createDataFrame(rows, "iid long, num_beds double, num_baths double, size_sqft double")
    df = df.withColumn("size_per_room", F.col("size_sqft") / (F.col("num_beds") + F.col("num_baths")))
    feats = ["size_per_room", "num_baths", "num_beds", "size_sqft"]
    queries = df.select(F.col("iid").alias("qid"), *feats)
    got = {}
    for r in recommend.knn(queries, df, feats, ("size_sqft", "size_per_room"), 10).collect():
        got.setdefault(r.qid, []).append((r.rank, r.iid))
    vec = {r[0]: (r[3] / (r[1] + r[2]), r[2], r[1], r[3]) for r in rows}
    for q, v in vec.items():
        want = sorted(vec, key=lambda i: (math.dist(v, vec[i]), i))[:10]
        assert [i for _, i in sorted(got[q])] == want


def test_association_rules_example(spark):
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b"]), (3, ["a"]), (4, ["c"])],
                                    "listing_id long, items array<string>")
    sets = rules.frequent_itemsets(baskets, 0.1, 3)
    got = {(tuple(r.antecedent), tuple(r.consequent)): r for r in rules.association_rules(sets, 0.4).collect()}
    ab, ba = got[(("a",), ("b",))], got[(("b",), ("a",))]
    assert ab.support == pytest.approx(0.5) and ba.support == pytest.approx(0.5)
    assert ab.lift == pytest.approx(4 / 3) and ba.lift == pytest.approx(4 / 3)
    assert ab.confidence == pytest.approx(2 / 3) and ba.confidence == pytest.approx(1.0)
    assert ab.conviction == pytest.approx(1.5) and ba.conviction is None


def test_itemsets_match_brute_force(spark):
    rng = random.Random(11)
    items = list("abcdefg")
    baskets = [sorted(set(rng.sample(items, rng.randint(0, 5)))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(baskets)), "listing_id long, items array<string>")
    got = {tuple(r.items): r.support for r in rules.frequent_itemsets(df, 0.1, 3).collect()}
    want = {}
    for k in (1, 2, 3):
        for combo in itertools.combinations(items, k):
            s = sum(set(combo) <= set(b) for b in baskets) / len(baskets)
            if s >= 0.1:
                want[combo] = s
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_dbscan_matches_brute_force(spark):
    rng = random.Random(2)
    pts = [(i, rng.uniform(0, 3), rng.uniform(0, 3)) for i in range(120)]
    pts += [(200, 1.0, 1.0), (201, 1.0, 1.0), (202, 1.0, 1.0)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    got = {r.id: r.cluster for r in density.dbscan(df, "id", 0.25, 4).collect()}
    neigh = {i: [j for j, a, b in pts if math.hypot(x - a, y - b) <= 0.25] for i, x, y in pts}
    core = {i for i in neigh if len(neigh[i]) >= 4}
    label = {i: i for i in core}
    changed = True
    while changed:
        changed = False
        for i in core:
            m = min(label[j] for j in neigh[i] if j in core)
            if m < label[i]:
                label[i], changed = m, True
    want = {}
    for i, _, _ in pts:
        if i in core:
            want[i] = label[i]
        else:
            labs = [label[j] for j in neigh[i] if j in core]
            want[i] = min(labs) if labs else -1
    assert got == want


def test_validation_reasons_in_order(spark):
    rows = [(1, None, 103.8, 10.0, 5.0, "condo"), (2, 1.3, 103.8, 0.0, 5.0, "condo"),
            (3, 1.3, 103.8, 10.0, 0.0, "condo"), (4, 1.3, 103.8, 10.0, None, "  "),
            (5, 1.3, 103.8, 10.0, None, "condo")]
    df = spark.createDataFrame(rows, "listing_id long, lat double, lng double, size_sqft double, price double, "
                                     "property_type string")
    got = {r.listing_id: r.reason for r in cleaning.validation_reason(df).collect()}
    assert got == {1: "bad_coordinates", 2: "bad_size", 3: "bad_price", 4: "bad_type", 5: None}
