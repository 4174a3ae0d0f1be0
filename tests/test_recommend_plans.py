"""The recommenders rank attribute profiles once, not once a request or a user."""

import re

from homescope.operators import recommend, rules

ATTRS = "sales_type string, price_cat string, size_cat string, lease_cat string, cluster int"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_like_requests_share_one_ranking(spark):
    listings = spark.createDataFrame([(i, "sale", "low", "big" if i % 2 else None, "long", 1) for i in range(9)],
                                     "listing_id long, " + ATTRS)
    requests = spark.createDataFrame([(r, n, "sale", "low", "big", None, 1) for r, n in ((1, 2), (2, 6))],
                                     "request_id long, n int, " + ATTRS)
    found = recommend.preference_topn(requests, listings, 6)
    assert not re.search(r"(Window|Sort) .*request_id", _plan(found))
    ranked = {(r.request_id, r["rank"]): r.listing_id for r in found.collect()}
    assert ranked == {(1, 1): 1, (1, 2): 3} | {(2, k + 1): i for k, i in enumerate((1, 3, 5, 7, 0, 2))}


def test_candidates_are_scored_without_a_join_by_attribute(spark):
    listings = spark.createDataFrame([(1, "sale", None, None, None, 1), (2, "sale", "low", None, None, 1), (3, None, None, None, None, None)],
                                     "listing_id long, " + ATTRS)
    history = spark.createDataFrame([(5, 1), (5, 2), (6, 3)], "user_id long, listing_id long")
    found = recommend.history_recommend(history, listings, 2)
    assert not re.search(r"Join \[user_id#\d+L?, av#", _plan(found))
    scores = {(r.user_id, r.listing_id): round(r.score, 4) for r in found.collect()}
    both = round((1 + 2 / 6 ** 0.5) / 2, 4)
    assert scores == {(5, 1): both, (5, 2): both, (6, 1): 0.0, (6, 2): 0.0}


def test_a_rule_recommends_the_first_listings_with_all_its_items(spark):
    baskets = spark.createDataFrame([(i, ["a", "b", "c"] if i % 2 else ["a", "b"]) for i in range(8)] + [(9, [])],
                                    "listing_id long, items array<string>")
    matched = spark.createDataFrame([(1, ["a", "b"], ["c"], 2.0), (1, ["b", "c"], ["a"], 3.0), (2, ["a", "b"], ["c"], 2.0),
                                     (3, ["a", "b"], ["d"], 2.0)],
                                    "user_id long, antecedent array<string>, consequent array<string>, lift double")
    found = rules.rule_recommend(matched, baskets, 2).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3.0), (1, 3, 3.0), (2, 1, 2.0), (2, 3, 2.0)]
