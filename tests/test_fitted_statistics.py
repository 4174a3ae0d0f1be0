"""Stored imputation statistics, trial scores, typed CSV files and the cluster curve."""

import csv
import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from homescope.operators import cluster_curve, clustering, features

LISTING = ("listing_id long, property_type string, tenure string, num_beds double, num_baths double, built_year double, "
           "total_num_units double, subzone string")


def test_a_listing_without_rooms_has_no_size_token(spark):
    row = spark.createDataFrame([(900.0, 0.0, 0.0, 2.0), (900.0, 2.0, 1.0, 2.0)],
                                "size_sqft double, num_beds double, num_baths double, num_shopping_malls double")
    tokens = [r[0] for r in row.select(features.basket(row)).collect()]
    assert sorted(map(len, tokens)) == [4, 5] and not any(t.startswith("size_per_room") for t in min(tokens, key=len))


def test_curve_settles_and_scores_like_all_pairs(spark):
    rng = np.random.default_rng(8)
    spots = np.concatenate([rng.normal(c, 0.02, (60, 2)) for c in ((0, 0), (0.3, 0), (0, 0.3))])
    number = rng.integers(1, 5, len(spots))
    points = spark.createDataFrame([(*map(float, p), int(n)) for p, n in zip(spots, number)], "x double, y double, n long")
    centres = cluster_curve.kmeans_curve(points, [2, 3, 5, 500])
    scores = cluster_curve.silhouette_curve(points, centres, 0.002)
    rows = np.repeat(spots, number, 0)
    distance = np.sqrt(((rows[:, None] - rows) ** 2).sum(2))
    assert sorted(centres) == [2, 3, 5] and max(scores, key=scores.get) == 3
    for k, centre in centres.items():
        mine = ((rows[:, None] - centre) ** 2).sum(2).argmin(1)
        assert np.allclose([rows[mine == c].mean(0) for c in range(k)], centre, atol=1e-9)
        mean = np.stack([distance[:, mine == c].sum(1) / max((mine == c).sum(), 1) for c in range(k)], 1)
        own = np.array([distance[i, mine == mine[i]].sum() / max((mine == mine[i]).sum() - 1, 1) for i in range(len(rows))])
        mean[np.arange(len(rows)), mine] = np.inf
        other = mean.min(1)
        assert abs(((other - own) / np.maximum(other, own)).mean() - scores[k]) < 0.01
    assert cluster_curve.kmeans_curve(points.where(F.lit(False)), [2]) == {}


def test_kmeans_needs_few_steps_over_all_points(spark, monkeypatch):
    places = np.random.default_rng(5).normal(size=(600, 2)) + np.repeat([[0, 0], [30, 0], [0, 30]], 200, axis=0)
    points = spark.createDataFrame(places.tolist(), "a double, b double").persist()
    steps, assign = [], clustering.assign
    monkeypatch.setattr(clustering, "assign", lambda *a: steps.append(a[-1]) or assign(*a))
    centres, cost = clustering.kmeans(points, ["a", "b"], 3, restarts=3)
    points.unpersist()
    means = places.reshape(3, 200, 2).mean(1)
    assert steps.count("_d2") <= 3
    assert np.array(sorted(c for _, c in centres)) == pytest.approx(np.array(sorted(means.tolist())))
    assert cost == pytest.approx(((places.reshape(3, 200, 2) - means[:, None]) ** 2).sum())
