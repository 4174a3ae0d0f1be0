"""The elbow curve reads its table few times, and pairs of requests and listings take little space."""

import os

import numpy as np
import pytest

from homescope.operators import cluster_curve
from homescope.plans import cluster_jobs


@pytest.mark.parametrize("scale", [(1, 1), (1, 1000)])
def test_every_centre_is_the_mean_of_the_points_nearest_to_it(spark, monkeypatch, scale):
    monkeypatch.setattr(cluster_curve, "CELLS", 64)
    rng = np.random.default_rng(5)
    x = (rng.gamma(2, 3, (3000, 2)) * scale).round(2)
    x = np.concatenate([x, x[:500]])
    found = cluster_curve.settled_curve(spark.createDataFrame(x.tolist(), "x double, y double"), [2, 5, 9])
    assert list(found) == [2, 5, 9]
    for k, centres in found.items():
        nearest = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        assert len(centres) == k
        assert centres == pytest.approx(np.stack([x[nearest == c].mean(0) for c in range(k)]))


def test_the_elbow_curve_takes_few_jobs(spark, sf001):
    context = spark.sparkContext
    context.setJobGroup("elbow", "elbow curve")
    costs = [r.wcss for r in cluster_jobs.elbow_curve(spark, sf001).orderBy("k").collect()]
    jobs = context.statusTracker().getJobIdsForGroup("elbow")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(costs) == 9 and costs == sorted(costs, reverse=True) and 0 < len(jobs) < 60
