"""Density clusters are exact without storing pairs of points."""

import numpy as np

from homescope.operators import density


def test_density_clusters_are_exact_and_store_no_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    crowd = [rng.normal(c, 0.15, (300, 2)) for c in ((0, 0), (0.9, 0.2), (3, 3))]
    at = np.concatenate([*crowd, rng.uniform(-2, 5, (150, 2))]).round(3)
    near = np.sqrt(((at[:, None] - at) ** 2).sum(2)) <= 0.25
    core = near.sum(1) >= 4
    label = np.where(core, np.arange(len(at)), len(at))
    while True:
        lower = np.where(core, np.where(near & core, label, len(at)).min(1), len(at))
        if (lower == label).all():
            break
        label = lower
    expected = np.where(near & core, label, len(at)).min(1)
    expected[expected == len(at)] = -1

    kind, stored = type(spark.range(0)), []
    checkpoint = kind.checkpoint

    def counted(self, *args):
        out = checkpoint(self, *args)
        stored.append(out.count())
        return out
    monkeypatch.setattr(kind, "checkpoint", counted)
    rows = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(at)], "id long, x double, y double")
    found = {r.id: r.cluster for r in density.dbscan(rows, "id", 0.25, 4).collect()}
    assert found == dict(enumerate(expected.tolist()))
    assert max(stored) <= 2 * len(at) < near.sum() / 10
