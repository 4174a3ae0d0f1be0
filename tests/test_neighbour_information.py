"""Nearest-neighbour mutual information against a version that compares all rows."""

import numpy as np
import pytest

from homescope.operators import neighbour_information as info


def _plain(x, y, k=3):
    sizes = {c: x.count(c) for c in set(x)}
    kept = [i for i, c in enumerate(x) if sizes[c] > 1]
    total = 0.0
    for i in kept:
        same = sorted(abs(y[i] - y[j]) for j in kept if j != i and x[j] == x[i])
        near = min(k, len(same))
        within = sum(abs(y[i] - y[j]) < same[near - 1] for j in kept)
        psi = lambda n: float(info.digamma([n])[0])
        total += psi(near) - psi(sizes[x[i]]) - psi(within)
    return max(0.0, float(info.digamma([len(kept)])[0]) + total / len(kept))


def test_digamma_of_known_numbers():
    assert info.digamma([1, 2, 0.5, 100]) == pytest.approx([-0.5772156649, 0.4227843351, -1.9635100260, 4.6001618527])


def test_equals_comparing_all_rows_whatever_the_slices(spark, monkeypatch):
    rng = np.random.default_rng(6)
    y = rng.uniform(1000, 4500, 500).tolist()
    strong = [None if v < 1400 else str(int(v // 900)) for v in y]
    noise = [str(v) for v in rng.integers(0, 4, 500)]
    rare = [str(i // 2) if i < 490 else f"once{i}" for i in range(500)]
    rows = spark.createDataFrame(list(zip(range(500), strong, noise, rare, y)) + [(900, "1", "1", "1", None)],
                                 "id long, strong string, noise string, rare string, y double")
    want = {"strong": _plain(strong, y), "noise": _plain(noise, y), "rare": _plain(rare, y)}
    for size in (50_000, 60):
        monkeypatch.setattr(info, "SLICE_ROWS", size)
        found = {r.feature: r.mi for r in info.neighbour_information(rows, ["strong", "noise", "rare"], "y", "id").collect()}
        assert found == pytest.approx(want, abs=0.02)
    assert found["strong"] > 0.8 and found["noise"] < 0.1
