"""Exact quantiles against NumPy's on skewed, repeated and missing values."""

import numpy as np
import pytest

from homescope.operators.order_statistics import exact_quantiles


def test_quantiles_equal_numpys(spark):
    rng = np.random.default_rng(9)
    columns = {"skewed": np.append(rng.lognormal(10, 3, 3001), [1e300, -1e300]), "repeated": rng.choice([2.0, 3.0, 5.0], 800),
               "one": np.array([7.0]), "near": 1e9 + rng.integers(0, 5, 400) * 1e-6}
    rows = [(c, float(v)) for c, vs in columns.items() for v in vs] + [("none", None), ("skewed", None)]
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = exact_quantiles(spark.createDataFrame(rows, "column_name string, value double"), shares)
    assert found == {c: pytest.approx(np.quantile(v, shares).tolist(), rel=1e-15) for c, v in columns.items()}
    odd = exact_quantiles(spark.createDataFrame([("a", 1.0), ("a", float("nan"))], "column_name string, value double"), [0, 1])
    assert odd["a"][0] == 1 and np.isnan(odd["a"][1])
