import numpy as np
import pandas as pd
import pytest

from sensorcast.operators.correlation import _ranges, correlations


def test_correlations_use_the_rows_that_have_both_columns(spark):
    rng = np.random.default_rng(1)
    data = pd.DataFrame(rng.normal(1000, 1, (400, 4)), columns=["b", "a", "Z", "c"])
    data["c"] += data["a"]
    data = data.mask(rng.random(data.shape) < 0.3)
    data["fixed"], data["rare"] = 0.1, np.where(np.arange(400) == 7, 1.0, np.nan)
    found = correlations(spark.createDataFrame(data).repartition(5), list(data.columns)).toPandas()
    assert len(found) == 15 and (found["feature_a"] < found["feature_b"]).all()
    for r in found.to_dict("records"):
        both = data[[r["feature_a"], r["feature_b"]]].dropna()
        assert r["n"] == len(both)
        if {"fixed", "rare"} & {r["feature_a"], r["feature_b"]}:
            assert np.isnan(r["correlation"])
        else:
            assert r["correlation"] == pytest.approx(both.corr().iloc[0, 1], abs=1e-9)


def test_no_rows_give_no_pairs(spark):
    assert correlations(spark.createDataFrame([], "a double, b double"), ["a", "b"]).count() == 0


def test_ranges_tell_columns_with_several_values_in_common_rows():
    rng = np.random.default_rng(2)
    x, known = rng.integers(0, 3, (200, 30)).astype(float), rng.random((200, 30)) < 0.15
    x[:, 0], known[:, 1] = 7.0, False
    low, high = _ranges(x, known)
    for i in range(30):
        for j in range(30):
            values = np.unique(x[known[:, i] & known[:, j], i])
            assert (low[i, j] < high[i, j]) == (len(values) > 1)
            if len(values) == 1:
                assert low[i, j] == high[i, j] == values[0]
