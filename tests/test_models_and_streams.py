"""Ridge against its closed form, forest skill on a planted signal, stream restarts."""

import datetime as dt

import numpy as np

from sensorcast.models.linear import fit_ridge


def _planted(spark, n=300, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = {h: 5 + x @ np.array([2.0, -1.0, 0.5, 0.0]) * k + rng.normal(scale=0.3, size=n)
         for h, k in (("24h", 1), ("48h", 2), ("72h", 3))}
    rows = [("S", i, *map(float, x[i]), *(float(y[h][i]) for h in ("24h", "48h", "72h"))) for i in range(n)]
    df = spark.createDataFrame(
        rows, "station string, seq bigint, a double, b double, c double, d double, "
              "target_aqi_24h double, target_aqi_48h double, target_aqi_72h double")
    return df, x, y


def test_ridge_matches_closed_form(spark):
    df, x, y = _planted(spark)
    labels = {"24h": "target_aqi_24h", "48h": "target_aqi_48h", "72h": "target_aqi_72h"}
    model = fit_ridge(df, ["a", "b", "c", "d"], labels, alpha=1.0)
    xc = x - x.mean(axis=0)
    for h in ("24h", "48h", "72h"):
        yc = y[h] - y[h].mean()
        b = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(4), xc.T @ yc)
        c = y[h].mean() - x.mean(axis=0) @ b
        got = np.array([model.coefficients[h][f] for f in "abcd"])
        assert np.allclose(got, b, atol=1e-8)
        assert abs(model.intercepts[h] - c) < 1e-8
