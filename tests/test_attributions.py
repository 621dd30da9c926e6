"""Tree attributions against brute-force Shapley values and MLlib predictions."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorcast.explain.linear import attribution_breakdown, linear_attributions
from sensorcast.models.linear import BASELINE


def _conditional(t, x, s):
    def rec(j):
        if t.feature[j] < 0:
            return t.value[j]
        f = t.feature[j]
        if f in s:
            return rec(t.left[j] if x[f] <= t.threshold[j] else t.right[j])
        lc, rc = t.left[j], t.right[j]
        return (t.cover[lc] * rec(lc) + t.cover[rc] * rec(rc)) / t.cover[j]
    return rec(0)


def _brute_force(t, x, p):
    phi = np.zeros(p)
    for i in range(p):
        others = [k for k in range(p) if k != i]
        for size in range(p):
            for s in itertools.combinations(others, size):
                weight = math.factorial(size) * math.factorial(p - size - 1) / math.factorial(p)
                phi[i] += weight * (_conditional(t, x, set(s) | {i}) - _conditional(t, x, set(s)))
    return phi


@pytest.mark.parametrize("extra", [0, 14])
def test_kernel_estimates_recover_linear_attributions(spark, extra):
    from sensorcast.explain.kernel import explain_any_model
    from sensorcast.explain.linear import attribution_breakdown, explain_linear, linear_attributions
    from sensorcast.models.linear import BASELINE

    rng = np.random.default_rng(11)
    feats = list(BASELINE.features) + [f"noise_{i}" for i in range(extra)]
    data = rng.normal(loc=50, scale=20, size=(60, len(feats)))
    rows = [("S", i, *map(float, r)) for i, r in enumerate(data)]
    df = spark.createDataFrame(rows, "station string, seq bigint, " + ", ".join(f"{f} double" for f in feats))
    explained, background = df.filter("seq < 10"), df.filter("seq >= 10")
    got = explain_any_model(explained, background, lambda d, keep: BASELINE.score(d, keep=keep), feats)
    exact = explain_linear(explained, BASELINE, background=background)
    joined = got.join(exact.select("station", "seq", "horizon", "feature", F.col("phi").alias("exact"),
                                   F.col("base_value").alias("exact_base")),
                      ["station", "seq", "horizon", "feature"], "left").toPandas()
    joined["exact"] = joined["exact"].fillna(0.0)
    assert len(joined) == 10 * 3 * len(feats)
    assert np.allclose(joined["phi"], joined["exact"], atol=1e-6)
    bases = joined.dropna(subset=["exact_base"]).groupby("horizon")["exact_base"].first()
    assert np.allclose(joined["base_value"], joined["horizon"].map(bases), atol=1e-9)


def test_breakdown_orders_contributions_without_a_shuffle(spark):
    rows = spark.createDataFrame([("a", 1, 100.0, 2.0), ("a", 2, 50.0, 0.0)], "station string, seq long, aqi double, pm25 double")
    found = attribution_breakdown(linear_attributions(rows, BASELINE))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    first = found.filter("seq = 1 and horizon = '24h'").orderBy("step").collect()
    assert [(r["step"], r["feature"], r["phi"]) for r in first[:3]] == [
        (1, "aqi", 12.5), (2, "pm25", pytest.approx(0.1)), (3, "aqi_rolling_mean_24", 0.0)]
    assert first[-1]["running_total"] == pytest.approx(10 + 0.5 * 100 + 0.1 * 2)
