import numpy as np
import pandas as pd
import pytest

from sensorcast.operators.profile import feature_summary, feature_summary_approx


@pytest.mark.parametrize("rows, accuracy", [(1, 100), (2, 100), (7, 100), (400, 100), (401, 100), (20_000, 100), (20_000, 1000)])
def test_quartiles_equal_those_of_sorted_columns(spark, rows, accuracy):
    """Distinct values, few values, one very frequent value, gaps, and no values at all."""
    rng = np.random.default_rng(rows)
    table = pd.DataFrame({
        "seq": np.arange(rows), "spread": rng.normal(size=rows), "few": rng.integers(0, 5, rows).astype(float),
        "hot": np.where(rng.random(rows) < 0.6, 3.0, rng.normal(3, 1, rows)), "order": np.arange(rows) * 1.0,
        "gaps": np.where(rng.random(rows) < 0.5, np.nan, rng.random(rows)), "none": np.full(rows, np.nan),
    })
    df = spark.createDataFrame(table.astype(object).where(table.notna(), None),
                               "seq long, spread double, few double, hot double, `order` double, gaps double, none double")
    found = feature_summary(df.repartition(5), accuracy=accuracy).toPandas().set_index("column")
    wanted = table.drop(columns="seq").describe().T
    assert set(found.index) == set(wanted.index)
    np.testing.assert_allclose(found.loc[wanted.index].astype(float).to_numpy(), wanted.to_numpy(), rtol=1e-9, atol=1e-12)


def test_approximate_quartiles_are_close(spark):
    df = spark.range(10_001).selectExpr("id seq", "double(id) value")
    row = feature_summary_approx(df, accuracy=1000).first()
    assert all(abs(row[q] - at) <= 20 for q, at in (("q25", 2500), ("q50", 5000), ("q75", 7500)))


def test_a_summary_does_not_turn_each_cell_into_a_row(spark, capsys):
    feature_summary_approx(spark.range(10).selectExpr("id seq", "double(id) a", "double(id) b")).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Expand" not in plan


def test_nan_counts_as_the_largest_value(spark):
    df = spark.createDataFrame([(v,) for v in (2.0, float("nan"), 1.0, 4.0, 3.0)], "value double").coalesce(1)
    row = feature_summary(df, accuracy=100).first()
    assert (row["min"], row["q25"], row["q50"], row["q75"]) == (1, 2, 3, 4) and np.isnan(row["max"])
