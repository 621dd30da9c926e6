import pytest

from sensorcast.operators.prepare import fit_means, fit_means_and_scaler, fit_scaler, impute_mean


def test_means_and_scaling_from_one_pass_equal_those_of_filled_rows(spark):
    """With gaps, a column with one value only, and one without any."""
    rows = [(float(i), None if i % 3 else i * 0.5, 0.1, None) for i in range(50)]
    df = spark.createDataFrame(rows, "whole double, gaps double, constant double, none double").repartition(3)
    means, scaler = fit_means_and_scaler(df, df.columns)
    wanted = fit_means(df, df.columns)
    assert means == pytest.approx(wanted)
    for column, scaling in fit_scaler(impute_mean(df, wanted), df.columns).items():
        assert scaler[column] == pytest.approx(scaling)
    assert scaler["constant"] == (0.1, 1.0) and scaler["none"] == (0.0, 1.0)
