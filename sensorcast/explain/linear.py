"""Exact Shapley attributions of linear forecasts and their summaries.

For a linear model with independent features the Shapley value of feature
j is coefficient_j * (x_j - mean_j), where the means are taken over the
background rows; the base value is the mean prediction.  Everything is
column arithmetic plus one aggregation for the background means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.models.linear import HORIZONS, LinearForecaster


def explain_linear(rows: DataFrame, model: LinearForecaster, background: DataFrame | None = None,
                   keys=("station", "seq")) -> DataFrame:
    """Long table (keys, horizon, feature, value, phi, base_value); base + sum(phi) = prediction."""
    forecasts = linear_attributions(rows, model, background, keys)
    return forecasts.select(*keys, F.inline("attributions"))


def linear_attributions(rows: DataFrame, model: LinearForecaster, background: DataFrame | None = None,
                        keys=("station", "seq")) -> DataFrame:
    """One row per forecast (keys, attributions): an array of what ``explain_linear`` gives as rows, per horizon."""
    background = rows if background is None else background
    feats = model.features
    means_row = background.agg(
        *[(F.avg(F.col(f)) if f in background.columns else F.lit(0.0)).alias(f) for f in feats]
    ).first()
    means = {f: float(means_row[f] or 0.0) for f in feats}
    horizons = []
    for h in HORIZONS:
        entries = []
        raw_coef = {}
        base = float(model.intercepts[h])
        for f in feats:
            c = float(model.coefficients[h].get(f, 0.0))
            if f in model.scaler:
                mean, scale = model.scaler[f]
                base -= c * mean / scale
                c = c / scale
            raw_coef[f] = c
            base += c * means[f]
        for f in feats:
            v = F.col(f) if f in rows.columns else F.lit(0.0)
            entries.append(
                F.struct(
                    F.lit(h).alias("horizon"), F.lit(f).alias("feature"), v.cast("double").alias("value"),
                    (F.lit(raw_coef[f]) * (v - F.lit(means[f]))).alias("phi"), F.lit(base).alias("base_value"),
                )
            )
        horizons.append(F.array(*entries))
    return rows.select(*keys, F.explode(F.array(*horizons)).alias("attributions"))


def feature_importance(attributions: DataFrame) -> DataFrame:
    """Mean absolute attribution per (horizon, feature), ranked within the horizon.

    The ranking window runs over the aggregated table, which has one row per
    horizon and model feature.
    """
    imp = attributions.groupBy("horizon", "feature").agg(F.avg(F.abs("phi")).alias("importance"))
    w = Window.partitionBy("horizon").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def top_features(importance: DataFrame, n: int = 5) -> DataFrame:
    return importance.filter(F.col("rank") <= n).select("horizon", "rank", "feature", "importance")


def attribution_summary(attributions: DataFrame, importance: DataFrame, keys=("station", "seq")) -> DataFrame:
    """Each attribution beside its unscaled value and the feature's importance rank.

    The importance table has one row per horizon and model feature, a size
    fixed by the model, so it is broadcast.
    """
    ranks = importance.select("horizon", "feature", F.col("rank").alias("importance_rank"))
    return attributions.join(F.broadcast(ranks), ["horizon", "feature"], "left").select(
        *keys, "horizon", "feature", "value", "phi", "importance_rank"
    )


def attribution_breakdown(forecasts: DataFrame, keys=("station", "seq")) -> DataFrame:
    """Waterfall data per forecast of ``linear_attributions``: contributions by |phi| descending with a running total.

    A forecast's contributions are ordered within its row, so nothing is shuffled.
    """
    # Magnitudes equal to 9 decimals count as ties and go by feature name: some are equal
    # but for the last digits, which depend on the order in which the means were added up.
    ordered = F.array_sort(F.transform("attributions", lambda a: F.struct(
        a["phi"].isNull(), -F.bround(F.abs(a["phi"]), 9), a["feature"].alias("feature"), a["phi"].alias("phi"),
        a["horizon"].alias("horizon"), a["base_value"].alias("base_value"))))
    steps = forecasts.select(*keys, ordered.alias("ordered")).select(*keys, "ordered", F.posexplode("ordered"))
    so_far = F.aggregate(F.slice("ordered", 1, F.col("pos") + 1), F.lit(0.0), lambda total, a: total + F.coalesce(a["phi"], F.lit(0.0)))
    return steps.select(
        *keys, "col.horizon", (F.col("pos") + 1).alias("step"), "col.feature", "col.phi", "col.base_value",
        (F.col("col.base_value") + so_far).alias("running_total"),
    )
