"""Linear forecasters: a fixed-coefficient model and ridge regression.

A linear forecast is plain column arithmetic, so scoring stays inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.operators.prepare import sanitize_values

HORIZONS = ("24h", "48h", "72h")


@dataclass(frozen=True)
class LinearForecaster:
    """Intercept and coefficients per horizon; features absent from a row count as 0."""

    name: str
    intercepts: dict[str, float]
    coefficients: dict[str, dict[str, float]]
    scaler: dict[str, tuple[float, float]] = field(default_factory=dict)
    version: str | None = None

    @property
    def features(self) -> list[str]:
        seen: list[str] = []
        for h in HORIZONS:
            for f in self.coefficients[h]:
                if f not in seen:
                    seen.append(f)
        return seen

    def complete(self, df: DataFrame) -> DataFrame:
        """``df`` with missing and infinite values of the model's features set to 0."""
        return sanitize_values(df, [f for f in self.features if f in df.columns])

    def prediction(self, df: DataFrame, horizon: str):
        expr = F.lit(float(self.intercepts[horizon]))
        for feat, coef in self.coefficients[horizon].items():
            if coef == 0.0:
                continue
            v = F.col(feat) if feat in df.columns else F.lit(0.0)
            if feat in self.scaler:
                mean, scale = self.scaler[feat]
                v = (v - F.lit(mean)) / F.lit(scale)
            expr = expr + F.lit(float(coef)) * v
        return expr

    def score(self, df: DataFrame, keep=None) -> DataFrame:
        """Add predicted_aqi_{24h,48h,72h}; ``keep`` limits the carried columns."""
        cols = df.columns if keep is None else list(keep)
        return df.select(*cols, *[self.prediction(df, h).alias(f"predicted_aqi_{h}") for h in HORIZONS])


# A fixed linear baseline: stands in for a trained model where none is
# registered, and gives tests a model whose forecasts are known exactly.
BASELINE = LinearForecaster(
    name="fixed_linear",
    intercepts={"24h": 10.0, "48h": 20.0, "72h": 30.0},
    coefficients={
        "24h": {"aqi": 0.5, "aqi_rolling_mean_24": 0.3, "pm25": 0.1, "temperature": -0.2, "humidity": 0.5,
                "wind_speed": -2.0},
        "48h": {"aqi": 0.3, "aqi_rolling_mean_24": 0.5, "pm25": 0.05, "temperature": -0.1, "humidity": 0.4,
                "wind_speed": -1.5},
        "72h": {"aqi": 0.2, "aqi_rolling_mean_24": 0.6, "pm25": 0.02, "temperature": -0.05, "humidity": 0.3,
                "wind_speed": -1.0},
    },
)


def fit_ridge(train: DataFrame, features: list[str], labels: dict[str, str], alpha: float = 1.0,
              name: str = "Ridge_MultiOutput", scaler=None) -> LinearForecaster:
    """Ridge regression per horizon on already standardized ``features``.

    Minimises sum (y - c - x.b)^2 + alpha * |b|^2 with an unpenalised
    intercept.  MLlib's normal-equation solver aggregates the Gram matrix
    in one distributed pass per horizon; its loss is divided by n and the
    label is scaled by its deviation, hence regParam = alpha * sd(y) / n.
    """
    vec = VectorAssembler(inputCols=features, outputCol="_x", handleInvalid="keep").transform(train)
    vec = vec.select("_x", *labels.values()).persist()
    try:
        intercepts, coefficients = {}, {}
        for horizon, label in labels.items():
            stats = vec.agg(F.count(label).alias("n"), F.stddev_pop(label).alias("sd")).first()
            n, sd = stats["n"], stats["sd"] or 0.0
            reg = alpha * sd / n if n and sd > 0 else 0.0
            lr = LinearRegression(featuresCol="_x", labelCol=label, solver="normal", regParam=reg,
                                  elasticNetParam=0.0, standardization=False, fitIntercept=True)
            model = lr.fit(vec.filter(F.col(label).isNotNull()))
            intercepts[horizon] = float(model.intercept)
            coefficients[horizon] = dict(zip(features, (float(v) for v in model.coefficients.toArray())))
        return LinearForecaster(name, intercepts, coefficients, dict(scaler or {}))
    finally:
        vec.unpersist()


def coefficient_table(spark, model: LinearForecaster) -> DataFrame:
    """(horizon, feature, coefficient) rows plus an ``(intercept)`` row per horizon."""
    rows = []
    for h in HORIZONS:
        rows += [(h, f, float(v)) for f, v in model.coefficients[h].items()]
        rows.append((h, "(intercept)", float(model.intercepts[h])))
    return spark.createDataFrame(rows, "horizon string, feature string, coefficient double")
