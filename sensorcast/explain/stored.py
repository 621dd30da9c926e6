"""Exact attributions and partial dependence of stored models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.explain.trees import ensemble_shap, expected_value, predict
from sensorcast.models.stored import StoredModel
from sensorcast.sources.tables import HORIZONS
from sensorcast.workspace import saved


def explain_stored_model(rows: DataFrame, model: StoredModel, keys=("station", "seq")) -> DataFrame:
    """Shapley values of every forecast of ``rows``: (keys, horizon, feature, value, phi, base_value).

    A horizon's features are those with a coefficient or a split in its trees.
    Attributions of the linear part start from the fill values, those of the
    trees from the training rows that reached each node.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    bases, used = {}, {}
    for h in HORIZONS:
        bases[h] = model.intercepts[h] + expected_value(model.trees[h])
        split = {int(f) for t in model.trees[h] for f in t.feature if f >= 0}
        used[h] = sorted(split | set(np.flatnonzero(model.coefficients[h]).tolist()))

    def attribute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        names = np.array(m.features, dtype=object)
        for batch in batches:
            x = batch[[f"x{i}" for i in range(len(names))]].to_numpy(float)
            for h in HORIZONS:
                phi = ensemble_shap(m.trees[h], x) + (x - m.fill_values) / m.deviations * m.coefficients[h]
                out = {k: np.repeat(batch[k].to_numpy(), len(used[h])) for k in keys}
                yield pd.DataFrame(out | {
                    "horizon": h, "feature": np.tile(names[used[h]], len(batch)), "value": x[:, used[h]].ravel(),
                    "phi": phi[:, used[h]].ravel(), "base_value": bases[h],
                })

    types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    inputs = [F.col(f).alias(f"x{i}") for i, f in enumerate(model.features)]
    return model.complete(rows).select(*keys, *inputs).mapInPandas(
        attribute, f"{types}, horizon string, feature string, value double, phi double, base_value double")


def partial_dependence(rows: DataFrame, model: StoredModel, steps: int = 10) -> DataFrame:
    """Mean forecasts over all ``rows`` with one feature at a time set to steps from its minimum to its maximum.

    Returns feature, step (0 to ``steps``), feature_value and the mean forecast
    of each horizon; no rows give an empty result.  Each task adds up its rows,
    so only sums are shuffled.
    """
    spark = rows.sparkSession
    names = model.features
    filled = saved(model.complete(rows).select(*[F.col(f).alias(f"x{i}") for i, f in enumerate(names)]), "dependence")
    low = filled.agg(*[F.min(c).alias(c) for c in filled.columns]).first()
    high = filled.agg(*[F.max(c).alias(c) for c in filled.columns]).first()
    grid = [[a + s * (b - a) / steps for s in range(steps + 1)] for a, b in zip(low, high) if a is not None]
    shared = spark.sparkContext.broadcast(model)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        total, n = np.zeros((len(names), steps + 1, len(HORIZONS))), 0
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            n += len(x)
            whole = m.forecasts(x).sum(axis=0)
            for i, values in enumerate(grid):
                own = x[:, i].copy()
                for k, h in enumerate(HORIZONS):
                    # Trees that don't split on the feature forecast the same at every step.
                    trees = [t for t in m.trees[h] if (t.feature == i).any()]
                    rest = whole[k] - predict(trees, x).sum()
                    slope = m.coefficients[h][i] / m.deviations[i]
                    for s, value in enumerate(values):
                        x[:, i] = value
                        total[i, s, k] += rest + slope * (value - own).sum() + predict(trees, x).sum()
                    x[:, i] = own
        if n:
            feature, step = np.indices(total.shape[:2]).reshape(2, -1)
            yield pa.record_batch([pa.array(feature), pa.array(step), pa.array(np.full(len(step), n)),
                                   *map(pa.array, total.reshape(-1, len(HORIZONS)).T.copy())],
                                  ["i", "step", "n", *HORIZONS])

    sums = filled.mapInArrow(add_up, "i long, step long, n long, " + ", ".join(f"`{h}` double" for h in HORIZONS))
    steps_of = spark.createDataFrame(
        [(i, s, names[i], float(v)) for i, values in enumerate(grid) for s, v in enumerate(values)],
        "i long, step long, feature string, feature_value double")
    means = sums.groupBy("i", "step").agg(*[(F.sum(f"`{h}`") / F.sum("n")).alias(f"mean_aqi_{h}") for h in HORIZONS])
    return F.broadcast(steps_of).join(means, ["i", "step"]).select(
        "feature", F.col("step").cast("int").alias("step"), "feature_value", *[f"mean_aqi_{h}" for h in HORIZONS])
