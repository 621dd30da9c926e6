"""Model-agnostic Shapley estimates against a background sample (Lundberg and Lee 2017).

For each explained row and coalition of features, the model scores the row
with the features outside the coalition replaced by each background row;
the average is the coalition's value.  Shapley values are the solution of
a weighted least-squares fit of those values, constrained to add up to the
row's prediction minus the base value.

The background sample, the explained sample and the number of coalitions
are parameters (50, 20 and 2p + 2048 by default), so every broadcast and
every per-row group has a size fixed by them, not by the table.  The model
scores the blended rows in the JVM through its own ``score``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZONS = ("24h", "48h", "72h")
EXACT_LIMIT = 12


def coalitions(p: int, n: int | None = None, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Coalition masks (n x p) and their kernel weights.

    With at most EXACT_LIMIT features every proper, non-empty coalition is
    used with its exact Shapley kernel weight; otherwise ``n`` coalitions are
    drawn with sizes in proportion to the kernel, each with weight 1.
    """
    if p <= EXACT_LIMIT:
        masks, weights = [], []
        for code in range(1, 2 ** p - 1):
            m = np.array([(code >> j) & 1 for j in range(p)], dtype=bool)
            s = int(m.sum())
            masks.append(m)
            weights.append((p - 1) / (math.comb(p, s) * s * (p - s)))
        return np.array(masks), np.array(weights)
    n = n or 2 * p + 2048
    rng = np.random.default_rng(seed)
    sizes = np.arange(1, p)
    prob = (p - 1) / (sizes * (p - sizes))
    prob = prob / prob.sum()
    masks = np.zeros((n, p), dtype=bool)
    for i, s in enumerate(rng.choice(sizes, size=n, p=prob)):
        masks[i, rng.choice(p, size=s, replace=False)] = True
    return masks, np.ones(n)


def solve_constrained(masks: np.ndarray, weights: np.ndarray, values: np.ndarray, base: float,
                      total: float) -> np.ndarray:
    """Weighted least squares for phi with sum(phi) = total - base."""
    p = masks.shape[1]
    z = masks.astype(float)
    gap = total - base
    y = values - base - z[:, -1] * gap
    x = z[:, :-1] - z[:, -1:]
    sw = np.sqrt(weights)
    sol, *_ = np.linalg.lstsq(x * sw[:, None], y * sw, rcond=None)
    phi = np.empty(p)
    phi[:-1] = sol
    phi[-1] = gap - sol.sum()
    return phi


def explain_any_model(rows: DataFrame, background: DataFrame, score, features: list[str],
                      keys=("station", "seq"), n_coalitions: int | None = None, seed: int = 42) -> DataFrame:
    """Long attributions (keys, horizon, feature, value, phi, base_value) of any scorer.

    ``score(df, keep)`` must return ``keep`` columns plus predicted_aqi_24h,
    48h and 72h.  ``rows`` and ``background`` should be small samples.
    """
    spark = rows.sparkSession
    feats = list(features)
    p = len(feats)
    masks, weights = coalitions(p, n_coalitions, seed)
    bg = background.select(*[F.col(f).cast("double") for f in feats]).toPandas().to_numpy(dtype=float, na_value=0.0)
    shared = spark.sparkContext.broadcast((masks, weights, bg))
    preds = [f"predicted_aqi_{h}" for h in HORIZONS]
    base_row = score(background.select(*[F.col(f).cast("double") for f in feats]), []).agg(
        *[F.avg(c).alias(c) for c in preds]).first()
    base = {h: float(base_row[f"predicted_aqi_{h}"]) for h in HORIZONS}

    explained = rows.select(*keys, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in feats])
    pairs = explained.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))))
    key_schema = ", ".join(f"{rows.schema[k].name} {rows.schema[k].dataType.simpleString()}" for k in keys)
    blend_schema = key_schema + ", _k int, " + ", ".join(f"`{f}` double" for f in feats)

    def blend(batches):
        m_all, _, background_rows = shared.value
        nb = background_rows.shape[0]
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feats].to_numpy(dtype=float)
            m = m_all[pdf["_k"].to_numpy()]
            mixed = np.where(m[:, None, :], x[:, None, :], background_rows[None, :, :]).reshape(-1, len(feats))
            out = {k: np.repeat(pdf[k].to_numpy(), nb) for k in keys}
            out["_k"] = np.repeat(pdf["_k"].to_numpy(), nb)
            for j, f in enumerate(feats):
                out[f] = mixed[:, j]
            yield pd.DataFrame(out)

    blended = pairs.mapInPandas(blend, blend_schema)
    values = score(blended, [*keys, "_k"]).groupBy(*keys, "_k").agg(*[F.avg(c).alias(c) for c in preds])
    full = score(explained, [*keys, *feats])
    grouped = values.join(full.select(*keys, *[F.col(c).alias(f"_fx_{c}") for c in preds]), list(keys))
    out_schema = key_schema + ", horizon string, feature string, phi double, base_value double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        m_all, w_all, _ = shared.value
        pdf = pdf.sort_values("_k")
        ks = pdf["_k"].to_numpy()
        rows_out = []
        for h in HORIZONS:
            c = f"predicted_aqi_{h}"
            phi = solve_constrained(m_all[ks], w_all[ks], pdf[c].to_numpy(dtype=float), base[h],
                                    float(pdf[f"_fx_{c}"].iloc[0]))
            frame = {k: pdf[k].iloc[0] for k in keys}
            rows_out.append(pd.DataFrame({**{k: [v] * p for k, v in frame.items()}, "horizon": h, "feature": feats,
                                          "phi": phi, "base_value": base[h]}))
        return pd.concat(rows_out, ignore_index=True)

    phis = grouped.groupBy(*keys).applyInPandas(fit, out_schema)
    values_long = explained.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in feats])))
    return phis.join(values_long, [*keys, "feature"]).select(
        *keys, "horizon", "feature", "value", "phi", "base_value")
