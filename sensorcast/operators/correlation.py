"""Pairwise correlations of many columns with gaps.

Each task adds up products of whole column blocks and hands on one row per
pair, so the shuffle does not grow with the rows of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ("n", "a", "b", "aa", "bb", "ab")


def _ranges(x: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry (i, j): two numbers, apart if column i has several values over the rows in which column j is known.

    Where it has one value both are that value, and without rows they are inf and -inf.
    """
    x = np.where(known, x, np.nan)
    low, high = np.fmin.reduce(x, axis=0), np.fmax.reduce(x, axis=0)
    middle = low / 2 + high / 2
    k = known.astype(np.float32)
    # Values on both sides of a column's middle are apart; only the other pairs need a closer look.
    apart = ((x <= middle).astype(np.float32).T @ k > 0) & ((x > middle).astype(np.float32).T @ k > 0)
    lows = np.where(apart, low[:, None], np.inf)
    highs = np.where(apart, high[:, None], -np.inf)
    rest = ~apart & (k.T @ k > 0)
    constant = rest & (low == high)[:, None]
    lows, highs = np.where(constant, low[:, None], lows), np.where(constant, high[:, None], highs)
    rest &= ~constant
    for j in np.flatnonzero(rest.any(axis=0)):
        i = np.flatnonzero(rest[:, j])
        values = x[np.ix_(known[:, j], i)]
        lows[i, j], highs[i, j] = np.fmin.reduce(values, axis=0), np.fmax.reduce(values, axis=0)
    return lows, highs


def correlations(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson's correlation of every two of ``columns`` over the rows that have both.

    Returns feature_a, feature_b (feature_a sorts first), n and correlation,
    which is null for fewer than two rows or where a column has one value only.
    NaN counts as missing.
    ``rows`` is read twice: for the means, which keep the sums small, and for the sums.
    """
    names = sorted(columns)
    values = rows.select(*[F.nullif(F.col(c).cast("double"), F.lit(float("nan"))).alias(f"x{i}")
                           for i, c in enumerate(names)])
    means = np.array([m or 0.0 for m in values.agg(*[F.avg(c) for c in values.columns]).first()])
    first, second = np.triu_indices(len(names), 1)
    fields = ["i", "j", *SUMS, "low_a", "high_a", "low_b", "high_b"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = low = high = None
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1) - means
            known = ~np.isnan(x)
            x, k = np.where(known, x, 0.0), known.astype(float)
            one, two = x.T @ k, (x * x).T @ k
            new = np.stack([k.T @ k, one, one.T, two, two.T, x.T @ x])
            new_low, new_high = _ranges(x, known)
            if sums is None:
                sums, low, high = new, new_low, new_high
            else:
                sums, low, high = sums + new, np.minimum(low, new_low), np.maximum(high, new_high)
        if sums is not None:
            pairs = [first, second, *sums[:, first, second],
                     low[first, second], high[first, second], low[second, first], high[second, first]]
            yield pa.record_batch([pa.array(p) for p in pairs], fields)

    schema = "i long, j long, " + ", ".join(f"{c} double" for c in fields[2:])
    total = values.mapInArrow(add_up, schema).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in SUMS], *[F.min(c).alias(c) for c in ("low_a", "low_b")],
        *[F.max(c).alias(c) for c in ("high_a", "high_b")])
    spread_a, spread_b = (F.col(s + s) - F.col(s) * F.col(s) / F.col("n") for s in "ab")
    together = F.col("ab") - F.col("a") * F.col("b") / F.col("n")
    varied = (F.col("n") >= 2) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    name = F.array(*map(F.lit, names))
    return total.select(
        name[F.col("i")].alias("feature_a"), name[F.col("j")].alias("feature_b"), F.col("n").cast("long").alias("n"),
        F.when(varied, together / F.sqrt(spread_a * spread_b)).alias("correlation"))
