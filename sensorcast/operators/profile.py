"""Column statistics and profiles of a feature table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.workspace import saved

QUARTILES = (0.25, 0.5, 0.75)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude=("seq",)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _chunks(batches: Iterator[pa.RecordBatch], rows: int = 1 << 17) -> Iterator[list[np.ndarray]]:
    """The present values of every column, for about ``rows`` rows at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield [c.drop_null().to_numpy() for c in pa.Table.from_batches(held).columns]
            held = []
    if held:
        yield [c.drop_null().to_numpy() for c in pa.Table.from_batches(held).columns]


def _doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)])


def _mean(x: np.ndarray, weights: np.ndarray) -> float:
    """The weighted mean, which is exact where all values are the same."""
    start = x[0] if np.isfinite(x[0]) else 0.0
    return start + (weights * (x - start)).sum() / weights.sum()


def column_statistics(df: DataFrame, columns: Sequence[str], shares: Sequence[float] = (),
                      accuracy: int = 10_000) -> DataFrame:
    """Per column with a value: count, mean, squares, min, max, and approximate quantiles ``q`` at ``shares``.

    ``squares`` is the sum of squared distances from the mean.  Columns are
    described in pieces of some 100,000 rows, in which every so many sorted
    values one stands for its neighbours; only these are shuffled.  A
    quantile's rank is at most 1.5 / ``accuracy`` of the count off.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            found = []
            for name, x in zip(columns, chunk):
                if not len(x):
                    continue
                values, times = np.empty(0), np.empty(0, np.int64)
                if shares:
                    x = np.sort(x)
                    step = max(1, len(x) // accuracy)
                    starts = np.arange(0, len(x), step)
                    values = x[np.minimum(starts + step // 2, len(x) - 1)]
                    new = np.append(True, values[1:] != values[:-1])
                    values, times = values[new], np.diff(np.append(starts[new], len(x)))
                with np.errstate(all="ignore"):
                    mean = _mean(x, np.ones(len(x)))
                    found.append((name, len(x), mean, ((x - mean) ** 2).sum(), np.fmin.reduce(x), x.max(), values, times))
            if found:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), parts)], parts)

    def merge(table: pa.Table) -> pa.Table:
        n, mean, squares, low, high = (table.column(c).to_numpy() for c in ("count", "mean", "squares", "min", "max"))
        with np.errstate(all="ignore"):
            total = _mean(mean, n)
            spread = (squares + n * (mean - total) ** 2).sum()
        quantiles = None
        if shares:
            values, times = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("values", "times"))
            order = np.argsort(values)
            upto = np.cumsum(times[order])
            quantiles = values[order[np.searchsorted(upto, np.array(shares) * upto[-1])]]
        row = (table.column("column")[0].as_py(), n.sum(), total, spread, np.fmin.reduce(low), high.max(), quantiles)
        return pa.table([pa.array([v], f.type) for v, f in zip(row, merged)], schema=merged)

    one = [("column", pa.string()), ("count", pa.int64()), *[(c, pa.float64()) for c in ("mean", "squares", "min", "max")]]
    parts = pa.schema([*one, ("values", pa.list_(pa.float64())), ("times", pa.list_(pa.int64()))])
    merged = pa.schema([*one, ("q", pa.list_(pa.float64()))])
    named = "column string, count long, mean double, squares double, min double, max double"
    return _doubles(df, columns).mapInArrow(describe, f"{named}, values array<double>, times array<long>").groupBy(
        "column").applyInArrow(merge, f"{named}, q array<double>")


def _counts_in_ranges(df: DataFrame, columns: Sequence[str], ranges: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(column, value, times): how often each value within a column's three ``ranges`` (lows, highs) occurs.

    A value outside counts at the start of the next range, which changes no rank within it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            for name, x in zip(columns, chunk):
                if len(x):
                    low, high = ranges[name]
                    # NaN counts as the largest value.
                    moved = np.fmin(np.maximum(x, low[np.searchsorted(high[:2], x)]), high[2])
                    values, times = np.unique(moved, return_counts=True)
                    yield pa.record_batch([pa.array([name] * len(values)), pa.array(values), pa.array(times)],
                                          ["column", "value", "times"])

    counts = _doubles(df, columns).mapInArrow(count, "column string, value double, times long")
    return counts.groupBy("column", "value").agg(F.sum("times").alias("times"))


def _summary(columns: list[str], statistics: DataFrame) -> DataFrame:
    """One row for each of ``columns``, also for those without a value."""
    names = statistics.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(F.broadcast(statistics), "column", "left").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1))).alias("std"),
        "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
        "max",
    )


def feature_summary(df: DataFrame, exclude=("seq",), accuracy: int = 10_000) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, exact quartiles and max.

    Quartiles interpolate linearly between order statistics at position
    p * (count - 1).  A first pass finds a narrow range around each quartile, in
    which it lies for certain.  A second pass counts how often each value in these
    ranges occurs and how many values lie outside, which gives the exact ranks.
    So only about 12 / ``accuracy`` of a column's values are ever sorted
    together, or all if there are few.  ``df`` is computed twice.
    """
    columns = numeric_columns(df, exclude)
    margin = 2 / accuracy  # more than an approximate quantile's rank can be off
    shares = [p + d for p in QUARTILES for d in (-margin, margin)]
    stats = saved(column_statistics(df, columns, shares, accuracy), "feature_summary_ranges")
    ranges = {}
    for r in stats.collect():
        few = r["count"] <= 4 * accuracy  # the margin is then too narrow for the next value to be in range
        ranges[r["column"]] = (np.full(3, r["min"]), np.full(3, r["max"])) if few else (np.array(r["q"][::2]), np.array(r["q"][1::2]))
    value = F.col("value")
    ranked = _counts_in_ranges(df, columns, ranges).withColumn(
        "upto", F.sum("times").over(Window.partitionBy("column").orderBy("value")))

    place = [F.lit(p) * (F.col("count") - 1) for p in QUARTILES]
    found = ranked.join(F.broadcast(stats.select("column", "count")), "column").groupBy("column").agg(*[
        F.min(F.when(F.col("upto") > edge(at), value)).alias(f"{edge.__name__}{i}")
        for i, at in enumerate(place) for edge in (F.floor, F.ceil)])
    part = [at - F.floor(at) for at in place]
    exact = F.array(*[F.when(F.col(f"floor{i}") == F.col(f"ceil{i}"), F.col(f"floor{i}")).otherwise(
        (1 - part[i]) * F.col(f"floor{i}") + part[i] * F.col(f"ceil{i}")) for i in range(3)])
    return _summary(columns, stats.drop("q").join(F.broadcast(found), "column").withColumn("q", exact))


def feature_summary_approx(df: DataFrame, exclude=("seq",), accuracy: int = 10_000) -> DataFrame:
    """As ``feature_summary`` with mergeable approximate quartiles (rank error about 1/accuracy).

    Only a small part of the values is shuffled, see ``column_statistics``.
    """
    columns = numeric_columns(df, exclude)
    return _summary(columns, column_statistics(df, columns, QUARTILES, accuracy))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: kind, NULL count, and the table's shape."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit("numeric" if isinstance(f.dataType, NUMERIC_TYPES) else "categorical").alias("kind"),
                F.col(f"n{i}").cast("long").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries), F.col("__rows").alias("rows"), F.lit(len(fields)).alias("columns"))
