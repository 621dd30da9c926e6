"""Turning the feature table into model inputs.

Statistics fitted here (means, deviations) are a handful of numbers per
feature, computed with one distributed aggregation and kept with the model;
the rows themselves never leave the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.operators.features import HORIZON_LABELS, LABELS
from sensorcast.operators.profile import column_statistics, numeric_columns

NON_FEATURES = ("station", "seq", "timestamp", "city", "country", "weather_seq", "split") + LABELS


def feature_names(df: DataFrame) -> list[str]:
    """Model inputs: every numeric column except keys, identity and labels, in table order."""
    return [c for c in numeric_columns(df, exclude=()) if c not in NON_FEATURES]


def select_features(df: DataFrame, keys=("station", "seq")) -> DataFrame:
    """Row keys, the model inputs as doubles, and the three horizon labels."""
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in feature_names(df)], *HORIZON_LABELS)


def training_rows(df: DataFrame, min_present: float = 0.7) -> DataFrame:
    """Rows with all three horizon labels and at least ``min_present`` of features present."""
    feats = feature_names(df)
    need = math.ceil(min_present * len(feats))
    present: Column = sum((F.col(c).isNotNull().cast("int") for c in feats[1:]), F.col(feats[0]).isNotNull().cast("int"))
    labelled = F.lit(True)
    for c in HORIZON_LABELS:
        labelled = labelled & F.col(c).isNotNull()
    return df.filter(labelled & (present >= need))


def fit_means(train: DataFrame, features: list[str]) -> dict[str, float]:
    """Column means over training rows; a column with no values gets 0."""
    row = train.agg(*[F.avg(c).alias(c) for c in features]).first()
    return {c: (0.0 if row[c] is None else float(row[c])) for c in features}


def impute_mean(df: DataFrame, means: dict[str, float]) -> DataFrame:
    """Fill NULL feature values with the fitted means."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) if c in means else F.col(c) for c in df.columns]
    )


def sanitize_values(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """NULL, NaN and infinite feature values become 0 so rows can be scored or explained."""
    feats = set(features if features is not None else feature_names(df))

    def clean(c: str) -> Column:
        v = F.col(c).cast("double")
        bad = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
        return F.when(bad, F.lit(0.0)).otherwise(v).alias(c)

    return df.select(*[clean(c) if c in feats else F.col(c) for c in df.columns])


def fit_scaler(train: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per feature; a constant column gets scale 1."""
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    out = {}
    for i, c in enumerate(features):
        m = row[f"m{i}"]
        s = row[f"s{i}"]
        out[c] = (0.0 if m is None else float(m), 1.0 if (s is None or s == 0.0) else float(s))
    return out


def fit_means_and_scaler(train: DataFrame, features: list[str]) -> tuple[dict[str, float], dict[str, tuple[float, float]]]:
    """What ``fit_means`` gives for the rows and ``fit_scaler`` for the rows so filled, from one pass."""
    rows = train.select(*features, F.lit(1).alias("_rows"))
    found = {r["column"]: r for r in column_statistics(rows, rows.columns).collect()}
    means, scaler = {}, {}
    for c in features:
        # A filled gap lies on the mean, so it adds to the rows but not to the squares.
        deviation = math.sqrt(found[c]["squares"] / found["_rows"]["count"]) if c in found else 0.0
        means[c] = found[c]["mean"] if c in found else 0.0
        scaler[c] = means[c], deviation or 1.0
    return means, scaler


def standardize(df: DataFrame, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    """Z-score each fitted feature with the training mean and deviation."""
    return df.select(
        *[((F.col(c) - F.lit(scaler[c][0])) / F.lit(scaler[c][1])).alias(c) if c in scaler else F.col(c)
          for c in df.columns]
    )


def split_train_test(df: DataFrame, seed: int = 42, test_fraction: float = 0.2, cutoff: str | None = None,
                     keys=("station", "seq")) -> DataFrame:
    """Add ``split``: test for about ``test_fraction`` of rows, chosen by a seeded hash of the key.

    The hash depends only on the key and the seed, so reruns, partitioning
    and repeated rows all agree.  With ``cutoff`` the split is by time
    instead: rows after the cutoff are test.
    """
    if cutoff is not None:
        is_test = F.col("timestamp") > F.lit(cutoff).cast("timestamp_ntz")
    else:
        bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1_000_000))
        is_test = bucket < F.lit(int(round(test_fraction * 1_000_000)))
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def sample_rows(df: DataFrame, n: int = 100, seed: int = 42, keys=("station", "seq")) -> DataFrame:
    """Exactly min(n, rows) distinct rows, the same for a seed regardless of partitioning.

    The ``n`` keys that come first by a seeded hash are found without the other
    columns, and the rows with these keys are then taken from ``df``.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    drawn = df.select(*keys).distinct().orderBy(h, *keys).limit(n).select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return df.join(F.broadcast(drawn), same, "left_semi").dropDuplicates(list(keys))


def align_features(df: DataFrame, feature_columns: list[str], num_features: int | None = None,
                   keys=("station", "seq")) -> DataFrame:
    """One ``feature_values`` array in the model's feature order; absent features are 0.0.

    Raises when the list length differs from the registered feature count.
    """
    if num_features is not None and len(feature_columns) != num_features:
        raise ValueError(
            f"model lists {len(feature_columns)} features but is registered with {num_features}"
        )
    present = set(df.columns)
    values = [F.col(c).cast("double") if c in present else F.lit(0.0) for c in feature_columns]
    return df.select(*keys, F.array(*values).alias("feature_values"),
                     F.lit(len(feature_columns)).alias("num_features"))
