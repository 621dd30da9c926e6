"""Feature table: calendar, lag, rolling, derived and band features plus labels.

Offsets and frames count rows of a station's series, ordered by
(timestamp, seq), not hours: "lag 24" is the reading 24 rows back.  All
window columns come from one pass over the sorted series
(``operators.windows``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.bands import band_code, band_indicators
from sensorcast.functions.formulas import heat_index, mean_of_present, pm_ratio
from sensorcast.functions.times import calendar_columns
from sensorcast.operators.join import join_nearest_hour
from sensorcast.operators.readings import latest_reading
from sensorcast.operators.series import chunk_series
from sensorcast.operators.windows import add_window_features

MEASURES = ("aqi", "pm25", "pm10", "temperature", "humidity", "pressure", "wind_speed")
# Lag and rolling groups list wind_speed before pressure.
WINDOW_MEASURES = ("aqi", "pm25", "pm10", "temperature", "humidity", "wind_speed", "pressure")
CALENDAR = ("hour", "day", "month", "day_of_week", "is_weekend")
LAGS = (1, 6, 12, 24)
ROLLING_WINDOWS = (6, 12, 24)
ROLLING_STATS = ("mean", "std", "max", "min")
TARGET_HORIZONS = (24, 48, 72)
DERIVED = ("aqi_change_rate", "heat_index", "pm_ratio")
BAND_COLUMNS = tuple(f"aqi_category_{i}" for i in range(6))
LABELS = ("target_aqi_24h", "target_aqi_48h", "target_aqi_72h", "target_aqi_3day_avg")
HORIZON_LABELS = LABELS[:3]
IDENTITY = ("timestamp", "city", "country")
KEY_COLUMNS = ("station", "seq")

LAG_COLUMNS = tuple(f"{m}_lag_{n}" for m in WINDOW_MEASURES for n in LAGS)
ROLLING_COLUMNS = tuple(
    f"{m}_rolling_{s}_{n}" for m in WINDOW_MEASURES for n in ROLLING_WINDOWS for s in ROLLING_STATS
)
FEATURES = MEASURES + CALENDAR + LAG_COLUMNS + ROLLING_COLUMNS + DERIVED + BAND_COLUMNS
# Stored column order: identity and measures, then features, then labels.
TABLE_COLUMNS = (
    KEY_COLUMNS
    + ("timestamp", "aqi", "pm25", "pm10", "city", "country", "temperature", "humidity", "pressure", "wind_speed")
    + CALENDAR + LAG_COLUMNS + ROLLING_COLUMNS + DERIVED + BAND_COLUMNS + LABELS
)

_STAT = {"mean": F.avg, "std": F.stddev_samp, "max": F.max, "min": F.min}


def series_window(keys=("station",), order=("timestamp", "seq")):
    return Window.partitionBy(*keys).orderBy(*order)


BACKWARD_COLUMNS = LAG_COLUMNS + ROLLING_COLUMNS
FORWARD_COLUMNS = tuple(f"target_aqi_{h}h" for h in TARGET_HORIZONS)
LAG_REACH = max(LAGS)                 # rows a backward column looks back
LEAD_REACH = max(TARGET_HORIZONS)     # rows a forward column looks ahead


def window_feature_map(w, present=WINDOW_MEASURES, carry: Column | None = None) -> dict[str, Column]:
    """Lag, rolling, change-rate and label columns over the series window ``w``, by name.

    A rolling statistic is NULL unless all ``n`` rows of its frame have a
    value.  ``carry`` is the last present aqi before the window's partition
    starts (for series split into chunks).
    """
    cols: dict[str, Column] = {}
    for m in WINDOW_MEASURES:
        for n in LAGS:
            cols[f"{m}_lag_{n}"] = F.lag(m, n).over(w) if m in present else F.lit(None).cast("double")
    for m in WINDOW_MEASURES:
        for n in ROLLING_WINDOWS:
            frame = w.rowsBetween(-(n - 1), 0)
            full = F.count(m).over(frame) == n if m in present else F.lit(False)
            for s in ROLLING_STATS:
                value = _STAT[s](m).over(frame) if m in present else F.lit(None)
                cols[f"{m}_rolling_{s}_{n}"] = F.when(full, value).cast("double")
    # Change rate after carrying the last present value forward; a change from 0 is NULL.
    prev = F.last("aqi", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    if carry is not None:
        prev = F.coalesce(prev, carry)
    current = F.coalesce(F.col("aqi"), prev)
    cols["aqi_change_rate"] = F.try_divide(current, prev) - F.lit(1.0)
    for h in TARGET_HORIZONS:
        cols[f"target_aqi_{h}h"] = F.lead("aqi", h).over(w)
    return cols


def window_feature_columns(w, present=WINDOW_MEASURES) -> list[Column]:
    return [c.alias(name) for name, c in window_feature_map(w, present).items()]


def add_row_features(df: DataFrame) -> DataFrame:
    """Calendar, heat index, particle ratio, band indicators and the label mean."""
    code = band_code(F.col("aqi"))
    return df.select(
        "*",
        *calendar_columns(F.col("timestamp")),
        heat_index(F.col("temperature"), F.col("humidity")).alias("heat_index"),
        pm_ratio(F.col("pm25"), F.col("pm10")).alias("pm_ratio"),
        *band_indicators(code),
        mean_of_present(*[F.col(c) for c in HORIZON_LABELS]).alias("target_aqi_3day_avg"),
    )


def _window_features(joined: DataFrame, keys, newest_only: bool = False) -> DataFrame:
    """``joined`` with the columns of ``window_feature_map``, each series in one task."""
    return add_window_features(joined, keys, WINDOW_MEASURES, LAGS, ROLLING_WINDOWS, TARGET_HORIZONS, newest_only)


def _chunked_window_features(joined: DataFrame, keys, rows_per_chunk: int) -> DataFrame:
    """Window columns with hot series split into chunks (see ``operators.series``).

    Rows are windowed per (station, chunk).  Only the first LAG_REACH rows
    of a chunk (their backward columns) and the last LEAD_REACH rows (their
    labels) depend on the neighbouring chunk; those are recomputed over
    small seam groups holding the last and first LEAD_REACH rows around each
    cut, and replace the first-pass values.
    """
    ch = chunk_series(joined, keys, "timestamp", rows_per_chunk, min_chunk_rows=LAG_REACH + LEAD_REACH)
    if ch.chunks.isEmpty():
        return _window_features(joined, keys)
    order = F.struct("timestamp", "seq")
    last_present = (
        ch.rows.filter(F.col("aqi").isNotNull())
        .groupBy(*keys, "_chunk").agg(F.max_by("aqi", order).alias("_last_aqi"))
    )
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    chunk_info = ch.chunks.join(last_present, [*keys, "_chunk"], "left").select(
        *keys, "_chunk", "_last_chunk",
        F.last("_last_aqi", ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    n_info = chunk_info.persist().count()
    rows = ch.rows.join(F.broadcast(chunk_info) if n_info <= 2_000_000 else chunk_info, [*keys, "_chunk"], "left")
    w = Window.partitionBy(*keys, "_chunk").orderBy("timestamp", "seq")
    first = rows.select(
        "*",
        *[c.alias(n) for n, c in window_feature_map(w, carry=F.col("_carry")).items()],
        F.row_number().over(w).alias("_i"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys, "_chunk")).alias("_n"),
    )
    split = F.col("_last_chunk").isNotNull()
    head = split & (F.col("_chunk") > 0) & (F.col("_i") <= LAG_REACH)
    tail = split & (F.col("_chunk") < F.col("_last_chunk")) & (F.col("_i") > F.col("_n") - LEAD_REACH)
    plain = first.filter(~head & ~tail)
    # Seam c holds the last LEAD_REACH rows of chunk c - 1 and the first LEAD_REACH rows of chunk c.
    seam_ids = F.filter(
        F.array(
            F.when((F.col("_chunk") > 0) & (F.col("_i") <= LEAD_REACH), F.col("_chunk")),
            F.when((F.col("_chunk") < F.col("_last_chunk")) & (F.col("_i") > F.col("_n") - LEAD_REACH),
                   F.col("_chunk") + 1),
        ),
        lambda x: x.isNotNull(),
    )
    seams = first.filter(split).withColumn("_seam", F.explode(seam_ids))
    ws = Window.partitionBy(*keys, "_seam").orderBy("timestamp", "seq")
    redo = window_feature_map(ws)
    is_head = (F.col("_chunk") == F.col("_seam")) & (F.col("_i") <= LAG_REACH)
    is_tail = (F.col("_chunk") == F.col("_seam") - 1) & (F.col("_i") > F.col("_n") - LEAD_REACH)
    fixed_cols = []
    for c in first.columns:
        if c in BACKWARD_COLUMNS:
            fixed_cols.append(F.when(is_head, redo[c]).otherwise(F.col(c)).alias(c))
        elif c in FORWARD_COLUMNS:
            fixed_cols.append(F.when(is_tail, redo[c]).otherwise(F.col(c)).alias(c))
        else:
            fixed_cols.append(F.col(c))
    fixed = seams.select(*fixed_cols, is_head.alias("_h"), is_tail.alias("_t")).filter(
        F.col("_h") | F.col("_t")).drop("_h", "_t")
    return plain.unionByName(fixed)


def features_from_joined(joined: DataFrame, keys=("station",), drop_missing_aqi: bool = True,
                         rows_per_chunk: int | None = None) -> DataFrame:
    """Feature table from joined readings (one row per station and hour).

    After the hourly reduction a series holds at most one row per hour, so
    one station's window partition is bounded by the hours covered (8,784 a
    year) however many polls it sent.  For tables spanning many years pass
    ``rows_per_chunk`` to split long series into chunks.
    """
    windowed = (_window_features(joined, keys) if rows_per_chunk is None
                else _chunked_window_features(joined, keys, rows_per_chunk))
    return _feature_table(windowed, keys, drop_missing_aqi)


def newest_features(joined: DataFrame, keys=("station",)) -> DataFrame:
    """Each series' newest row with an index, from the feature table of ``joined``.

    The wide rows before it never leave the step that computes them.
    """
    return latest_reading(_feature_table(_window_features(joined, keys, newest_only=True), keys), keys)


def _feature_table(windowed: DataFrame, keys, drop_missing_aqi: bool = True) -> DataFrame:
    out = add_row_features(windowed)
    if drop_missing_aqi:
        # After the windows, so readings with no aqi still count as offsets.
        out = out.filter(F.col("aqi").isNotNull())
    return out.select(*keys, *TABLE_COLUMNS[1:])


def build_features(air: DataFrame, weather: DataFrame, keys=("station",),
                   rows_per_chunk: int | None = None) -> DataFrame:
    """Join each station's feeds by hour (last reading per hour on each side) and featurize."""
    joined = join_nearest_hour(air, weather, keys, dedupe=True)
    return features_from_joined(joined, keys, rows_per_chunk=rows_per_chunk)
