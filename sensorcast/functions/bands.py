"""Air-quality bands of an index value.

Bands are right-closed: (0, 50], (50, 100], (100, 150], (150, 200],
(200, 300], and above 300.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of the first five bands; values above the last are band 5.
BAND_UPPER_BOUNDS = (50, 100, 150, 200, 300)

# Band names used as feature and model categories, lowest band first.
BAND_NAMES = ("good", "moderate", "unhealthy_sensitive", "unhealthy", "very_unhealthy", "hazardous")

# Display labels and colours, lowest band first.
BAND_LABELS = (
    "Good",
    "Moderate",
    "Unhealthy for Sensitive Groups",
    "Unhealthy",
    "Very Unhealthy",
    "Hazardous",
)
BAND_COLORS = ("#00e400", "#ffff00", "#ff7e00", "#ff0000", "#8f3f97", "#7e0023")


def _by_band(aqi: Column, values, at_or_below_zero) -> Column:
    expr = F.when(aqi <= 0, F.lit(at_or_below_zero))
    for upper, value in zip(BAND_UPPER_BOUNDS, values):
        expr = expr.when(aqi <= upper, F.lit(value))
    return expr.when(aqi > BAND_UPPER_BOUNDS[-1], F.lit(values[-1]))


def band_code(aqi: Column) -> Column:
    """Band number 0..5 used as a model feature; NULL for a missing or non-positive value."""
    return _by_band(aqi, list(range(6)), None).cast("int")


def band_name(aqi: Column) -> Column:
    """Band name; a missing value counts as moderate and a non-positive one as good."""
    return F.coalesce(_by_band(aqi, BAND_NAMES, BAND_NAMES[0]), F.lit(BAND_NAMES[1]))


def band_label(aqi: Column) -> Column:
    """Display label; NULL for a missing value, Good at or below zero."""
    return _by_band(aqi, BAND_LABELS, BAND_LABELS[0])


def band_color(aqi: Column) -> Column:
    """Display colour as lower-case hex; NULL for a missing value."""
    return _by_band(aqi, BAND_COLORS, BAND_COLORS[0])


def band_indicators(code: Column, prefix: str = "aqi_category_") -> list[Column]:
    """Six 0/1 columns, one per band, all present even for unseen bands."""
    return [F.when(code == i, 1).otherwise(0).alias(f"{prefix}{i}") for i in range(6)]
