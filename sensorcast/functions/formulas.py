"""Row-wise formulas on measures and forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def heat_index(temperature: Column, humidity: Column) -> Column:
    """Simple comfort proxy: temperature plus half the relative humidity."""
    return temperature + F.lit(0.5) * humidity


def pm_ratio(pm25: Column, pm10: Column) -> Column:
    """Fine to coarse particle ratio, with a tiny offset against division by zero."""
    return F.try_divide(pm25, pm10 + F.lit(1e-6))


def mean_of_present(*cols: Column) -> Column:
    """Mean of the non-null values; NULL when all are NULL."""
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols[1:]), F.coalesce(cols[0], F.lit(0.0)))
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols[1:]),
                  F.when(cols[0].isNotNull(), 1).otherwise(0))
    return F.try_divide(total, present.cast("double"))


def whole_number_text(c: Column) -> Column:
    """A number printed as a whole number, halves rounded to even (162.5 -> 162)."""
    return F.format_string("%d", F.bround(c, 0).cast("long"))
