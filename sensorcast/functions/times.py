"""Time parsing, hour rounding and calendar fields.

All arithmetic works on the wall-clock fields of ``TIMESTAMP_NTZ`` values
(date, hour, minute, second), so results never depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
HALF_HOUR_MICROS = 1_800_000_000
HOURS_BEFORE_EPOCH = 719_162 * 24  # from 0001-01-01 to 1970-01-01

# Accepted reading-time text: date, a space or T, time, optional 1-6 digit fraction, white space around it.
READING_TIME_PATTERN = r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\s*$"


def parse_reading_time(c: Column) -> Column:
    """Text such as ``2024-01-02 03:04:05.123`` or ``2024-01-02T03:04:05`` to TIMESTAMP_NTZ.

    Anything else (empty, ``N/A``, impossible dates or times) gives NULL
    instead of an error.
    """
    return F.when(c.rlike(READING_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def epoch_hour(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of the hour that ``ts`` falls in."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 24 + F.hour(ts)


def micros_into_hour(ts: Column) -> Column:
    """Microseconds elapsed since the start of the hour."""
    return F.minute(ts).cast("long") * 60_000_000 + _second_micros(ts)


def _second_micros(ts: Column) -> Column:
    return (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")


def nearest_hour_index(ts: Column) -> Column:
    """Epoch hour of the nearest hour; an exact half hour goes to the even hour."""
    # Counted from year 1, as ``div`` rounds towards zero.
    since = ts - F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.call_function("div", since, F.expr("INTERVAL '0.000001' SECOND"))
    h = F.call_function("div", micros, F.lit(MICROS_PER_HOUR))
    rem = micros % F.lit(MICROS_PER_HOUR)
    up = (rem > HALF_HOUR_MICROS) | ((rem == HALF_HOUR_MICROS) & (h % 2 == 1))
    return h - F.lit(HOURS_BEFORE_EPOCH) + F.when(up, 1).otherwise(0)


def hour_index_to_timestamp(idx: Column) -> Column:
    """The TIMESTAMP_NTZ at the start of epoch hour ``idx``."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(idx / 24).cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.pmod(idx, F.lit(24)).cast("int"),
        F.lit(0), F.lit(0),
    )


def round_to_hour(ts: Column) -> Column:
    """Nearest hour with ties to the even hour: 00:30 -> 00:00, 01:30 -> 02:00."""
    return hour_index_to_timestamp(nearest_hour_index(ts))


def calendar_columns(ts: Column) -> list[Column]:
    """hour, day, month, day_of_week (Monday = 0) and is_weekend (Saturday, Sunday)."""
    dow = F.weekday(ts)
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.month(ts).alias("month"),
        dow.alias("day_of_week"),
        F.when(dow >= 5, 1).otherwise(0).alias("is_weekend"),
    ]


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``, microseconds included."""
    day_diff = F.datediff(later.cast("date"), earlier.cast("date")).cast("long")
    micros = (
        day_diff * 86_400_000_000
        + (F.hour(later) - F.hour(earlier)).cast("long") * MICROS_PER_HOUR
        + (micros_into_hour(later) - micros_into_hour(earlier))
    )
    return micros / F.lit(float(MICROS_PER_HOUR))
