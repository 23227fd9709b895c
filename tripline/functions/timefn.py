"""Wall-clock time helpers on ``timestamp_ntz`` columns.

All of them are zone-free: they go through ``date`` or field extraction,
never through the session time zone, so a daylight-saving gap can not shift
a trip into another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline import config

# Text layout of staged and pre-2011 timestamps.
TEXT_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

EPOCH = "1970-01-01"


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from 'yyyy-MM-dd HH:mm:ss' text."""
    return F.lit(text).cast("timestamp_ntz")


def as_column(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def whole_seconds(ts) -> Column:
    """Drop the fraction of a second."""
    ts = as_column(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), F.second(ts))


def parse_text_timestamp(text) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to ``timestamp_ntz``; any other text gives NULL."""
    text = as_column(text)
    return F.when(text.rlike(TEXT_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def day_start(ts) -> Column:
    """Floor to midnight, as ``timestamp_ntz``."""
    return as_column(ts).cast("date").cast("timestamp_ntz")


def chunk_start(ts, width_days: int = config.CHUNK_DAYS) -> Column:
    """Floor to a chunk of ``width_days`` days counted from 1970-01-01."""
    days = F.datediff(as_column(ts).cast("date"), F.lit(EPOCH).cast("date"))
    floored = days - F.pmod(days, F.lit(width_days))
    return F.date_add(F.lit(EPOCH).cast("date"), floored).cast("timestamp_ntz")


def week_start(day) -> Column:
    """Monday midnight of the week holding ``day``."""
    d = as_column(day).cast("date")
    # dayofweek: Sunday = 1 ... Saturday = 7; days since Monday = (dow + 5) % 7
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7))).cast("timestamp_ntz")


def month_start(day) -> Column:
    return F.trunc(as_column(day).cast("date"), "month").cast("timestamp_ntz")
