"""Default parameters derived from the data.

Jobs such as a one-day scan need a day or an as-of time. When the caller
gives none, the job picks a representative one from the tables themselves:
the daily table holding the most cells (ties to the earliest), its noon as
the as-of time. Each is one small aggregate whose single value reaches the
driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def busiest_day(cells: DataFrame) -> str:
    """The dt holding the most cells; ties go to the smallest dt."""
    row = (cells.groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("dt").asc()).first())
    if row is None:
        raise ValueError("the cell store is empty")
    return row["dt"]


def day_start(day: str) -> int:
    """Epoch ms of 00:00 UTC of a 'yyyyMMdd' day."""
    d = _dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=_dt.timezone.utc)
    return int(d.timestamp() * 1000)


def day_of(ms: int) -> str:
    """UTC 'yyyyMMdd' of epoch ms."""
    return _dt.datetime.fromtimestamp(ms / 1000, tz=_dt.timezone.utc).strftime("%Y%m%d")


def previous_day(day: str) -> str:
    return day_of(day_start(day) - DAY_MS)


def days_between(first_ms: int, last_ms: int) -> list[str]:
    """Every UTC day touched by the closed range [first_ms, last_ms]."""
    days, t = [], day_start(day_of(first_ms))
    while t <= last_ms:
        days.append(day_of(t))
        t += DAY_MS
    return days


def noon(day: str) -> int:
    return day_start(day) + 12 * HOUR_MS
