"""Time columns.

The proxy writes times as epoch milliseconds in text. A time counts only when
its text is an optional '-' followed by ASCII digits and fits in 64 bits; any
other text (blank, '-', '1.7745e12', a date) reads as null. Spark's own cast
would trim blanks and accept more shapes, so every parse goes through a regex
guard first.

All formatting is UTC and independent of the session time zone: text is
built from the day number and the millisecond of the day, never by
formatting a timestamp (which Spark renders through the session zone).
Calendar shifts convert between TIMESTAMP_NTZ wall times explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"\A-?[0-9]+\z"
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
DAY_MS = 86_400_000

# Epoch milliseconds of 0001-01-01 and of the last millisecond of 9999-12-31:
# the range in which a time can be written as a four-digit-year date.
MIN_FORMATTABLE_MS = -62_135_596_800_000
MAX_FORMATTABLE_MS = 253_402_300_799_999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(c) -> Column:
    """Text -> bigint when it is an optional '-' and digits within 64 bits."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("bigint"))


def strict_int(c) -> Column:
    """Text -> int when it is an optional '-' and digits within 32 bits."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def _formattable(ms: Column) -> Column:
    return ms.between(F.lit(MIN_FORMATTABLE_MS), F.lit(MAX_FORMATTABLE_MS))


def ms_to_utc(ms) -> Column:
    """Epoch ms -> TIMESTAMP_NTZ holding the UTC wall-clock time."""
    ms = _col(ms)
    return F.when(_formattable(ms), F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ)))


def utc_to_ms(ntz) -> Column:
    """TIMESTAMP_NTZ read as UTC wall-clock time -> epoch ms."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), _col(ntz))


def _utc_fields(ms: Column):
    """(year, month, day, hour, minute, second, milli) of epoch ms in UTC.

    Computed from the day number and the millisecond of the day, with no
    timestamp conversion, so the session time zone (and its daylight-saving
    gaps) never enters.
    """
    tod = F.pmod(ms, F.lit(DAY_MS))
    date = F.date_from_unix_date(((ms - tod) / F.lit(DAY_MS)).cast("int"))
    return (F.year(date), F.month(date), F.dayofmonth(date),
            F.floor(tod / 3_600_000), F.pmod(F.floor(tod / 60_000), 60), F.pmod(F.floor(tod / 1000), 60),
            F.pmod(tod, 1000))


def _utc_text(ms, pattern: str, n_fields: int) -> Column:
    ms = _col(ms)
    return F.when(_formattable(ms), F.format_string(pattern, *_utc_fields(ms)[:n_fields]))


def format_call_time(ms) -> Column:
    """Epoch ms floored to whole seconds, as 'yyyy-MM-dd HH:mm:ss' UTC."""
    return _utc_text(ms, "%04d-%02d-%02d %02d:%02d:%02d", 6)


def format_write_time(ms) -> Column:
    """Epoch ms as 'yyyy-MM-dd HH:mm:ss:SSS' UTC (colon before the ms)."""
    return _utc_text(ms, "%04d-%02d-%02d %02d:%02d:%02d:%03d", 7)


def day_key(ms) -> Column:
    """UTC day of an epoch ms value as 'yyyyMMdd'."""
    return _utc_text(ms, "%04d%02d%02d", 3)


def day_start_ms(ms) -> Column:
    """Epoch ms of 00:00:00.000 UTC of the value's day."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(DAY_MS))


_LOG_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}\z"


def parse_log_time(text) -> Column:
    """Strictly parse 'yyyy-MM-dd HH:mm:ss:SSS' (UTC) to epoch ms.

    The text must have exactly that shape and name a real calendar date and a
    real time of day (hour below 24, minute and second below 60); anything
    else, such as a one-digit millisecond field, a 'T' separator or 30
    February, gives null.
    """
    t = _col(text)
    date = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    hh = F.substring(t, 12, 2).cast("int")
    mi = F.substring(t, 15, 2).cast("int")
    ss = F.substring(t, 18, 2).cast("int")
    fff = F.substring(t, 21, 3).cast("int")
    ok = t.rlike(_LOG_TIME_SHAPE) & date.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    ms = (F.unix_date(date).cast("bigint") * F.lit(DAY_MS) + hh * 3_600_000
          + mi * 60_000 + ss * 1000 + fff)
    return F.when(ok, ms)


_UNIT_MS = {"hour": 3_600_000, "minute": 60_000}


def shift_ms(ms, unit: str, n: int, zone: str = "UTC") -> Column:
    """Shift epoch ms by n calendar units in a time zone.

    Months keep the local day, clamped to the month's last day; days keep the
    local clock time across daylight-saving changes; hours and minutes add
    exact elapsed time.
    """
    ms = _col(ms)
    unit = unit.lower()
    if unit in _UNIT_MS:
        return ms + F.lit(int(n) * _UNIT_MS[unit])
    if unit not in ("month", "day"):
        raise ValueError(f"unit must be month, day, hour or minute, not {unit!r}")
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), ms_to_utc(ms))
    shifted = F.timestamp_add(unit.upper(), F.lit(int(n)), local)
    return utc_to_ms(F.convert_timezone(F.lit(zone), F.lit("UTC"), shifted))
