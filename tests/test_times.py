"""Time parsing, formatting and calendar shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callscope.functions.times import (day_key, day_start_ms, format_call_time, format_write_time,
                                       parse_log_time, shift_ms)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


def ms(y, mo, d, h=0, mi=0, tz=dt.timezone.utc):
    return int(dt.datetime(y, mo, d, h, mi, tzinfo=tz).timestamp() * 1000)


def test_parse_strict(spark):
    assert one(spark, parse_log_time("v"), "2024-01-01 00:00:01:234") == 1704067201234
    assert one(spark, parse_log_time("v"), "2026-03-01 00:00:01:234") == 1772323201234
    for bad in ["2024-02-30 00:00:00:000", "2026-03-01 00:00:01:5", "2026-03-01T00:00:01:234",
                "2026-03-01 24:00:00:000", "2026-03-01 00:60:00:000", " 2026-03-01 00:00:01:234", None]:
        assert one(spark, parse_log_time("v"), bad) is None, bad


def test_format_floors_and_zone_free(spark):
    assert one(spark, format_call_time("v"), 999, "v bigint") == "1970-01-01 00:00:00"
    assert one(spark, format_call_time("v"), -1, "v bigint") == "1969-12-31 23:59:59"
    assert one(spark, format_write_time("v"), 1772323201234, "v bigint") == "2026-03-01 00:00:01:234"
    assert one(spark, day_key("v"), 1772323201234, "v bigint") == "20260301"
    assert one(spark, day_start_ms("v"), 1772323201234, "v bigint") == 1772323200000
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, format_call_time("v"), 1772323201234, "v bigint") == "2026-03-01 00:00:01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_month_shift_clamps(spark):
    assert one(spark, shift_ms("v", "month", 1), ms(2024, 1, 31, 10), "v bigint") == ms(2024, 2, 29, 10)
    assert one(spark, shift_ms("v", "month", 1), ms(2024, 2, 29, 10), "v bigint") == ms(2024, 3, 29, 10)
    assert one(spark, shift_ms("v", "month", -1), ms(2024, 3, 31, 10), "v bigint") == ms(2024, 2, 29, 10)


def test_day_keeps_local_clock_across_dst(spark):
    from zoneinfo import ZoneInfo
    ny = ZoneInfo("America/New_York")
    start = ms(2024, 3, 9, 12, tz=ny)
    assert one(spark, shift_ms("v", "day", 1, "America/New_York"), start, "v bigint") == ms(2024, 3, 10, 12, tz=ny)
    assert one(spark, shift_ms("v", "hour", 24, "America/New_York"), start, "v bigint") == ms(2024, 3, 10, 13, tz=ny)
    assert one(spark, shift_ms("v", "minute", 1440), start, "v bigint") == ms(2024, 3, 10, 13, tz=ny)


def test_shift_rejects_unknown_unit(spark):
    import pytest
    with pytest.raises(ValueError):
        shift_ms(F.col("v"), "week", 1)


def test_formatting_ignores_session_daylight_saving_gap(spark):
    # 2026-03-08 02:22:40 UTC is a wall time that does not exist in New York.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        v = 1772936560755
        assert one(spark, format_call_time("v"), v, "v bigint") == "2026-03-08 02:22:40"
        assert one(spark, format_write_time("v"), v, "v bigint") == "2026-03-08 02:22:40:755"
        assert one(spark, day_key("v"), v, "v bigint") == "20260308"
        assert one(spark, format_call_time("v"), -1, "v bigint") == "1969-12-31 23:59:59"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_shifts_ignore_session_zone(spark):
    from zoneinfo import ZoneInfo
    ny = ZoneInfo("America/New_York")
    for session_zone in ("America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            assert one(spark, shift_ms("v", "month", 1), ms(2024, 1, 31, 10), "v bigint") == ms(2024, 2, 29, 10)
            start = ms(2024, 3, 9, 12, tz=ny)
            assert (one(spark, shift_ms("v", "day", 1, "America/New_York"), start, "v bigint")
                    == ms(2024, 3, 10, 12, tz=ny))
            # 2026-03-08 02:30 UTC, a wall time missing in the New York session zone.
            gap = ms(2026, 3, 8, 2, 30)
            assert one(spark, shift_ms("v", "day", 1), gap, "v bigint") == ms(2026, 3, 9, 2, 30)
            assert one(spark, parse_log_time("v"), "2026-03-08 02:30:00:000") == gap
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
