"""Column functions against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt

from cinestat.functions import (
    on_half_star_scale, period_label, publish_year, utc_day,
    utc_hour_start, utc_month,
)

# Inputs made up for the tests, including odd white space characters.
TEXTS = [None, "", " ", " a  b ", "a　b​c", " x y ", "tab\tsep\nline",
         "\x1cfile\x1dgroup\x1e", "punctuation, stays!", "\u0085next", " ", "日本語 テキスト"]
DATES = ["2000-01-01T00:00:00.000+02:00", "1999-12-31T23:00:00.000-05:00", "2001-02-29T00:00",
         "2004-02-29T00:00", "TBA", "", "0", "unknown", None, "2000-1-01T00", "12345-01-01",
         "2019-12-31"]


def py_words(t):
    return None if t is None else len(t.split())


def py_year(t):
    if t is None or len(t) < 10:
        return None
    head = t[:10]
    if not (head[:4].isdigit() and head[4] == "-" and head[5:7].isdigit() and head[7] == "-"
            and head[8:10].isdigit()):
        return None
    try:
        return dt.date(int(head[:4]), int(head[5:7]), int(head[8:10])).year
    except ValueError:
        return None


def test_publish_year_reads_the_date_as_written(spark):
    df = spark.createDataFrame([(d,) for d in DATES], "d string")
    got = [r[0] for r in df.select(publish_year("d")).collect()]
    assert got == [py_year(d) for d in DATES]


def test_period_label(spark):
    years = [1995, 1999, 2000, 2004, 2005, 2019, 2020, 1915]
    df = spark.createDataFrame([(y,) for y in years], "y int")
    got = [r[0] for r in df.select(period_label("y")).collect()]
    want = []
    for y in years:
        a = 2000 + 5 * ((y - 2000) // 5)
        want.append(f"{a:04d}-{a + 4:04d}")
    assert got == want


def test_half_star_scale(spark):
    values = [0.5, 1.0, 4.5, 5.0, 0.0, 4.25, 5.5, 10.0, -1.0]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    got = [r[0] for r in df.select(on_half_star_scale("r")).collect()]
    assert got == [v in {x / 2 for x in range(1, 11)} for v in values]


def test_utc_buckets_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        secs = [0, 86399, 86400, 1262304000, 1577836799, -1]
        df = spark.createDataFrame([(s,) for s in secs], "s long")
        got = df.select(utc_day("s").alias("d"), utc_month("s").alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for s, r in zip(secs, got):
        when = dt.datetime.fromtimestamp(s, dt.timezone.utc)
        assert r.d == when.date()
        assert r.m == when.strftime("%Y-%m")


def test_utc_hour_start(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(7200 + 59,), (1400000000,), (-1,)], "s long")
        got = [r[0] for r in df.select(utc_hour_start("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(1970, 1, 1, 2), dt.datetime(2014, 5, 13, 16), dt.datetime(1969, 12, 31, 23)]
