"""Date and time expressions.

Release dates arrive as text such as ``2000-01-01T00:00:00.000+02:00``. Only
the calendar date as written matters: converting the whole text to a
timestamp would move New Year releases into the previous year in any time
zone west of the offset, so the offset and time of day are ignored.
Rating times are epoch seconds and are bucketed in UTC with plain integer
arithmetic, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def publish_date_value(publish_date: Column | str) -> Column:
    """The first ten characters as a DATE when they form a valid YYYY-MM-DD
    calendar date, else NULL."""
    text = F.substring(F.col(publish_date) if isinstance(publish_date, str)
                       else publish_date, 1, 10)
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def publish_year(publish_date: Column | str) -> Column:
    """Calendar year of the release date as written, NULL when unreadable."""
    return F.year(publish_date_value(publish_date))


def period_label(year: Column | str, origin: int = 2000, width: int = 5) -> Column:
    """Label ``'A-B'`` of the ``width``-year period holding ``year``.

    Periods are aligned on ``origin``: with the defaults 2004 falls in
    ``'2000-2004'`` and 1999 in ``'1995-1999'``. Years are written with four
    digits.
    """
    y = F.col(year) if isinstance(year, str) else year
    start = F.lit(origin) + F.lit(width) * F.floor((y - F.lit(origin)) / F.lit(width))
    start = start.cast("int")
    end = start + F.lit(width - 1)
    return F.concat(F.lpad(start.cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(end.cast("string"), 4, "0"))


def utc_day(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of a time given in epoch seconds."""
    s = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))


def utc_month(epoch_seconds: Column | str) -> Column:
    """``'YYYY-MM'`` of a time given in epoch seconds, in UTC."""
    return F.date_format(utc_day(epoch_seconds), "yyyy-MM")


def utc_hour_start(epoch_seconds: Column | str) -> Column:
    """The instant at which the UTC hour of a time began."""
    s = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))
