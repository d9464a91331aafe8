"""Reusable Column expressions, all built from Spark built-ins.

Nothing here evaluates Python per row: each function returns a ``Column``
that Catalyst folds into whole-stage generated code.
"""

from cinestat.functions.dates import (
    publish_date_value, publish_year, utc_day, utc_hour_start, utc_month,
    period_label,
)
from cinestat.functions.ratings import on_half_star_scale

__all__ = [
    "publish_date_value", "publish_year", "utc_day", "utc_hour_start",
    "utc_month", "period_label",
     "on_half_star_scale",
]
