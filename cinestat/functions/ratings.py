"""Rating value expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The valid star values: 0.5 to 5.0 in steps of one half.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def on_half_star_scale(rating: Column | str) -> Column:
    """True when the rating is one of 0.5, 1.0, ..., 5.0."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return r.isin(HALF_STARS)
