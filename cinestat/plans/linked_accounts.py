"""Accounts that rate the same movies at the same moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def co_raters(ratings: DataFrame, seconds: int = 60, min_movies: int = 3) -> DataFrame:
    """Pairs of users who rated ``min_movies`` or more of the same movies at
    most ``seconds`` apart: user_a < user_b and movie_count.

    Time is cut into bins of ``seconds``. Two such ratings lie in the same bin
    or in neighbouring ones, so the earlier is looked up in its own bin and the
    next, and only users of one movie and bin ever meet. A busy bin is spread
    over several tasks by adaptive execution.
    """
    rows = (ratings.where(F.col("rated_at").isNotNull()).select("user_id", "movie_id", "rated_at").distinct()
                   .withColumn("bin", F.floor(F.col("rated_at") / seconds)))
    earlier = rows.select(F.col("user_id").alias("first_user"), "movie_id", F.col("rated_at").alias("first_at"),
                          F.explode(F.array(F.col("bin"), F.col("bin") + 1)).alias("bin"))
    together = earlier.join(rows, ["movie_id", "bin"]).where(
        (F.col("rated_at") - F.col("first_at")).between(0, seconds) & (F.col("user_id") != F.col("first_user")))
    return (together.groupBy(F.least("first_user", "user_id").alias("user_a"), F.greatest("first_user", "user_id").alias("user_b"))
                    .agg(F.count_distinct("movie_id").alias("movie_count")).where(F.col("movie_count") >= min_movies))


CO_RATERS_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id, rated_at FROM festival_ratings WHERE rated_at IS NOT NULL)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT a.movie_id) AS movie_count
FROM r a JOIN r b ON a.movie_id = b.movie_id AND a.user_id < b.user_id AND abs(a.rated_at - b.rated_at) <= 60
GROUP BY ALL HAVING count(DISTINCT a.movie_id) >= 3
"""
