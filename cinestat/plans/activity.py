"""Rating activity patterns: when users rate and how active they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cinestat.functions import utc_day


def weekly_rating_rhythm(ratings: DataFrame) -> DataFrame:
    """Ratings and mean rating per UTC weekday (1 = Monday .. 7 = Sunday)
    and hour of day, rows with a rating and a time only."""
    rated = ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    weekday = (F.weekday(utc_day("rated_at")) + 1).alias("weekday")
    hour = (F.pmod(F.col("rated_at"), F.lit(86400)) / 3600).cast("int").alias("hour")
    return (rated.groupBy(weekday, hour)
                 .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"))
                 .orderBy("weekday", "hour"))


WEEKLY_RATING_RHYTHM_SQL = """
SELECT CAST(isodow(CAST(make_timestamp(rated_at * 1000000) AS DATE)) AS INTEGER) AS weekday,
       CAST((rated_at % 86400 + 86400) % 86400 // 3600 AS INTEGER) AS hour,
       count(*) AS rating_count, avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def _two_to(k):
    """2^k as an exact BIGINT (powers of two are exact doubles)."""
    return F.pow(F.lit(2.0), k).cast("bigint")


def _power_of_two_floor(n):
    """The k with 2^k <= n < 2^(k+1), exactly, for n >= 1: the logarithm
    may land one off at exact powers of two, so the guess is corrected."""
    guess = F.floor(F.log2(n)).cast("int")
    return (F.when(_two_to(guess + 1) <= n, guess + 1)
             .when(_two_to(guess) > n, guess - 1)
             .otherwise(guess))


def user_activity_histogram(ratings: DataFrame) -> DataFrame:
    """How many users rated 1, 2-3, 4-7, 8-15, ... times (non-NULL ratings),
    and how many ratings they gave: columns min_ratings, max_ratings, users,
    ratings. Shows how heavy-tailed rating activity is."""
    per_user = (ratings.where(F.col("rating").isNotNull()).groupBy("user_id")
                       .agg(F.count(F.lit(1)).alias("n")))
    k = _power_of_two_floor(F.col("n"))
    return (per_user.groupBy(k.alias("k"))
                    .agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("ratings"))
                    .select(_two_to(F.col("k")).alias("min_ratings"),
                            (_two_to(F.col("k") + 1) - 1).alias("max_ratings"),
                            "users", "ratings")
                    .orderBy("min_ratings"))


USER_ACTIVITY_HISTOGRAM_SQL = """
WITH u AS (SELECT user_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY user_id),
k AS (SELECT n, CAST(floor(log2(n)) AS INTEGER) AS g FROM u),
b AS (SELECT n, CASE WHEN (CAST(1 AS BIGINT) << (g + 1)) <= n THEN g + 1
                     WHEN (CAST(1 AS BIGINT) << g) > n THEN g - 1 ELSE g END AS k FROM k)
SELECT CAST(1 AS BIGINT) << k AS min_ratings, (CAST(1 AS BIGINT) << (k + 1)) - 1 AS max_ratings,
       count(*) AS users, sum(n) AS ratings
FROM b GROUP BY k ORDER BY 1
"""


def rater_retention_by_cohort(ratings: DataFrame) -> DataFrame:
    """Of the users whose first rating fell in one month (the cohort), how
    many rated again in each later month: cohort ('YYYY-MM'), months_since,
    cohort_size, active_users, retention_pct.

    Rows without a rating or a time are ignored. A user is reduced to the
    set of months they rated in before anything is shuffled.
    """
    day = utc_day("rated_at")
    month = F.year(day) * 12 + F.month(day) - 1
    users = (ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
                    .groupBy("user_id").agg(F.collect_set(month).alias("months")))
    active = (users.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
                   .groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_users")))
    # Every user of a cohort rated in its first month.
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("active_users"))).over(Window.partitionBy("first"))
    return (active.withColumn("cohort_size", size)
                  .select(F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
                          (F.col("month") - F.col("first")).alias("months_since"), "cohort_size", "active_users",
                          (F.lit(100.0) * F.col("active_users") / F.col("cohort_size")).alias("retention_pct"))
                  .orderBy("cohort", "months_since"))


RATER_RETENTION_BY_COHORT_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(rated_at * 1000000)) AS month
           FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS first FROM m GROUP BY user_id),
s AS (SELECT first, count(*) AS cohort_size FROM c GROUP BY first),
a AS (SELECT first, month, count(*) AS active_users
      FROM m JOIN c ON m.user_id IS NOT DISTINCT FROM c.user_id GROUP BY first, month)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
       cohort_size, active_users, 100.0 * active_users / cohort_size AS retention_pct
FROM a JOIN s USING (first) ORDER BY 1, 2
"""
