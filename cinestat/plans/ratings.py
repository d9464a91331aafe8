"""Analyses of the ratings fact table alone.

Every aggregation here groups by a key and runs partially in each map task
before the shuffle, so a movie or user holding a large share of all rows is
collapsed to one row per task and cannot skew a reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pyspark.sql import types as T

from cinestat.functions import on_half_star_scale, utc_day, utc_month

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]

# Table of latest ratings per (user, movie); rating is NULL for pairs that
# have rows but no complete rating yet.
RATING_STATE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
    T.StructField("versions", T.LongType()),
])


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull())


def _rated_timed(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())


def movie_mean_rating(ratings: DataFrame) -> DataFrame:
    """Per rated movie: mean rating, number of ratings and of distinct raters."""
    return _rated(ratings).groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("rating_count"),
        F.count_distinct("user_id").alias("user_count"))


MOVIE_MEAN_RATING_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count, count(DISTINCT user_id) AS user_count
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def user_mean_rating(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per user: mean rating, number of ratings, and whether the mean is
    strictly above ``threshold``."""
    return (_rated(ratings).groupBy("user_id")
            .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rating_count"))
            .withColumn("above_3", F.col("avg_rating") > F.lit(threshold)))


USER_MEAN_RATING_SQL = """
SELECT user_id, avg(rating) AS avg_rating, count(*) AS rating_count, avg(rating) > 3.0 AS above_3
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def ratings_profile(ratings: DataFrame) -> DataFrame:
    """One-row profile: sizes, distinct rows and keys, missing and off-scale
    values, and the time range.

    Rows are first collapsed to distinct rows with their multiplicity, so
    every later count works on the reduced table.
    """
    d = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return d.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.coalesce(F.sum(F.when(F.col("rating").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rating"),
        F.coalesce(F.sum(F.when(F.col("rated_at").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rated_at"),
        F.coalesce(F.sum(F.when(F.col("rating").isNotNull() & ~on_half_star_scale("rating"), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("off_scale"),
        F.min("rated_at").alias("min_rated_at"),
        F.max("rated_at").alias("max_rated_at"))


RATINGS_PROFILE_SQL = """
SELECT count(*) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS distinct_rows,
  count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
  count(*) FILTER (WHERE rating IS NULL) AS null_rating,
  count(*) FILTER (WHERE rated_at IS NULL) AS null_rated_at,
  count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)) AS off_scale,
  min(rated_at) AS min_rated_at, max(rated_at) AS max_rated_at
FROM ratings
"""


def repeated_rating_rows(ratings: DataFrame) -> DataFrame:
    """Distinct rating rows occurring at least twice, with their copies."""
    return (ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                   .where(F.col("copies") >= 2))


REPEATED_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS copies FROM ratings
GROUP BY user_id, movie_id, rating, rated_at HAVING count(*) >= 2
"""


def sorted_export_order() -> list[Column]:
    """User descending, rating and time descending with NULLs last, then
    movie ascending."""
    return [F.desc("user_id"), F.desc_nulls_last("rating"),
            F.desc_nulls_last("rated_at"), F.asc("movie_id")]


def ratings_sorted(ratings: DataFrame) -> DataFrame:
    """All ratings in one global order: user descending, rating descending,
    newest first (NULLs last), then movie ascending.

    Spark samples the keys and range-partitions the rows, so every task
    sorts one contiguous key range and partition i precedes partition i+1.
    """
    return ratings.select(*RATING_COLUMNS).orderBy(*sorted_export_order())


RATINGS_SORTED_EXPORT_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
ORDER BY user_id DESC, rating DESC NULLS LAST, rated_at DESC NULLS LAST, movie_id
"""


def _latest_key():
    return F.when(F.col("rating").isNotNull() & F.col("rated_at").isNotNull(),
                  F.struct(F.col("rated_at").alias("t"), F.col("rating").alias("r")))


def _collapse(pairs: DataFrame, versions: Column) -> DataFrame:
    agg = pairs.groupBy("user_id", "movie_id").agg(
        F.max(_latest_key()).alias("latest"), versions.alias("versions"))
    return agg.select("user_id", "movie_id", F.col("latest.r").alias("rating"),
                      F.col("latest.t").alias("rated_at"), F.col("versions").cast("bigint"))


def rating_state(ratings: DataFrame) -> DataFrame:
    """Per (user, movie) pair: the latest candidate rating and the row count.

    Candidates have a rating and a time; the greatest time wins and equal
    times go to the greater rating. ``versions`` counts every row of the
    pair, NULLs and repeats included. Pairs without a candidate are kept
    with a NULL rating so that later batches can still add to their count.
    """
    return _collapse(ratings, F.count(F.lit(1)))


def upsert_rating_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a batch of raw rating rows into a rating state table.

    A pair's newer candidate replaces the stored one (equal times: the
    greater rating), versions add up, and pairs present on one side only
    pass through. Applying batches one after another gives the same table
    as one pass over all rows, whatever the batch boundaries or the order
    in which rows arrive.
    """
    both = state.select("user_id", "movie_id", "rating", "rated_at", "versions") \
                .unionByName(rating_state(updates))
    return _collapse(both, F.sum("versions"))


def current_user_ratings(state: DataFrame) -> DataFrame:
    """The pairs of a rating state table that have a candidate rating."""
    return state.where(F.col("rating").isNotNull())


CURRENT_USER_RATINGS_SQL = """
WITH c AS (
  SELECT user_id, movie_id, rating, rated_at, row_number() OVER (PARTITION BY user_id, movie_id
         ORDER BY rated_at DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
), v AS (SELECT user_id, movie_id, count(*) AS versions FROM ratings GROUP BY user_id, movie_id)
SELECT c.user_id, c.movie_id, c.rating, c.rated_at, v.versions FROM c JOIN v USING (user_id, movie_id)
WHERE rn = 1
"""


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """How often each stored rating value occurs and its share of all
    non-NULL ratings. The share is taken over the small per-value result."""
    counts = _rated(ratings).groupBy("rating").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select("rating", "row_count",
                         (F.col("row_count") / total).alias("share")).orderBy("rating")


RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month: ratings, active users, rated movies, mean."""
    return (_rated_timed(ratings).groupBy(utc_month("rated_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("rating_count"),
                 F.count_distinct("user_id").alias("user_count"),
                 F.count_distinct("movie_id").alias("movie_count"),
                 F.avg("rating").alias("avg_rating"))
            .orderBy("month"))


MONTHLY_RATING_ACTIVITY_SQL = """
SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month, count(*) AS rating_count,
  count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count, avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def movie_rating_timeline(ratings: DataFrame) -> DataFrame:
    """Per rated movie: first and last rating time, ratings, active UTC days."""
    return (_rated_timed(ratings).groupBy("movie_id")
            .agg(F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at"),
                 F.count(F.lit(1)).alias("rating_count"),
                 F.count_distinct(utc_day("rated_at")).alias("active_days")))


MOVIE_RATING_TIMELINE_SQL = """
SELECT movie_id, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at, count(*) AS rating_count,
  count(DISTINCT floor(rated_at / 86400)) AS active_days
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY movie_id
"""
