"""Time series over rating times: sessions, running totals, rolling means.

Windows here never order all raw rows of a busy user or movie, because one
user or movie may hold a large share of all ratings. They run over rows
reduced per (movie, day), or over raw rows of one user and day, of one movie
with few ratings, or of one busy movie and 30 days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec, functions as F

from cinestat.functions import utc_day
from cinestat.operators import tasks_for
from cinestat.operators.skew import ROWS_PER_TASK


def daily_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Per (movie_id, UTC day): number and sum of ratings, rows with a rating
    and a time only; ``day_no`` is the day as days since 1970-01-01."""
    return (ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
                   .groupBy("movie_id", utc_day("rated_at").alias("day"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
                   .withColumn("day_no", F.unix_date("day")))


def movie_running_rating_count(ratings: DataFrame) -> DataFrame:
    """Per movie and day with ratings: that day's ratings, the running count
    up to and including the day, and the running mean rating."""
    w = Window.partitionBy("movie_id").orderBy("day_no").rowsBetween(Window.unboundedPreceding, 0)
    d = daily_movie_ratings(ratings)
    return d.select("movie_id", "day", F.col("n").alias("day_count"),
                    F.sum("n").over(w).alias("running_count"),
                    (F.sum("s").over(w) / F.sum("n").over(w)).alias("running_avg"))


MOVIE_RUNNING_RATING_COUNT_SQL = """
WITH d AS (SELECT movie_id, CAST(make_timestamp(rated_at * 1000000) AS DATE) AS day, count(*) AS n,
                  sum(rating) AS s
           FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, day, n AS day_count, sum(n) OVER w AS running_count, sum(s) OVER w / sum(n) OVER w AS running_avg
FROM d WINDOW w AS (PARTITION BY movie_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def movie_rolling_mean(ratings: DataFrame, days: int = 30) -> DataFrame:
    """Per movie and day with ratings: number and mean of the movie's
    ratings over the ``days`` days ending on that day, both ends included."""
    w = Window.partitionBy("movie_id").orderBy("day_no").rangeBetween(-(days - 1), 0)
    d = daily_movie_ratings(ratings)
    return d.select("movie_id", "day", F.sum("n").over(w).alias("window_count"),
                    (F.sum("s").over(w) / F.sum("n").over(w)).alias("window_avg"))


MOVIE_ROLLING_MEAN_30D_SQL = """
WITH d AS (SELECT movie_id, CAST(make_timestamp(rated_at * 1000000) AS DATE) AS day, count(*) AS n,
                  sum(rating) AS s
           FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, day, sum(n) OVER w AS window_count, sum(s) OVER w / sum(n) OVER w AS window_avg
FROM d WINDOW w AS (PARTITION BY movie_id ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""


def user_rating_sessions(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Each user's rating sessions: maximal runs of ratings in which each
    time is at most ``gap`` seconds after the previous one.

    Ratings are dealt out by user and stretch of ``48 * gap`` seconds (a day), so a
    very active user is spread over many tasks:

    1. a window inside each stretch cuts its ratings into sessions;
    2. a session that neither starts nor ends within ``gap`` of an end of its
       stretch is complete;
    3. the few others keep their movies and are joined to their neighbours by a
       window over each user's sessions of that kind.

    The result does not depend on the order in which rows arrive.
    """
    stretch = 48 * gap
    rows = (ratings.where(F.col("rated_at").isNotNull() & F.col("user_id").isNotNull())
                   .select("user_id", "movie_id", "rated_at", F.floor(F.col("rated_at") / stretch).alias("stretch"))
                   .repartition(tasks_for(ratings), "user_id", "stretch"))
    inside = Window.partitionBy("user_id", "stretch")
    sizes = [F.max("rated_at").alias("session_end"), F.count(F.lit(1)).alias("rating_count")]

    def near_an_end(first: str, last: str) -> Column:
        return ((F.col(first) - F.col("stretch") * stretch < gap)
                | ((F.col("stretch") + 1) * stretch - F.col(last) <= gap))

    def parts(of: DataFrame) -> GroupedData:
        return (_with_session_start(of, inside.orderBy("rated_at"), "rated_at", "rated_at", gap)
                .groupBy("user_id", "stretch", "session_start"))

    complete = (parts(rows).agg(*sizes, F.count_distinct("movie_id").alias("movie_count"))
                           .where(~near_an_end("session_start", "session_end")).drop("stretch"))
    maybe_cut = (rows.withColumn("__near", F.max(near_an_end("rated_at", "rated_at")).over(inside))
                     .where("__near").drop("__near"))
    cut = (parts(maybe_cut).agg(*sizes, F.collect_set("movie_id").alias("movies"))
                           .where(near_an_end("session_start", "session_end"))
                           .withColumnRenamed("session_start", "part_start"))
    joined = (_with_session_start(cut, Window.partitionBy("user_id").orderBy("part_start"), "part_start", "session_end", gap)
              .groupBy("user_id", "session_start")
              .agg(F.max("session_end").alias("session_end"), F.sum("rating_count").alias("rating_count"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("movies")))).cast("bigint").alias("movie_count")))
    return complete.select(*joined.columns).unionByName(joined)


def _with_session_start(rows: DataFrame, in_order: WindowSpec, start: str, end: str, gap: int) -> DataFrame:
    """``rows`` with the ``session_start`` of their run: a run ends where the next
    ``start`` is more than ``gap`` after the ``end`` before it."""
    before = F.lag(end).over(in_order)
    first = F.when(before.isNull() | (F.col(start) - before > gap), F.col(start))
    return (rows.withColumn("__first", first)
                .withColumn("session_start", F.last("__first", ignorenulls=True).over(
                    in_order.rowsBetween(Window.unboundedPreceding, 0)))
                .drop("__first"))


USER_RATING_SESSIONS_SQL = """
WITH r AS (SELECT user_id, movie_id, rated_at FROM ratings WHERE rated_at IS NOT NULL),
p AS (SELECT DISTINCT user_id, rated_at FROM r),
s AS (SELECT user_id, rated_at,
        CASE WHEN lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) IS NULL
               OR rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > 1800
             THEN 1 ELSE 0 END AS st FROM p),
g AS (SELECT user_id, rated_at, sum(st) OVER (PARTITION BY user_id ORDER BY rated_at) AS sid FROM s)
SELECT r.user_id, min(r.rated_at) AS session_start, max(r.rated_at) AS session_end, count(*) AS rating_count,
       count(DISTINCT r.movie_id) AS movie_count
FROM r JOIN g USING (user_id, rated_at) GROUP BY r.user_id, g.sid
"""


def rating_against_prior_mean(ratings: DataFrame, busy_from: int = ROWS_PER_TASK // 10) -> DataFrame:
    """Each rating with the number and mean of the movie's earlier ratings.

    Earlier means strictly smaller ``rated_at``. A window over each movie adds
    up the rows before. A movie with more than ``busy_from`` ratings would make its
    task larger than others: its window runs inside stretches of 30 days, and the
    counts and sums of earlier stretches are added.
    """
    rated = ratings.where("movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL")
    # At most one movie per busy_from ratings, so this stays small enough to send to every task.
    busy = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy_from)
    rows = (rated.join(F.broadcast(busy), "movie_id", "left")
                 .withColumn("stretch", F.when(F.col("n").isNotNull(), F.floor(F.col("rated_at") / (30 * 86400)))).drop("n"))
    just = Window.partitionBy("movie_id", "stretch").orderBy("rated_at").rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.select("*", F.count(F.lit(1)).over(just).alias("n"), F.sum("rating").over(just).alias("s"))
    past = Window.partitionBy("movie_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.where(F.col("stretch").isNotNull()).groupBy("movie_id", "stretch")
                   .agg(F.count(F.lit(1)).alias("stretch_n"), F.sum("rating").alias("stretch_s"))
                   .select("movie_id", "stretch", F.sum("stretch_n").over(past).alias("past_n"),
                           F.sum("stretch_s").over(past).alias("past_s")))
    prior_count = F.col("n") + F.coalesce("past_n", F.lit(0))
    prior_sum = F.coalesce("s", F.lit(0.0)) + F.coalesce("past_s", F.lit(0.0))
    return inside.join(carried, ["movie_id", "stretch"], "left").select(
        *ratings.columns, prior_count.alias("prior_count"),
        F.try_divide(prior_sum, prior_count.cast("double")).alias("prior_mean"))


RATING_AGAINST_PRIOR_MEAN_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*) OVER w AS prior_count, avg(rating) OVER w AS prior_mean
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
WINDOW w AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
