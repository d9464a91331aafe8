"""Ratings stored by month and movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinestat.functions import utc_month

BUCKETS = 16


def write_ratings_by_month(ratings: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Store ``ratings`` at ``path`` as the catalogue table ``table``, with a
    partition per UTC month (NULL without a time) and bucketed by movie.

    Reading one month opens that month's files only, and joins or aggregations
    by movie need no shuffle of the ratings. Rows are dealt out as they are
    stored, so each month and bucket is one file.
    """
    (ratings.withColumn("month", utc_month("rated_at"))
            .repartition("month", F.pmod(F.hash("movie_id"), F.lit(buckets)))
            .write.partitionBy("month").bucketBy(buckets, "movie_id").sortBy("movie_id")
            .option("path", path).saveAsTable(table))
    return ratings.sparkSession.table(table)


def month_report(stored: DataFrame) -> DataFrame:
    """Rows and movies of every month."""
    per_movie = stored.groupBy("month", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    return per_movie.groupBy("month").agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("movie_count"))


RATINGS_BUCKETED_BY_MONTH_SQL = """
SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month, count(*) AS row_count, count(DISTINCT movie_id) AS movie_count
FROM ratings GROUP BY 1
"""
