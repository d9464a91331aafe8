"""Merge of a feed of movies, genres and ratings into the catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinestat.operators.skew import salted_join
from cinestat.plans.feed_matches import feed_movies_in_catalogue

MAX_YEAR_GAP = 1             # further apart, movies of one title are remakes


def assign_movie_ids(feed_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """The id under which each feed movie is kept: feed_movie_id, movie_id,
    is_new. Listed ids stay; others take the id of the listed movie of the same
    title whose year is nearest, at most ``MAX_YEAR_GAP`` apart (then the lowest
    id), or keep their own as new movies."""
    listed = movies.select(F.col("movie_id").alias("feed_movie_id")).distinct().withColumn("listed", F.lit(True))
    match = F.when(F.col("year_gap") <= MAX_YEAR_GAP, F.struct("year_gap", "movie_id"))
    found = feed_movies_in_catalogue(feed_movies, movies).groupBy("feed_movie_id").agg(F.min(match).alias("match"))
    known = F.when(F.col("listed"), F.col("feed_movie_id")).otherwise(F.col("match.movie_id"))
    return found.join(listed, "feed_movie_id", "left").select(
        "feed_movie_id", F.coalesce(known, "feed_movie_id").alias("movie_id"), known.isNull().alias("is_new"))


def merge_feed(feed: dict[str, DataFrame], tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """The tables movies, movie_genres and ratings with all their rows, each
    distinct record of a new movie, and each distinct pair and rating of the
    feed, under its movie's id, that the old table lacks."""
    new = ids.where("is_new").select(F.col("feed_movie_id").alias("movie_id"))
    moved = ids.select(F.col("feed_movie_id").alias("movie_id"), F.col("movie_id").alias("kept_id"))
    merged = {"movies": tables["movies"].unionByName(feed["movies"].join(new, "movie_id", "left_semi").distinct())}
    for name, spread in (("movie_genres", "genre"), ("ratings", "user_id")):
        renamed = (salted_join(feed[name], moved, "movie_id", [spread], how="left")
                   .withColumn("movie_id", F.coalesce("kept_id", "movie_id")).select(*tables[name].columns))
        merged[name] = tables[name].unionByName(renamed.subtract(tables[name]))
    return merged


def feed_merge_report(feed: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """``ids`` with the number of distinct feed ratings of each feed movie."""
    counts = (feed["ratings"].distinct().groupBy(F.col("movie_id").alias("feed_movie_id"))
              .agg(F.count(F.lit(1)).alias("rating_count")))
    return ids.join(counts, "feed_movie_id", "left").select(
        "feed_movie_id", "movie_id", "is_new", F.coalesce("rating_count", F.lit(0)).alias("rating_count"))
