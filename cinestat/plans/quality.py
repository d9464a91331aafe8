"""Data quality checks: orphans, unrated movies and quarantine rules.

Checks against the catalogue use the distinct set of catalogued movie ids,
so a movie listed twice can never duplicate a fact row. Rating checks join
salted, so a movie holding a large share of all ratings is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinestat.functions import on_half_star_scale, publish_date_value
from cinestat.operators import salted_join
from cinestat.plans.catalogue import MOVIE_COLUMNS
from cinestat.plans.ratings import RATING_COLUMNS


def _catalogued_ids(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id").distinct()


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose movie_id is not in the catalogue, every row kept."""
    return salted_join(ratings, _catalogued_ids(movies), "movie_id", ["user_id", "rated_at"],
                       how="left_anti").select(*RATING_COLUMNS)


ORPHAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies)
"""


def orphan_genre_pairs(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct bridge pairs whose movie is not catalogued, with the number
    of bridge rows holding each pair."""
    return (genres.groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("occurrences"))
                  .join(_catalogued_ids(movies), "movie_id", "left_anti")
                  .select("movie_id", "genre", "occurrences"))


ORPHAN_GENRE_PAIRS_SQL = """
SELECT movie_id, genre, count(*) AS occurrences FROM movie_genres
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id, genre
"""


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogued movie ids without any non-NULL rating, with their number
    of listings. Ratings are reduced to their distinct rated movie ids
    (map-side) before the anti join."""
    rated = ratings.where(F.col("rating").isNotNull()).select("movie_id").distinct()
    return (movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("listings"))
                  .join(rated, "movie_id", "left_anti"))


UNRATED_MOVIES_SQL = """
SELECT movie_id, count(*) AS listings FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL)
GROUP BY movie_id
"""


def flag_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with ``reason``: the first rule it breaks, or NULL.

    Rules in order: 'null_rating', 'off_scale' (not 0.5, 1.0, ..., 5.0),
    'null_time', 'unknown_movie' (movie_id in no movies row). Repeated rows
    and re-ratings are not flagged.
    """
    known = _catalogued_ids(movies).withColumn("__known", F.lit(True))
    joined = salted_join(ratings, known, "movie_id", ["user_id", "rated_at"], how="left")
    reason = (F.when(F.col("rating").isNull(), F.lit("null_rating"))
               .when(~on_half_star_scale("rating"), F.lit("off_scale"))
               .when(F.col("rated_at").isNull(), F.lit("null_time"))
               .when(F.col("__known").isNull(), F.lit("unknown_movie")))
    return joined.select(*RATING_COLUMNS, reason.alias("reason"))


def quarantine_bad_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The flagged rating rows with their reason."""
    return flag_ratings(ratings, movies).where(F.col("reason").isNotNull())


QUARANTINE_BAD_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, CASE
  WHEN rating IS NULL THEN 'null_rating'
  WHEN rating NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) THEN 'off_scale'
  WHEN rated_at IS NULL THEN 'null_time'
  WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS reason
FROM ratings WHERE reason IS NOT NULL
"""


def flag_movies(movies: DataFrame) -> DataFrame:
    """Every movies row with ``reason``: the first rule it breaks, or NULL.

    Rules in order: 'repeated_id' (movie_id in two or more rows; every such
    row), 'bad_date' (publish_date present but its first ten characters are
    no valid YYYY-MM-DD date), 'negative_money' (cost or income below 0).
    Listing counts come from a map-side aggregation joined back by id.
    """
    counts = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("__listings"))
    joined = movies.join(counts, "movie_id")
    reason = (F.when(F.col("__listings") >= 2, F.lit("repeated_id"))
               .when(F.col("publish_date").isNotNull()
                     & publish_date_value("publish_date").isNull(), F.lit("bad_date"))
               .when((F.col("cost") < 0) | (F.col("income") < 0), F.lit("negative_money")))
    return joined.select(*MOVIE_COLUMNS, reason.alias("reason"))


def quarantine_bad_movies(movies: DataFrame) -> DataFrame:
    """The flagged listings: movie_id, title, publish_date and reason."""
    return (flag_movies(movies).where(F.col("reason").isNotNull())
            .select("movie_id", "title", "publish_date", "reason"))


QUARANTINE_BAD_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM movies GROUP BY movie_id)
SELECT movie_id, title, publish_date, reason FROM (
  SELECT m.*, CASE
    WHEN c.n >= 2 THEN 'repeated_id'
    WHEN publish_date IS NOT NULL AND NOT coalesce(
      regexp_full_match(substr(publish_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(substr(publish_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
    WHEN cost < 0 OR income < 0 THEN 'negative_money' END AS reason
  FROM movies m JOIN c USING (movie_id)) WHERE reason IS NOT NULL
"""
