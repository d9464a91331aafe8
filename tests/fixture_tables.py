"""A small hand-written catalogue whose rows pin down the edge cases:
tied profits, New Year dates, quoted text, Unicode, missing values, a year
after 2019, a movie without date, income beyond 32 bits, a repeated genre
pair, a user whose mean is exactly 3.0 and a rating of an unlisted movie.
All titles, texts and ids are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestat import schemas

MOVIES = [
    (1, "Alpha", "one two three four five six", "2000-01-01T00:00:00.000+02:00", 90.0, 100, 300, 5.0),
    (2, 'Beta, the "Sequel"', "  two   words ", "2000-06-01T00:00:00.000+03:00", 95.0, 50, 150, 9.0),
    (3, "Γάμμα", "a b c d", "2004-12-31T00:00:00.000+02:00", 80.0, 200, 100, 9.0),
    (4, "Delta", None, "2005-03-01T00:00:00.000+02:00", None, 0, 10, 1.0),
    (5, "Epsilon", "old film", "1999-05-05T00:00:00.000+03:00", 70.0, 10, 30, 2.0),
    (6, "Zeta", "too late", "2020-02-02T00:00:00.000+02:00", 85.0, 10, 20, None),
    (7, "Eta", "no date", None, 80.0, 10, 1000, 3.0),
    (8, "Theta", "five words are in here", "2015-01-01T00:00:00.000+02:00", 120.0,
     1000000000, 4000000000, 4.0),
]

GENRES = [
    (1, "Drama"), (1, "Drama"), (2, "Drama"), (3, "Drama"), (4, "Drama"), (6, "Drama"),
    (8, "Drama"), (2, "Comedy"), (5, "Comedy"), (7, "Western"),
]

RATINGS = [
    (10, 1, 5.0, 1400000001), (10, 2, 5.0, 1400000002), (10, 3, 1.0, 1400000003),
    (10, 6, 1.0, 1400000004), (20, 1, 4.0, 1400000005), (20, 5, 3.0, 1400000006),
    (20, 99, 5.0, 1400000007), (30, 1, 3.0, 1400000008), (30, 99, 0.5, 1400000009),
    (40, 99, 3.5, 1400000010),
]


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "movies": spark.createDataFrame(MOVIES, schemas.MOVIES),
        "movie_genres": spark.createDataFrame(GENRES, schemas.MOVIE_GENRES),
        "ratings": spark.createDataFrame(RATINGS, schemas.RATINGS),
    }
