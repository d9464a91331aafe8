"""Movies as nested JSON documents, one per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinestat.plans.catalogue import catalogue_deduplicated
from cinestat.schemas import MOVIES

SCHEMA = (", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MOVIES.fields)
          + ", genres array<string>, ratings array<struct<rating: double, rating_count: bigint>>")


def movie_documents(movies: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per movie: its kept listing, its genres in code-point order and
    its ratings counted by value, both empty rather than NULL."""
    by_movie = genres.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    counted = (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id", "rating")
               .agg(F.count(F.lit(1)).alias("rating_count"))
               .groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct("rating", "rating_count"))).alias("ratings")))
    return (catalogue_deduplicated(movies).join(by_movie, "movie_id", "left").join(counted, "movie_id", "left")
            .withColumn("genres", F.coalesce("genres", F.array().cast("array<string>")))
            .withColumn("ratings", F.coalesce("ratings", F.array().cast("array<struct<rating: double, rating_count: bigint>>"))))


def write_movie_documents(documents: DataFrame, path: str) -> None:
    """Write one JSON object per line. NULL fields are left out, which tells
    them from empty text."""
    documents.write.mode("errorifexists").json(path)


def read_movie_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents as written; a damaged line is an error."""
    return spark.read.schema(SCHEMA).option("mode", "FAILFAST").json(path)
