"""Approximate aggregates built from mergeable sketches.

Sketches are built per movie first: the map-side partial aggregation folds
a hot movie into one small sketch per task, and only one sketch per movie
meets the genre bridge. Per-genre results come from merging those
sketches, so the fact table is never joined to the bridge row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinestat.operators import distinct_pairs, share_of_groups

# HyperLogLog with 2^14 registers: about 0.8% relative standard error.
HLL_LG_K = 14
# KLL quantile sketch size: normalised rank error well under 0.5%.
KLL_K = 4000


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull())


def approx_distinct_users_per_genre(ratings: DataFrame, genres: DataFrame,
                                    lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct raters per genre (HyperLogLog)."""
    per_movie = _rated(ratings).groupBy("movie_id").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    return (distinct_pairs(genres).join(per_movie, "movie_id")
            .groupBy("genre").agg(F.hll_union_agg("sk", True).alias("sk"))
            .select("genre", F.hll_sketch_estimate("sk").cast("double").alias("est_users"))
            .orderBy("genre"))


def approx_rating_median_per_genre(ratings: DataFrame, genres: DataFrame,
                                   k: int = KLL_K) -> DataFrame:
    """Per genre: exact number of ratings and an approximate median rating
    from merged KLL quantile sketches."""
    per_movie = _rated(ratings).groupBy("movie_id").agg(
        F.kll_sketch_agg_double("rating", k).alias("sk"), F.count(F.lit(1)).alias("n"))
    merged = (distinct_pairs(genres).join(per_movie, "movie_id")
              .groupBy("genre").agg(F.kll_merge_agg_double("sk").alias("sk"),
                                    F.sum("n").alias("n")))
    return merged.select("genre", "n",
                         F.kll_sketch_get_quantile_double("sk", F.lit(0.5)).alias("median_rating")
                         ).orderBy("genre")


def approx_frequent_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all non-NULL ratings, with their
    counts.

    Counting per movie is a map-side combined aggregation whose output has
    one row per movie, so the counts are exact at the cost of a sketch. The
    total is a scalar subquery over the same small table.
    """
    counts = _rated(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c")).scalar()
    return (counts.where(F.col("c") >= F.lit(share) * total)
                  .select("movie_id", F.col("c").cast("double").alias("est_count"))
                  .orderBy("movie_id"))


def approx_users_above_rating_pct(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Share of users whose mean rating is above ``threshold``.

    The per-user means are a map-side combined aggregation, which is as
    cheap as any estimate; the share is therefore computed exactly.
    """
    return share_of_groups(ratings, ["user_id"], "rating", threshold, "pct_users")


# These two estimates are computed exactly, so their DuckDB statements are
# the exact values.
APPROX_USERS_ABOVE_RATING_PCT_SQL = """
WITH u AS (SELECT user_id, avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY user_id)
SELECT 100.0 * count(*) FILTER (WHERE m > 3.0) / nullif(count(*), 0) AS pct_users FROM u
"""

APPROX_FREQUENT_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS c FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT movie_id, CAST(c AS DOUBLE) AS est_count FROM c
WHERE c >= 0.01 * (SELECT sum(c) FROM c) ORDER BY movie_id
"""
