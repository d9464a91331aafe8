"""Words that set a genre's movie descriptions apart from all others."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from cinestat.functions import WHITESPACE_CHARS
from cinestat.operators import distinct_pairs, top_n_per_group
from cinestat.plans.sql_fragments import runs

_AROUND_WORD = r"^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$"


def bare_words(text: Column) -> Column:
    """The distinct words of a text in lower case, without the punctuation
    around them."""
    pieces = F.split(F.lower(text), "[" + WHITESPACE_CHARS + "]+")
    words = F.transform(pieces, lambda w: F.regexp_replace(w, _AROUND_WORD, ""))
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def genre_keywords(movies: DataFrame, genres: DataFrame, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` words with the highest score: the number of the
    genre's movies having the word times ln(movies with any word / movies
    with this word). Ties, after rounding to six decimals, go to the first
    word in code-point order. A movie has a word when any of its listings has.

    Movies are counted per word and per (genre, word), so a word found in
    nearly every description is one row per map task when it is shuffled.
    """
    listed = movies.where(F.col("movie_id").isNotNull())
    # A text has a word exactly when it has a letter or digit.
    total = listed.where(F.col("description").rlike(r"[\p{L}\p{Nd}]")).select("movie_id").distinct().count()
    words = listed.select("movie_id", F.explode(bare_words(F.col("description"))).alias("word")).distinct()
    spread = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = (words.join(distinct_pairs(genres), "movie_id")
                   .groupBy("genre", "word").agg(F.count(F.lit(1)).alias("movie_count")))
    rarity = F.lit(math.log(max(total, 1))) - F.log(F.col("n"))
    scored = counts.join(spread, "word").select("genre", "word", "movie_count",
                                                (F.col("movie_count") * rarity).alias("score"))
    ranked = top_n_per_group(scored, ["genre"], [F.desc(F.round("score", 6)), F.asc("word")], k, rank_col="rank")
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "word", "movie_count", "score")


GENRE_KEYWORDS_SQL = f"""
WITH w AS (
  SELECT DISTINCT movie_id, word FROM (
    SELECT movie_id, regexp_replace(unnest({runs("lower(description)")}),
      '^[^\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+$', '', 'g') AS word FROM movies)
  WHERE word <> '' AND movie_id IS NOT NULL
), n AS (SELECT word, count(*) AS n FROM w GROUP BY word),
g AS (SELECT genre, word, count(*) AS movie_count
      FROM w JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) USING (movie_id) GROUP BY genre, word),
s AS (SELECT genre, word, movie_count,
             movie_count * ln((SELECT count(DISTINCT movie_id) FROM w) / n) AS score FROM g JOIN n USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY round(score, 6) DESC, word) AS rank FROM s)
SELECT genre, CAST(rank AS INTEGER) AS rank, word, movie_count, score FROM r WHERE rank <= 10
"""
