"""Movies of an incoming feed that the catalogue lists already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cinestat.functions import WHITESPACE_CHARS, publish_year
from cinestat.plans.sql_fragments import runs, year
from cinestat.sources.feed import feed_records_sql


def title_key(title: Column) -> Column:
    """A title in lower case with single spaces; NULL for a blank one."""
    spaced = F.trim(F.regexp_replace(F.lower(title), "[" + WHITESPACE_CHARS + "]+", " "))
    return F.when(spaced != "", spaced)


def feed_movies_in_catalogue(feed_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """Pairs of a feed movie and a catalogue movie with matching titles, and
    the smallest difference of their publish years (NULL when unknown). A
    feed movie without a match has one row with a NULL ``movie_id``.

    Repeated records and listings are removed before the join, so only
    different movies sharing a title multiply.
    """
    def keyed(df: DataFrame, id_name: str, year_name: str) -> DataFrame:
        return df.select(F.col("movie_id").alias(id_name), title_key(F.col("title")).alias("key"),
                         publish_year("publish_date").alias(year_name)).distinct()

    listings = keyed(movies.where(F.col("movie_id").isNotNull()), "movie_id", "listed_year")
    matched = (keyed(feed_movies, "feed_movie_id", "feed_year")
               .join(listings.where(F.col("key").isNotNull()), "key", "left")
               .groupBy("feed_movie_id", "movie_id")
               .agg(F.min(F.abs(F.col("feed_year") - F.col("listed_year"))).alias("year_gap")))
    # A feed movie may have one record that matches and one that does not.
    any_match = F.max("movie_id").over(Window.partitionBy("feed_movie_id"))
    return (matched.withColumn("any_match", any_match)
                   .where(F.col("movie_id").isNotNull() | F.col("any_match").isNull()).drop("any_match"))


def _part(title: Column, length: Column, i: Column, shift: Column | int = 0) -> Column:
    """Third ``i`` of a title of ``length``, as (length, i, text), taken
    ``shift`` characters further on; NULL where the title does not reach."""
    begin = F.floor(i * length / 3).cast("int")
    size = F.floor((i + 1) * length / 3).cast("int") - begin
    at = begin + shift
    return F.when((at >= 0) & (at + size <= F.length(title)), F.struct(
        length.alias("length"), i.alias("i"), F.substring(title, at + 1, size).alias("text")))


# How much longer the misspelt title is, and how far a third of the other one
# has moved in it, for all ways to make at most two edits outside that third.
MOVES = [(longer, moved) for longer in range(-2, 3) for moved in range(-2, 3) if abs(moved) + abs(longer - moved) <= 2]


def feed_titles_misspelt(feed_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """Feed titles that the catalogue lacks but lists with one or two
    characters inserted, deleted or replaced: feed_title, catalogue_title, edits.

    Two edits leave at least one third of a title whole. Catalogue titles are
    indexed by their three thirds, feed titles look up every piece of theirs
    that could be such a third, and only titles that share one are compared.
    """
    titles = lambda df, name: df.select(title_key(F.col("title")).alias(name)).where(F.col(name).isNotNull()).distinct()
    listed, fed = titles(movies, "catalogue_title"), titles(feed_movies, "feed_title")
    unknown = fed.join(listed, fed["feed_title"] == listed["catalogue_title"], "left_anti")
    thirds = F.array(F.lit(0), F.lit(1), F.lit(2))
    index = listed.select("catalogue_title", F.explode(F.transform(
        thirds, lambda i: _part(F.col("catalogue_title"), F.length("catalogue_title"), i))).alias("part"))
    moves = F.array(*[F.struct(F.lit(a).alias("longer"), F.lit(b).alias("moved")) for a, b in MOVES])
    looked_up = F.flatten(F.transform(thirds, lambda i: F.transform(moves, lambda m: _part(
        F.col("feed_title"), F.length("feed_title") - m["longer"], i, m["moved"]))))
    asked = unknown.select("feed_title", F.explode(F.array_distinct(F.array_compact(looked_up))).alias("part"))
    return (asked.join(index, "part").select("feed_title", "catalogue_title").distinct()
                 .withColumn("edits", F.levenshtein("feed_title", "catalogue_title", 2)).where(F.col("edits") > 0))


FEED_MOVIES_IN_CATALOGUE_SQL = f"""
WITH f AS (
  SELECT movie_id AS feed_movie_id, array_to_string({runs("lower(title)")}, ' ') AS key, {year()} AS y
  FROM ({feed_records_sql("movies")})
), m AS (
  SELECT movie_id, array_to_string({runs("lower(title)")}, ' ') AS key, {year()} AS y FROM movies
), p AS (
  SELECT feed_movie_id, movie_id, min(abs(f.y - m.y)) AS year_gap FROM f JOIN m USING (key)
  WHERE key <> '' GROUP BY feed_movie_id, movie_id
)
SELECT feed_movie_id, movie_id, CAST(year_gap AS INTEGER) AS year_gap
FROM (SELECT DISTINCT feed_movie_id FROM f) LEFT JOIN p USING (feed_movie_id)
"""
