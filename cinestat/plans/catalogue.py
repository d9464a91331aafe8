"""Analyses of the movie catalogue alone: years, profit, words, profiles.

The catalogue holds one row per listing. A movie can be listed more than
once (exact copies or re-listings that differ), so each analysis states
whether it works on rows, on distinct rows or on distinct movie ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinestat import schemas
from cinestat.functions import (
    is_blank, period_label, profit_pct, publish_year, word_count,
)
from cinestat.operators import top_n_per_group
from cinestat.plans import sql_fragments as sq

MOVIE_COLUMNS = [f.name for f in schemas.MOVIES.fields]
TEXT_COLUMNS = ["title", "description", "publish_date"]


# ------------------------------------------------------- per-row columns ---

def movie_publish_year(movies: DataFrame) -> DataFrame:
    """Every listing with its release year read from the date as written."""
    return movies.select("movie_id", "publish_date",
                         publish_year("publish_date").alias("year"))


def movie_profit_pct(movies: DataFrame) -> DataFrame:
    """Every listing with its percentage return on cost (NULL unless cost > 0)."""
    return movies.select("movie_id", "cost", "income",
                         profit_pct("cost", "income").alias("profit_pct"))


def description_word_count(movies: DataFrame) -> DataFrame:
    """Every listing with the number of words in its description."""
    return movies.select("movie_id", word_count("description").alias("words"))


def year_period_label(movies: DataFrame, origin: int = 2000, width: int = 5) -> DataFrame:
    """Every dated listing with its year and five-year period label."""
    return (movies.select("movie_id", publish_year("publish_date").alias("year"))
                  .where(F.col("year").isNotNull())
                  .select("movie_id", "year", period_label("year", origin, width).alias("period")))


MOVIE_PUBLISH_YEAR_SQL = f"SELECT movie_id, publish_date, {sq.year()} AS year FROM movies"
MOVIE_PROFIT_PCT_SQL = (
    f"SELECT movie_id, cost, income, CASE WHEN cost > 0 AND income IS NOT NULL "
    f"THEN {sq.profit()} END AS profit_pct FROM movies")
DESCRIPTION_WORD_COUNT_SQL = f"SELECT movie_id, {sq.words()} AS words FROM movies"
YEAR_PERIOD_LABEL_SQL = f"""
SELECT movie_id, year, {sq.period('year')} AS period
FROM (SELECT movie_id, {sq.year()} AS year FROM movies) WHERE year IS NOT NULL
"""


# -------------------------------------------------------------- profiles ---

def movies_profile(movies: DataFrame) -> DataFrame:
    """Per column: NULL count, blank text count and distinct value count.

    The table is unpivoted into (column, value) rows so that one shuffle
    computes every column's distinct count. Doubles are normalised so that
    0.0 and -0.0 count as one value.
    """
    text = set(TEXT_COLUMNS)
    cols = []
    for f in schemas.MOVIES.fields:
        c = F.col(f.name)
        value = c if f.name in text else (
            (c + F.lit(0.0)).cast("string") if f.dataType.typeName() == "double"
            else c.cast("string"))
        blank = is_blank(c) if f.name in text else F.lit(False)
        cols.append(F.struct(F.lit(f.name).alias("column_name"), value.alias("value"),
                             F.coalesce(blank, F.lit(False)).alias("blank")))
    long = movies.select(F.explode(F.array(*cols)).alias("c")).select("c.*")
    prof = long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count_if(F.col("blank")).alias("blank_count"),
        F.count_distinct("value").alias("distinct_count"))
    # Every column has a row, also when the table has none.
    names = movies.sparkSession.createDataFrame(list(enumerate(MOVIE_COLUMNS)), "place int, column_name string")
    return names.join(prof, "column_name", "left").orderBy("place").select("column_name", *[
        F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("null_count", "blank_count", "distinct_count")])


_WS = r"[\t-\r\x1c-\x1f\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*"


def _profile_sql() -> str:
    parts = []
    for name in MOVIE_COLUMNS:
        if name in TEXT_COLUMNS:
            blank = f"count(*) FILTER (WHERE regexp_full_match({name}, '{_WS}'))"
            distinct = f"count(DISTINCT {name})"
        else:
            blank = "0"
            distinct = f"count(DISTINCT {name})"
        parts.append(f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS null_count, "
                     f"{blank} AS blank_count, {distinct} AS distinct_count FROM movies")
    return "\nUNION ALL\n".join(parts)


MOVIES_PROFILE_SQL = _profile_sql()


def repeated_movie_ids(movies: DataFrame) -> DataFrame:
    """Movie ids listed more than once: number of listings and of distinct
    versions (NULL equal to NULL); one version means exact copies only."""
    versions = movies.groupBy(*MOVIE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("movie_id")
                    .agg(F.sum("n").alias("listings"), F.count(F.lit(1)).alias("versions"))
                    .where(F.col("listings") >= 2))


REPEATED_MOVIE_IDS_SQL = """
WITH v AS (SELECT movie_id, count(*) AS n FROM movies GROUP BY ALL_COLUMNS)
SELECT movie_id, sum(n) AS listings, count(*) AS versions FROM v GROUP BY movie_id HAVING sum(n) >= 2
""".replace("ALL_COLUMNS", ", ".join(MOVIE_COLUMNS))


def catalogue_deduplicated(movies: DataFrame) -> DataFrame:
    """Exactly one listing per movie id.

    The kept listing is the most popular one (NULL last), then the first by
    publish_date, title, description, duration, cost and income ascending,
    NULL last in each. Identical copies collapse to one.
    """
    order = [F.desc_nulls_last("popularity")] + [
        F.asc_nulls_last(c) for c in
        ("publish_date", "title", "description", "duration", "cost", "income")]
    return top_n_per_group(movies, ["movie_id"], order, 1).select(*MOVIE_COLUMNS)


CATALOGUE_DEDUPLICATED_SQL = """
SELECT movie_id, title, description, publish_date, duration, cost, income, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY popularity DESC NULLS LAST,
    publish_date ASC NULLS LAST, title ASC NULLS LAST, description ASC NULLS LAST,
    duration ASC NULLS LAST, cost ASC NULLS LAST, income ASC NULLS LAST) AS rn
  FROM movies) WHERE rn = 1
"""


# ------------------------------------------------------------- rankings ---

def distinct_profit_candidates(movies: DataFrame) -> DataFrame:
    """Distinct listings with a year, cost > 0 and income > 0, with year and
    profit_pct (identical listings count once)."""
    return (movies.where((F.col("cost") > 0) & (F.col("income") > 0))
                  .distinct()
                  .select("movie_id", "title", publish_year("publish_date").alias("year"),
                          profit_pct("cost", "income").alias("profit_pct"))
                  .where(F.col("year").isNotNull()))


def top_k_profit_by_year(movies: DataFrame, k: int = 3) -> DataFrame:
    """For each year, the ``k`` most profitable listings, ranked from 1."""
    ranked = top_n_per_group(distinct_profit_candidates(movies), ["year"],
                             [F.desc("profit_pct"), F.asc("movie_id"), F.asc("title")],
                             k, rank_col="rank")
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "movie_id",
                         "title", "profit_pct").orderBy("year", "rank")


TOP_K_PROFIT_BY_YEAR_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM movies WHERE cost > 0 AND income > 0),
c AS (SELECT movie_id, title, {sq.year()} AS year, {sq.profit()} AS profit_pct FROM d)
SELECT year, CAST(rank AS INTEGER) AS rank, movie_id, title, profit_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY profit_pct DESC, movie_id, title) AS rank
  FROM c WHERE year IS NOT NULL) WHERE rank <= 3 ORDER BY year, rank
"""


def profit_by_period(movies: DataFrame) -> DataFrame:
    """Per five-year period: distinct profitable-to-measure listings and their
    mean and best percentage profit."""
    c = distinct_profit_candidates(movies)
    return (c.groupBy(period_label("year").alias("period"))
             .agg(F.count(F.lit(1)).alias("movie_count"),
                  F.avg("profit_pct").alias("avg_profit_pct"),
                  F.max("profit_pct").alias("max_profit_pct"))
             .orderBy("period"))


PROFIT_BY_PERIOD_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM movies WHERE cost > 0 AND income > 0),
c AS (SELECT {sq.year()} AS year, {sq.profit()} AS profit_pct FROM d)
SELECT {sq.period('year')} AS period, count(*) AS movie_count, avg(profit_pct) AS avg_profit_pct,
       max(profit_pct) AS max_profit_pct
FROM c WHERE year IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def most_popular_movie_per_year(movies: DataFrame) -> DataFrame:
    """Per year, the most popular listing (ties: lowest movie_id, first title)."""
    c = (movies.where(F.col("popularity").isNotNull())
               .select("movie_id", "title", "popularity",
                       publish_year("publish_date").alias("year"))
               .where(F.col("year").isNotNull()))
    best = top_n_per_group(c, ["year"], [F.desc("popularity"), F.asc("movie_id"), F.asc("title")], 1)
    return best.select("year", "movie_id", "title", "popularity").orderBy("year")


MOST_POPULAR_MOVIE_PER_YEAR_SQL = f"""
SELECT year, movie_id, title, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY popularity DESC, movie_id, title) AS rn
  FROM (SELECT movie_id, title, popularity, {sq.year()} AS year FROM movies WHERE popularity IS NOT NULL)
  WHERE year IS NOT NULL) WHERE rn = 1 ORDER BY year
"""


def yearly_catalogue_summary(movies: DataFrame) -> DataFrame:
    """Per release year: movies listed, movies with a budget, total budget
    and income, and mean running time.

    Identical rows count once; differing listings of a movie each count.
    Rows are first reduced per (year, movie_id), so the yearly step only
    adds up small partial results.
    """
    d = (movies.distinct()
               .select("movie_id", "cost", "income", "duration",
                       publish_year("publish_date").alias("year"))
               .where(F.col("year").isNotNull()))
    per_movie = d.groupBy("year", "movie_id").agg(
        F.max(F.col("cost") > 0).alias("budgeted"),
        F.sum(F.when(F.col("cost") > 0, F.col("cost"))).alias("cost"),
        F.sum(F.when(F.col("income") > 0, F.col("income"))).alias("income"),
        F.sum(F.when(F.col("duration") > 0, F.col("duration"))).alias("dur_sum"),
        F.count(F.when(F.col("duration") > 0, F.lit(1))).alias("dur_n"))
    return (per_movie.groupBy("year").agg(
                F.count(F.lit(1)).alias("movie_count"),
                F.count_if(F.col("budgeted")).alias("budgeted"),
                F.sum("cost").alias("total_cost"),
                F.coalesce(F.sum("income"), F.lit(0)).cast("bigint").alias("total_income"),
                F.try_divide(F.sum("dur_sum"), F.sum("dur_n").cast("double")).alias("avg_duration"))
            .orderBy("year"))


YEARLY_CATALOGUE_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM movies),
y AS (SELECT *, {sq.year()} AS year FROM d)
SELECT year, count(DISTINCT movie_id) AS movie_count,
       count(DISTINCT movie_id) FILTER (WHERE cost > 0) AS budgeted,
       sum(cost) FILTER (WHERE cost > 0) AS total_cost,
       coalesce(sum(income) FILTER (WHERE income > 0), 0) AS total_income,
       avg(duration) FILTER (WHERE duration > 0) AS avg_duration
FROM y WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""
