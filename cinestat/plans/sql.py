"""SQL access: named tables and SQL-callable functions.

``register_functions`` defines the package's column rules as SQL functions
(``CREATE TEMPORARY FUNCTION ... RETURN <expression>``). They are inlined
into the plan like built-ins, so a query using them keeps whole-stage code
generation and never calls Python, unlike a registered Python UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestat.functions.text import WHITESPACE_CHARS
from cinestat.plans import analyses

_FUNCTIONS = [
    # Number of maximal runs of non-white-space characters.
    "CREATE OR REPLACE TEMPORARY FUNCTION word_count(t STRING) RETURNS INT "
    "RETURN CAST(regexp_count(t, r'[^" + WHITESPACE_CHARS + "]+') AS INT)",
    # Calendar year of the first ten characters as a YYYY-MM-DD date.
    "CREATE OR REPLACE TEMPORARY FUNCTION publish_year(d STRING) RETURNS INT "
    "RETURN CASE WHEN substr(d, 1, 10) RLIKE r'^[0-9]{4}-[0-9]{2}-[0-9]{2}$' "
    "THEN year(try_to_date(substr(d, 1, 10), 'yyyy-MM-dd')) END",
    # Five-year period label aligned on 2000, such as '2000-2004'.
    "CREATE OR REPLACE TEMPORARY FUNCTION period_label(y INT) RETURNS STRING "
    "RETURN concat(lpad(CAST(2000 + 5 * CAST(floor((y - 2000) / 5) AS INT) AS STRING), 4, '0'), '-', "
    "lpad(CAST(2004 + 5 * CAST(floor((y - 2000) / 5) AS INT) AS STRING), 4, '0'))",
]


def register_functions(spark: SparkSession) -> None:
    """Make word_count, publish_year and period_label callable from SQL."""
    for statement in _FUNCTIONS:
        spark.sql(statement)


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


DESCRIPTION_LENGTH_BY_PERIOD_SPARK_SQL = """
SELECT period_label(publish_year(m.publish_date)) AS period,
       avg(word_count(m.description)) AS avg_words
FROM movies m JOIN movie_genres g ON m.movie_id = g.movie_id
WHERE g.genre = 'Drama'
  AND m.description IS NOT NULL AND m.description <> ''
  AND publish_year(m.publish_date) BETWEEN 2000 AND 2019
GROUP BY period_label(publish_year(m.publish_date))
ORDER BY period
"""


def description_length_by_period_sql(spark: SparkSession, movies: DataFrame,
                                     genres: DataFrame) -> DataFrame:
    """The Drama description-length analysis written in SQL over named
    tables, with word count and period label as SQL functions."""
    register_tables({"movies": movies, "movie_genres": genres})
    register_functions(spark)
    return spark.sql(DESCRIPTION_LENGTH_BY_PERIOD_SPARK_SQL)


# The same result stated for DuckDB, for tests.
SQL_VIEW_ANALYSIS_SQL = analyses.DESCRIPTION_LENGTH_BY_PERIOD_SQL
