"""What a new delivery of the catalogue changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cinestat.schemas import MOVIES

COLUMNS = MOVIES.names


def _prints(row: list[str]) -> Column:
    """One 64-bit hash per column, in which NULL differs from every value."""
    return F.array(*[F.xxhash64(F.col(c).isNull(), F.col(c)) for c in row])


def catalogue_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Movies whose listings differ between two deliveries, as multisets:
    movie_id, change (added, removed, changed), rows_lost, rows_gained and
    changed_columns (whose distinct values differ).

    Rows travel as hashes of their columns, not as titles and descriptions,
    and meet in one shuffle by ``movie_id``.
    """
    side = lambda df, old, new: df.select("movie_id", _prints(COLUMNS).alias("row"), F.lit(old).alias("old"), F.lit(new).alias("new"))
    rows = side(before, 1, 0).unionByName(side(after, 0, 1)).repartition("movie_id")
    listings = rows.groupBy("movie_id", "row").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    lost, gained = (F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0))) for a, b in (("old", "new"), ("new", "old")))
    movies = listings.groupBy("movie_id").agg(
        lost.alias("rows_lost"), gained.alias("rows_gained"),
        F.collect_set(F.when(F.col("old") > 0, F.col("row"))).alias("was"),
        F.collect_set(F.when(F.col("new") > 0, F.col("row"))).alias("now"))
    values = lambda rows, i: F.array_sort(F.array_distinct(F.transform(rows, lambda row: row[i])))
    differing = F.array_compact(F.array(*[F.when(values("was", i) != values("now", i), F.lit(c)) for i, c in enumerate(COLUMNS)]))
    change = F.when(F.size("was") == 0, "added").when(F.size("now") == 0, "removed").otherwise("changed")
    return movies.where(F.col("rows_lost") + F.col("rows_gained") > 0).withColumn("change", change).select(
        "movie_id", "change", "rows_lost", "rows_gained",
        F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


_DISTINCT = ", ".join(f"list_sort(list(DISTINCT {c}) FILTER (WHERE {{n}} > 0)) AS {{n}}_{c}, "
                      f"coalesce(bool_or({c} IS NULL) FILTER (WHERE {{n}} > 0), false) AS {{n}}_{c}_null" for c in COLUMNS)
_DIFFERS = ", ".join(f"CASE WHEN b_{c} IS DISTINCT FROM a_{c} OR b_{c}_null <> a_{c}_null THEN '{c}' END" for c in COLUMNS)

CATALOGUE_CHANGES_SQL = f"""
WITH r AS (
  SELECT {", ".join(COLUMNS)}, sum(b) AS b, sum(a) AS a
  FROM (SELECT *, 1 AS b, 0 AS a FROM movies UNION ALL SELECT *, 0 AS b, 1 AS a FROM movies_next)
  GROUP BY {", ".join(COLUMNS)}
), m AS (
  SELECT movie_id, CAST(sum(greatest(b - a, 0)) AS BIGINT) AS rows_lost, CAST(sum(greatest(a - b, 0)) AS BIGINT) AS rows_gained,
    sum(b) AS listed_before, sum(a) AS listed_after, {_DISTINCT.format(n="b")}, {_DISTINCT.format(n="a")}
  FROM r GROUP BY movie_id
)
SELECT movie_id, CASE WHEN listed_before = 0 THEN 'added' WHEN listed_after = 0 THEN 'removed' ELSE 'changed' END AS change,
  rows_lost, rows_gained, CASE WHEN listed_before > 0 AND listed_after > 0
    THEN list_filter([{_DIFFERS}], lambda c: c IS NOT NULL) ELSE [] END AS changed_columns
FROM m WHERE rows_lost + rows_gained > 0
"""
