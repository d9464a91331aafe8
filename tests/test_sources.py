"""Readers and writers: CSV reports, CSV tables, conversion to Parquet."""

from __future__ import annotations

import glob
import os

import pytest

from cinestat import jobs, schemas
from cinestat.sources import (
    read_lines_split, read_table,
)

# Movie rows made up for the tests: text that a CSV writer can damage.
TRICKY = [
    (3, 'comma, and "quotes"', "  leading and trailing  ", "", 1.5, 2**40, -7, None),
    (1, "", None, "2000-01-01T00:00:00.000+02:00", None, None, None, 0.30000000000000004),
    (2, "line\nbreak\r\nand\ttab", "　 ", " ", -0.0, 0, 4000000000, 1e300),
    (2, "line\nbreak\r\nand\ttab", "　 ", " ", -0.0, 0, 4000000000, 1e300),
    (4, "Ünïcødé 日本語 Ελληνικά", "\\N", "NULL", 0.0, 1, 1, 5.0),
]


def test_split_by_position_ignores_quotes(spark):
    # Lines made up for the test.
    lines = spark.createDataFrame([('1,"a,b",3',), ("1,2",), ("",), ("1,2,3,4,5\r",)], "line string")
    got = [tuple(r)[1:] for r in read_lines_split(lines, "line", ",", 4).collect()]
    assert got == [("1", '"a', 'b"', "3"), ("1", "2", "", ""), ("", "", "", ""),
                   ("1", "2", "3", "4")]


def test_inferred_feed_types(spark, tmp_path):
    lines = [("movies_1.csv", '7,"A, b",text,2001-01-01,90.5,10,3000000000,'), ("movies_1.csv", "8,C,,,80,,1,0.5"),
             ("movie_genres_1.csv", "7,Drama"), ("ratings_1.csv", "1,7,4.5,100"), ("ratings_1.csv", "2,7,n/a,")]
    rows = [(i, name, i, line) for i, (name, line) in enumerate(lines)]
    spark.createDataFrame(rows, schemas.FEED_LINES).write.parquet(str(tmp_path / "feed_lines.parquet"))
    found = {}
    for r in jobs.infer_feed_schema(spark, str(tmp_path)).orderBy("target", "position").collect():
        found.setdefault(r.target, []).append((r.column_name, r.data_type, r.non_null))
    assert found == {
        "movies": [("_c0", "int", 2), ("_c1", "string", 2), ("_c2", "string", 1), ("_c3", "date", 1), ("_c4", "double", 2),
                   ("_c5", "int", 1), ("_c6", "bigint", 2), ("_c7", "double", 1)],
        "movie_genres": [("_c0", "int", 1), ("_c1", "string", 1)],
        "ratings": [("_c0", "int", 2), ("_c1", "int", 2), ("_c2", "string", 2), ("_c3", "int", 1)]}


def test_export_is_in_one_global_order(spark, data_root):
    rows = jobs.ratings_sorted_export(spark, os.path.join(data_root, "sf0.01")).collect()
    key = lambda r: (-r.user_id, r.rating is None, -(r.rating or 0), r.rated_at is None, -(r.rated_at or 0), r.movie_id)
    assert len(rows) > 1000 and [key(r) for r in rows] == sorted(key(r) for r in rows)
