"""Jobs over tables without rows: no crash, and the rows that describe the
table rather than its content are still there."""

from __future__ import annotations

import tempfile

import pytest

from cinestat import jobs, schemas

ROWS = {
    "ingest_movie_lines": 0, "ingest_genre_lines": 0, "ingest_rating_lines": 0,
    "convert_feed_to_parquet": 0, "infer_feed_schema": 0,
    "quarantine_bad_ratings": 0, "quarantine_bad_movies": 0,
    "movies_profile": len(schemas.MOVIES), "genre_year_rollup": 1,
    "users_above_rating_pct": 1, "genre_top_rater": 0, "top_profit_by_year": 0,
}


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="cinestat-empty-")
    for name, schema in schemas.BY_NAME.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(ROWS))
def test_empty_tables(spark, empty_dir, name):
    assert getattr(jobs, name)(spark, empty_dir).count() == ROWS[name]
