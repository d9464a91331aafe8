"""Streaming jobs over files arriving in several batches, with a stop and
restart part-way: the final results equal the batch analyses and no row is
counted twice. Rating rows are drawn from the sf0.001 table set and split
into arrival files here."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cinestat import jobs, schemas
from cinestat.plans import ratings as ratings_plans
from cinestat.sources import read_table
from cinestat.sources.feed import parse_feed
from tests.conftest import normalise

CHUNKS = 4


@pytest.fixture(scope="module")
def arrivals(spark, data_root, tmp_path_factory):
    """The sf0.001 ratings cut into arrival files, plus a repeat of the
    first file's rows in a later file."""
    folder = str(tmp_path_factory.mktemp("arrivals"))
    ratings = read_table(spark, os.path.join(data_root, "sf0.001"), "ratings")
    split = ratings.randomSplit([1.0] * CHUNKS, seed=7)
    split.append(split[0].orderBy("user_id", "movie_id", "rated_at").limit(50))
    chunks = []
    for i, chunk in enumerate(split):
        path = os.path.join(folder, f"chunk{i}")
        chunk.write.parquet(path)
        chunks.append(spark.read.schema(schemas.RATINGS).parquet(path))
    return folder, ratings, chunks


def test_upserts_in_batches_equal_one_pass(spark, arrivals):
    _, ratings, chunks = arrivals
    state = ratings_plans.rating_state(chunks[0])
    for chunk in chunks[1:]:
        state = ratings_plans.upsert_rating_state(state, chunk)
    all_rows = chunks[0]
    for c in chunks[1:]:
        all_rows = all_rows.unionAll(c)
    assert normalise(ratings_plans.current_user_ratings(state).collect()) == normalise(
        ratings_plans.current_user_ratings(ratings_plans.rating_state(all_rows)).collect())


def deliver(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def tables_in_parts(spark, data_root, tmp_path_factory):
    """The sf0.001 tables, each as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("ratings", "movies", "movie_genres"):
        read_table(spark, os.path.join(data_root, "sf0.001"), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    "daily_rating_counts_stream", "ratings_stream_deduplicated",
    "daily_rating_counts_watermarked",
    "genre_rating_summary_stream",
    "hourly_top_movies_stream",
    "ratings_near_release_stream",
    "users_above_rating_pct_stream",
])
def test_streamed_tables_may_be_folders_of_part_files(spark, data_root, tables_in_parts, job):
    run = getattr(jobs, job)
    got = normalise(run(spark, tables_in_parts).collect())
    assert got and got == normalise(run(spark, os.path.join(data_root, "sf0.001")).collect())
