"""Feeds and deliveries against the catalogue: misspelt titles, merging,
documents and changes. All movies are made up for the tests."""

from __future__ import annotations

import json
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from cinestat import jobs, schemas
from cinestat.plans import catalogue_changes, feed_matches, feed_merge, income_model
from cinestat.session import fresh_dir
from cinestat.sources import movie_documents, read_table
from cinestat.sources.feed import parse_feed
from tests.conftest import normalise


def listings(spark, *titles):
    return spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in enumerate(titles)], schemas.MOVIES)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def near(feed, listed):
    key = lambda titles: {" ".join(t.lower().split()) for t in titles if t and t.strip()}
    feed, listed = key(feed), key(listed)
    return sorted((f, c, edits(f, c)) for f in feed - listed for c in listed if abs(len(f) - len(c)) <= 2 and edits(f, c) <= 2)


def test_misspelt_titles_match_all_pairs(spark):
    rng = random.Random(6)
    listed = ["".join(rng.choices("ab é", k=rng.randint(1, 9))) for _ in range(120)] + [None, " ", "The Long Way Home"]
    feed = ["".join(rng.choices("ab é", k=rng.randint(1, 9))) for _ in range(120)] + [
        None, "", "the  long way Home", "Te Long Way Homes", "The Lng Way Hme", "XThe Long Way HomeY", "The Long Wy Ho", "日本"]
    got = feed_matches.feed_titles_misspelt(listings(spark, *feed), listings(spark, *listed)).collect()
    assert sorted(map(tuple, got)) == near(feed, listed)


def test_misspelt_titles_of_the_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    feed = parse_feed(read_table(spark, folder, "feed_lines"), "movies").select("title").distinct().collect()
    listed = read_table(spark, folder, "movies").select("title").distinct().collect()
    got = sorted(map(tuple, jobs.feed_titles_misspelt(spark, folder).collect()))
    assert got == near([r.title for r in feed], [r.title for r in listed])


def test_feed_ids_and_merged_tables(spark):
    movie = lambda i, title, year: (i, title, None, f"{year}-02-03", None, None, None, None)
    old = {"movies": spark.createDataFrame([movie(1, "One", 2000), movie(2, "Two", 2001), movie(3, "two", 2003), movie(2, "Two", 2001)], schemas.MOVIES),
           "movie_genres": spark.createDataFrame([(1, "Drama"), (1, "Drama")], schemas.MOVIE_GENRES),
           "ratings": spark.createDataFrame([(7, 2, 3.0, None), (7, 2, 3.0, None), (8, 1, None, 5)], schemas.RATINGS)}
    feed = {"movies": spark.createDataFrame([movie(1, "Other", 1950), movie(10, "TWO", 2002), movie(11, "Two", 1990), movie(12, "New", 2002),
                                             movie(12, "New", 2002)], schemas.MOVIES),
            "movie_genres": spark.createDataFrame([(1, "Drama"), (10, "Noir"), (10, "Noir"), (99, "Drama")], schemas.MOVIE_GENRES),
            "ratings": spark.createDataFrame([(7, 10, 3.0, None), (9, 10, 4.0, 1), (9, 10, 4.0, 1), (9, 99, 4.0, 1), (8, 1, None, 5)], schemas.RATINGS)}
    ids = feed_merge.assign_movie_ids(feed["movies"], old["movies"])
    assert sorted(map(tuple, feed_merge.feed_merge_report(feed, ids).collect())) == [
        (1, 1, False, 1), (10, 2, False, 2), (11, 11, True, 0), (12, 12, True, 0)]
    merged = feed_merge.merge_feed(feed, old, ids)
    assert sorted(r.movie_id for r in merged["movies"].collect()) == [1, 2, 2, 3, 11, 12]
    assert sorted(map(tuple, merged["movie_genres"].collect())) == [(1, "Drama"), (1, "Drama"), (2, "Noir"), (99, "Drama")]
    assert normalise(merged["ratings"].collect()) == normalise([
        (7, 2, 3.0, None), (7, 2, 3.0, None), (8, 1, None, 5), (9, 2, 4.0, 1), (9, 99, 4.0, 1)])


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_merged_feed_covers_every_feed_movie(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    rows = jobs.merge_feed_into_catalogue(spark, folder).collect()
    feed = parse_feed(read_table(spark, folder, "feed_lines"), "movies")
    assert sorted(r.feed_movie_id for r in rows) == sorted(r.movie_id for r in feed.select("movie_id").distinct().collect())


def test_movie_documents_read_back_unchanged(spark):
    text = ' "quotes"\\ \n\r\t   é 日本 😀 '
    movies = spark.createDataFrame([(1, text, "", None, 1.5, 2, None, None), (2, None, None, " ", None, None, 2 ** 40, 0.1)], schemas.MOVIES)
    genres = spark.createDataFrame([(1, "é"), (1, "Z"), (1, "Z"), (1, "a")], schemas.MOVIE_GENRES)
    ratings = spark.createDataFrame([(1, 1, 4.5, 1), (1, 1, 4.5, 1), (2, 1, 0.5, None), (3, 1, None, 1)], schemas.RATINGS)
    path = fresh_dir(spark, "documents")
    movie_documents.write_movie_documents(movie_documents.movie_documents(movies, genres, ratings), path)
    one, two = movie_documents.read_movie_documents(spark, path).orderBy("movie_id").collect()
    assert tuple(one)[:8] == (1, text, "", None, 1.5, 2, None, None) and tuple(two)[:8] == (2, None, None, " ", None, None, 2 ** 40, 0.1)
    assert one.genres == ["Z", "a", "é"] and list(map(tuple, one.ratings)) == [(0.5, 1), (4.5, 2)]
    assert two.genres == [] and two.ratings == []
    assert [json.loads(r.value)["movie_id"] for r in spark.read.text(path).orderBy("value").collect()] == [1, 2]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_movie_documents_of_the_tables(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    want = movie_documents.movie_documents(*(read_table(spark, folder, n) for n in ("movies", "movie_genres", "ratings")))
    assert sorted(map(str, jobs.movie_documents_json(spark, folder).collect())) == sorted(map(str, want.collect()))


def test_swapped_deliveries_swap_changes(spark, data_root):
    before, after = (read_table(spark, os.path.join(data_root, "sf0.01"), n) for n in ("movies", "movies_next"))
    there, back = (sorted(map(tuple, catalogue_changes.catalogue_changes(*pair).collect())) for pair in ((before, after), (after, before)))
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert there == [(i, swapped[c], gained, lost, columns) for i, c, lost, gained, columns in back] and len(there) > 10
    assert catalogue_changes.catalogue_changes(before, before.orderBy(F.rand(1))).count() == 0


def test_income_estimates_beat_the_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    movies = income_model.income_examples(read_table(spark, folder, "movies")).collect()
    rows = {r.movie_id: r for r in jobs.missing_income_model(spark, folder).collect()}
    assert set(rows) == {m.movie_id for m in movies if m.income is None or m.movie_id % 5 == 0}
    known = {m.movie_id: m.log_income for m in movies if m.income}
    mean = sum(v for i, v in known.items() if i % 5) / sum(1 for i in known if i % 5)
    tests = [i for i in known if i % 5 == 0]
    error = lambda guess: sum((known[i] - guess(i)) ** 2 for i in tests) ** 0.5

    assert all(r.predicted > 0 for r in rows.values()) and len(tests) >= 100
    assert error(lambda i: math.log(rows[i].predicted)) <= 0.75 * error(lambda i: mean)
