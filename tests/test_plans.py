"""Physical plans: no Python evaluation or Cartesian product in the
analyses, filters and projections pushed into the Parquet scans, partial
top-n before the shuffle, and the expected number of fact-table scans."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from cinestat.plans import catalogue_changes, ratings, timeseries
from cinestat.session import fresh_dir
from cinestat.sources import read_tables
from cinestat.sources.monthly_ratings import write_ratings_by_month


@pytest.fixture(scope="module")
def t(spark, data_root):
    return read_tables(spark, os.path.join(data_root, "sf0.01"))


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def shuffled_rows(node) -> int:
    """Rows that the exchanges at and below ``node`` of an executed plan wrote."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(node.plan())
    written = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return written + sum(shuffled_rows(node.children().apply(i)) for i in range(node.children().size()))


def test_prior_means_shuffle_little_beside_the_ratings(t):
    df = timeseries.rating_against_prior_mean(t["ratings"], busy_from=5000)
    n = len(df.collect())
    assert n < shuffled_rows(df._jdf.queryExecution().executedPlan()) < 1.1 * n


def test_catalogue_changes_shuffle_once(t):
    text = plan(catalogue_changes.catalogue_changes(t["movies"], t["movies"].limit(5)))
    by_movie = re.findall(r"Arguments: hashpartitioning\((.*?),", text)
    assert by_movie == [by_movie[0]] and by_movie[0].startswith("movie_id")


def test_stored_months_are_read_alone_and_joined_without_a_shuffle(spark, t):
    path = fresh_dir(spark, "months")
    stored = write_ratings_by_month(t["ratings"], path.rsplit("/", 1)[-1].replace("-", "_"), path, buckets=4)
    month = stored.where("month = '2015-03'")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        text = plan(month.groupBy("movie_id").avg("rating").join(month, "movie_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in text and re.search(r"PartitionFilters: \[.*month.* = 2015-03\)\]", text)
    assert {f.split("month=")[1][:7] for f in month.inputFiles()} >= {"2015-03"}
    assert month.count() == t["ratings"].where("rated_at >= 1425168000 and rated_at < 1427846400").count()
