"""Generic operators against Spark's single-window equivalents."""

from __future__ import annotations

import random

from pyspark.sql import Window, functions as F

from cinestat.operators import (
    percent_rank_by_range, share_of_groups, top_n_per_group, top_ties_per_group,
)


def made_up_rows(n=400, seed=3):
    # Values made up for the test: a dominant group, many ties and a
    # group of one row.
    rnd = random.Random(seed)
    rows = [("big" if rnd.random() < 0.6 else rnd.choice("abcde"), float(rnd.randint(0, 20)), i)
            for i in range(n)]
    rows.append(("single", 1.0, n))
    return rows


def test_percent_rank_by_range_matches_window(spark):
    df = spark.createDataFrame(made_up_rows(), "g string, v double, id long")
    want = {r.id: r.p for r in df.select("id", F.percent_rank().over(
        Window.partitionBy("g").orderBy("v")).alias("p")).collect()}
    for parts in (1, 3, 16):
        got = {r.id: r.p for r in percent_rank_by_range(df, "g", "v", "p", parts).collect()}
        assert got == want


def test_top_n_and_ties(spark):
    df = spark.createDataFrame(made_up_rows(), "g string, v double, id long")
    top = top_n_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3, rank_col="r").collect()
    rows = made_up_rows()
    for g in {r[0] for r in rows}:
        want = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]
        got = sorted((r for r in top if r.g == g), key=lambda r: r.r)
        assert [(r.v, r.id) for r in got] == [(w[1], w[2]) for w in want]
    ties = top_ties_per_group(df, ["g"], [F.desc("v")]).collect()
    for g in {r[0] for r in rows}:
        best = max(r[1] for r in rows if r[0] == g)
        assert sorted(r.id for r in ties if r.g == g) == sorted(r[2] for r in rows if r[0] == g and r[1] == best)


def test_share_of_groups(spark):
    # Made-up ratings: user 1 averages exactly 3.0, user 3 only has NULLs.
    rows = [(1, 3.0), (1, 3.0), (2, 4.0), (2, 2.5), (3, None), (4, 1.0)]
    df = spark.createDataFrame(rows, "user_id long, rating double")
    got = share_of_groups(df, ["user_id"], "rating", 3.0).collect()
    assert got[0].pct_users == 100.0 * 1 / 3


def test_salted_join_equals_plain_join(spark):
    # Made-up facts: one key holds most rows; the dimension has two rows
    # for some keys and none for others.
    facts = [(1 if i % 3 else (i % 7) + 2, i, float(i)) for i in range(300)]
    dims = [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (9, "z")]
    f = spark.createDataFrame(facts, "k long, u long, v double")
    d = spark.createDataFrame(dims, "k long, g string")
    from cinestat.operators import salted_join
    for salts in (1, 4, 16):
        got = sorted(tuple(r) for r in salted_join(f, d, "k", ["u"], salts).select("k", "u", "v", "g").collect())
        want = sorted(tuple(r) for r in f.join(d, "k").select("k", "u", "v", "g").collect())
        assert got == want
