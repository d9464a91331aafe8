"""Sessions, running and rolling aggregates against brute-force Python, and
the sketch-based estimates against exact values within their bounds."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from cinestat.plans import approx, timeseries
from cinestat.sources import read_table
from tests.conftest import normalise

# Rating times made up for the test: gaps of exactly 1800 and 1801 seconds,
# equal times, an out-of-order arrival, a NULL time and sessions that cross
# the 1800-second bucket edges.
SESSION_ROWS = [
    (1, 10, 4.0, 0), (1, 11, 3.0, 1800), (1, 12, 3.0, 3601), (1, 12, 3.0, 3601),
    (1, 13, 2.0, 1799), (1, 14, 2.0, 9000), (1, 15, 5.0, 10799), (1, 16, 5.0, 12600),
    (1, 17, 1.0, None), (2, 10, 4.0, 5000), (2, 10, 4.0, 100000), (2, 11, 4.0, 101800),
    (3, 20, 1.0, -5000), (3, 21, 1.0, -3200),
]


def brute_sessions(rows, gap=1800):
    by_user = defaultdict(list)
    for u, m, _, t in rows:
        if t is not None:
            by_user[u].append((t, m))
    out = []
    for u, items in by_user.items():
        items.sort()
        current = [items[0]]
        for t, m in items[1:]:
            if t - current[-1][0] > gap:
                out.append((u, current))
                current = []
            current.append((t, m))
        out.append((u, current))
    return sorted((u, s[0][0], s[-1][0], len(s), len({m for _, m in s})) for u, s in out)


def test_sessions_small(spark):
    df = spark.createDataFrame(SESSION_ROWS, "user_id long, movie_id long, rating double, rated_at long")
    got = sorted(tuple(r) for r in timeseries.user_rating_sessions(df).collect())
    assert got == brute_sessions(SESSION_ROWS)


def test_sessions_on_table(spark, data_root):
    ratings = read_table(spark, os.path.join(data_root, "sf0.001"), "ratings")
    got = sorted(tuple(r) for r in timeseries.user_rating_sessions(ratings).collect())
    assert got == brute_sessions([tuple(r) for r in ratings.collect()])


def test_sessions_across_days_with_at_most_three_shuffles(spark):
    # Ratings made up for the test: one session lasts over three days, others end or start at midnight.
    day = 86400
    rows = [(1, t % 7, 3.0, t) for t in range(day // 2, 3 * day + 5000, 1700)]
    rows += [(2, 1, 3.0, day - 1), (2, 1, 3.0, day + 1799), (3, 1, 3.0, day - 1), (3, 2, 3.0, day + 1800),
             (4, 1, 3.0, day), (4, 2, 3.0, day - 1800), (4, 3, 3.0, 2 * day - 1801), (4, 3, 3.0, 2 * day)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    sessions = timeseries.user_rating_sessions(df)
    assert sorted(tuple(r) for r in sessions.collect()) == brute_sessions(rows)
    plan = sessions._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count(" Exchange hashpartitioning") <= 3


def test_running_and_rolling(spark, data_root):
    ratings = read_table(spark, os.path.join(data_root, "sf0.001"), "ratings")
    rows = [r for r in ratings.collect() if r.rating is not None and r.rated_at is not None]
    per_day = defaultdict(list)
    for r in rows:
        per_day[(r.movie_id, r.rated_at // 86400)].append(r.rating)
    running = {(r.movie_id, r.day.toordinal()): r for r in
               timeseries.movie_running_rating_count(ratings).collect()}
    rolling = {(r.movie_id, r.day.toordinal()): r for r in timeseries.movie_rolling_mean(ratings, 30).collect()}
    epoch = 719163
    assert len(running) == len(per_day) == len(rolling)
    for (movie, day), values in per_day.items():
        key = (movie, day + epoch)
        upto = [v for (m, d), vs in per_day.items() if m == movie and d <= day for v in vs]
        window = [v for (m, d), vs in per_day.items() if m == movie and day - 29 <= d <= day for v in vs]
        assert running[key].day_count == len(values)
        assert running[key].running_count == len(upto)
        assert running[key].running_avg == pytest.approx(sum(upto) / len(upto))
        assert rolling[key].window_count == len(window)
        assert rolling[key].window_avg == pytest.approx(sum(window) / len(window))


@pytest.mark.parametrize("busy_from", [0, 3, 100])
def test_prior_mean_of_quiet_and_busy_movies(spark, busy_from):
    # Ratings made up for the test: equal times, a repeated row, times before 1970 and months apart, missing values.
    day = 86400
    rows = [(1, 10, 4.0, 0), (2, 10, 2.0, 0), (2, 10, 2.0, 0), (3, 10, 5.0, 1), (4, 10, 1.0, 30 * day), (5, 10, 3.0, 200 * day),
            (6, 10, 2.5, -1), (7, 10, None, 5), (8, 10, 3.0, None), (1, 11, 3.5, 7), (2, 11, 1.5, 90 * day), (9, None, 2.0, 3)]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    want = []
    used = [r for r in rows if None not in r]
    for row in used:
        before = [r[2] for r in used if r[1] == row[1] and r[3] < row[3]]
        want.append((*row, len(before), sum(before) / len(before) if before else None))
    got = timeseries.rating_against_prior_mean(table, busy_from)
    assert got.columns == [*table.columns, "prior_count", "prior_mean"]
    assert normalise(got.collect()) == normalise(want)


@pytest.fixture(scope="module")
def sf001(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return (read_table(spark, folder, "ratings"), read_table(spark, folder, "movie_genres"))


def _genre_rating_lists(ratings, genres):
    pairs = {(r.movie_id, r.genre) for r in genres.collect()}
    by_movie = defaultdict(set)
    for m, g in pairs:
        by_movie[m].add(g)
    users, values = defaultdict(set), defaultdict(list)
    for r in ratings.collect():
        if r.rating is None:
            continue
        for g in by_movie.get(r.movie_id, ()):
            users[g].add(r.user_id)
            values[g].append(r.rating)
    return users, values


def test_approx_distinct_users_within_five_percent(sf001):
    ratings, genres = sf001
    users, _ = _genre_rating_lists(ratings, genres)
    got = {r.genre: r.est_users for r in approx.approx_distinct_users_per_genre(ratings, genres).collect()}
    assert set(got) == set(users)
    for g, exact in users.items():
        assert abs(got[g] - len(exact)) <= 0.05 * len(exact)


def test_approx_median_within_one_percent_rank(sf001):
    ratings, genres = sf001
    _, values = _genre_rating_lists(ratings, genres)
    got = {r.genre: r for r in approx.approx_rating_median_per_genre(ratings, genres).collect()}
    for g, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[g].n == n
        positions = [i + 1 for i, v in enumerate(vals) if v == got[g].median_rating]
        assert any(0.49 * n <= p <= 0.51 * n + 1 for p in positions)


def test_approx_frequent_movies(sf001):
    ratings, _ = sf001
    counts = defaultdict(int)
    for r in ratings.collect():
        if r.rating is not None:
            counts[r.movie_id] += 1
    n = sum(counts.values())
    got = {r.movie_id: r.est_count for r in approx.approx_frequent_movies(ratings).collect()}
    assert {m for m, c in counts.items() if c >= 0.01 * n} <= set(got)
    for m, est in got.items():
        assert counts[m] >= 0.009 * n
        assert abs(est - counts[m]) <= 0.001 * n
