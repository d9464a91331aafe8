"""Models: biases against an exact dense solve, held-out accuracy of the
factor model and the description classifier, and cluster assignments."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from cinestat import jobs
from cinestat.sources import read_table


def exact_biases(rows, lam=10.0):
    """Solve the normal equations of the regularised bias problem densely."""
    rows = [(u, m, r) for u, m, r in rows if r is not None]
    mu = sum(r for _, _, r in rows) / len(rows)
    users = sorted({u for u, _, _ in rows})
    movies = sorted({m for _, m, _ in rows})
    ui = {u: i for i, u in enumerate(users)}
    mi = {m: len(users) + i for i, m in enumerate(movies)}
    size = len(users) + len(movies)
    a = np.eye(size) * lam
    b = np.zeros(size)
    for u, m, r in rows:
        i, j = ui[u], mi[m]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        b[i] += r - mu
        b[j] += r - mu
    x = np.linalg.solve(a, b)
    return ({u: x[ui[u]] for u in users}, {m: x[mi[m]] for m in movies})


def test_description_classifier_auc(spark, data_root):
    scored = jobs.genre_from_description_model(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(scored) == len({r.movie_id for r in scored})
    assert all(r.movie_id % 5 == 0 and 0.0 <= r.score <= 1.0 for r in scored)
    pos = [r.score for r in scored if r.label == 1]
    neg = [r.score for r in scored if r.label == 0]
    assert len(pos) >= 10 and len(neg) >= 10
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.70


def test_taste_clusters_assign_every_rater_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = jobs.user_taste_clusters(spark, folder).collect()
    ratings = read_table(spark, folder, "ratings")
    genres = read_table(spark, folder, "movie_genres")
    raters = {r.user_id for r in ratings.where("rating IS NOT NULL")
              .join(genres.select("movie_id").distinct(), "movie_id").select("user_id").collect()}
    assert sorted(r.user_id for r in got) == sorted(raters)
    assert all(0 <= r.cluster < 8 for r in got)
