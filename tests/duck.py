"""Run checking SQL with DuckDB over a folder of Parquet tables."""

from __future__ import annotations

import os

import duckdb

TABLES = ("movies", "movie_genres", "ratings", "feed_lines", "movies_next", "festival_ratings")


def run(sql: str, folder: str | None = None, tables: dict | None = None):
    con = duckdb.connect()
    if folder:
        for t in TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (tables or {}).items():
        con.register(name, frame)
    return con.execute(sql).fetchall()
