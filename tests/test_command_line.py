"""The command line runs jobs, conversions and the report set."""

from __future__ import annotations

import glob
import os

from cinestat import schemas
from cinestat.__main__ import main
from cinestat.sources import read_tables, write_csv_table
from tests import fixture_tables
from tests.conftest import normalise


def test_job_writes_parquet(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "movie_mean_rating")
    main(["job", "movie_mean_rating", "--data", folder, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_convert_csv_then_read(spark, scratch):
    tables = fixture_tables.tables(spark)
    src, dst = os.path.join(scratch, "csv"), os.path.join(scratch, "parquet")
    for name, df in tables.items():
        write_csv_table(df, os.path.join(src, f"{name}.csv"))
    main(["convert-csv", "--data", src, "--out", dst])
    back = read_tables(spark, dst)
    assert back["movies"].schema == schemas.MOVIES
    assert normalise(back["ratings"].collect()) == normalise(tables["ratings"].collect())


def test_job_from_csv_to_one_ordered_report(spark, scratch):
    tables = fixture_tables.tables(spark)
    src, out = os.path.join(scratch, "csv"), os.path.join(scratch, "report")
    for name in ("ratings", "movie_genres"):
        write_csv_table(tables[name], os.path.join(src, f"{name}.csv"))
    main(["job", "genre_rating_summary", "--data", src, "--format", "csv", "--out", out, "--out-format", "csv"])
    (report,) = glob.glob(os.path.join(out, "*.csv"))
    with open(report, encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "genre,avg_rating,movie_count"
    assert [line.split(",")[0] for line in lines[1:]] == ["Comedy", "Drama"]
