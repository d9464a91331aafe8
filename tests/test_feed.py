"""The feed line parser against a character-by-character Python parser of
the same CSV rules, on the feed tables and on odd lines made up here."""

from __future__ import annotations

import os
import re

import pytest

from cinestat import schemas
from cinestat.sources import feed

INT = re.compile(r"[+-]?[0-9]+\Z")
DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\Z")


def split_csv(s):
    """Fields of one CSV line, or None when quotes are misused."""
    fields, i, n = [], 0, len(s)
    while True:
        if i < n and s[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if s[j] == '"':
                    if j + 1 < n and s[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(s[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and s[j] not in ',"':
                j += 1
            if j < n and s[j] == '"':
                return None
            fields.append(s[i:j])
            i = j
        if i == n:
            return fields
        if s[i] != ",":
            return None
        i += 1


def classify(line, spec):
    """(status, typed values) of one line under the feed rules."""
    text = line[:-1] if line.endswith("\r") else line
    fields = split_csv(text)
    first = fields[0] if fields else text.split(",")[0]
    if text == "" or first == spec.header:
        return "skipped", None
    if fields is None or len(fields) != len(spec.fields):
        return "rejected", None
    values = []
    for raw, f in zip(fields, spec.fields):
        if raw == "":
            if f.required:
                return "rejected", None
            values.append(None)
        elif f.kind == "int":
            if not INT.match(raw) or not -2**63 <= int(raw) < 2**63:
                return "rejected", None
            values.append(int(raw))
        elif f.kind == "dec":
            if not DEC.match(raw):
                return "rejected", None
            values.append(float(raw))
        else:
            values.append(raw)
    return "record", tuple(values)


# Odd feed lines, all made up for the tests.
ODD_LINES = {
    "ratings_000001_01.csv": [
        "1,2,3.5,100", "1,2,3.5,100\r", "1,2,,", "1,2", "1,2,3.5,100,extra", "user1,2,3.5,100",
        '1,2,"4,5",100', '1,2,"4.5",100', "1,2,12.5e,100", "1,2,1e3,100", "", "\r",
        "user_id,movie_id,rating,rated_at", "1,2,3.5,100\r\r", '1,"2,3.5,100', "+1,-2,-0.5,7",
        "99999999999999999999,1,1.0,1", " 1,2,3.0,4", "1,2,3.0,4 ", '"1",2,3,4',
    ],
    "movies_000009.csv": [
        'movie_id,title,description,publish_date,duration,cost,income,popularity',
        '5,"A ""quoted"" title","commas, inside",2001-01-01T00:00:00.000+02:00,90,1,2,3.5',
        '6,Bad "quote",x,2001-01-01,90,1,2,3.5', '7,"",,,,,,', '8,t,d,p,n/a,1,2,3',
        '9,t,d,p,1.5,abc,2,3', ',t,d,p,1,1,1,1', '10,"unterminated,d,p,1,1,1,1',
        '11,"x"y,d,p,1,1,1,1', '12,t,d,p,1,1,1', '13,Ünïcødé 日本,  spaced  ,TBA,,-5,,',
    ],
    "movie_genres_000009.csv": [
        "1,Drama", "1,Drama ", "2, Comedy", "12", "3,", ",Drama", "movie_id,genre", "4,\"Sci, Fi\"",
        "5,drama\r", "x5,Drama",
    ],
}


def odd_feed(spark):
    rows, line_id = [], 1
    for name, lines in ODD_LINES.items():
        for no, line in enumerate(lines, start=1):
            rows.append((line_id, name, no, line))
            line_id += 1
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def expected(rows, target):
    spec = feed.FEEDS[target]
    out = []
    for r in rows:
        if not r.file_name.startswith(spec.prefix):
            continue
        status, values = classify(r.line, spec)
        if status == "record":
            out.append((r.line_id,) + values)
    return sorted(out, key=lambda x: x[0])


@pytest.mark.parametrize("target", ["movies", "movie_genres", "ratings"])
def test_odd_lines(spark, target):
    lines = odd_feed(spark)
    got = sorted((tuple(r) for r in feed.parse_feed(lines, target).collect()), key=lambda x: x[0])
    assert got == expected(lines.collect(), target)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("target", ["movies", "movie_genres", "ratings"])
def test_feed_tables(spark, data_root, table_set, target):
    path = os.path.join(data_root, table_set, "feed_lines.parquet")
    if not os.path.exists(path):
        pytest.skip("no feed table")
    lines = spark.read.parquet(path)
    got = sorted((tuple(r) for r in feed.parse_feed(lines, target).collect()), key=lambda x: x[0])
    assert got == expected(lines.collect(), target)


def test_classification_counts_add_up(spark):
    lines = odd_feed(spark)
    spec = feed.FEEDS["ratings"]
    classified = feed.classify_lines(feed.feed_lines_of(lines, spec), spec).collect()
    assert len(classified) == len(ODD_LINES["ratings_000001_01.csv"])
    for r in classified:
        assert (r.status == "rejected") == (r.reason is not None)
        assert r.status == classify(r.line, spec)[0]


def test_convert_feed_writes_tables_and_refuses_to_overwrite(spark, scratch):
    lines = odd_feed(spark)
    out = os.path.join(scratch, "tables")
    report = {r.file_name: r for r in feed.convert_feed(spark, lines, out).collect()}
    for name, raw in ODD_LINES.items():
        r = report[name]
        assert r.lines == len(raw) == r.skipped + r.records + r.rejected
    ratings = spark.read.parquet(os.path.join(out, "ratings"))
    assert ratings.schema == schemas.RATINGS
    assert ratings.count() == report["ratings_000001_01.csv"].records
    quarantined = spark.read.parquet(os.path.join(out, "quarantine", "ratings"))
    assert quarantined.count() == report["ratings_000001_01.csv"].rejected
    with pytest.raises(FileExistsError):
        feed.convert_feed(spark, lines, out)
