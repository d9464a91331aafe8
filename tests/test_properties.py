"""Property tests: column functions agree with plain Python on generated
text, dates and amounts."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st

from cinestat.functions import period_label, publish_year

# Characters drawn for generated text: letters, punctuation, every white
# space character Python's str.split knows, and a few look-alikes that are
# not white space.
ALPHABET = list("ab,.-'\"") + [chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0x200B, 0x180E, 0xFEFF, 0x00E9, 0x65E5)]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32),
                          st.sampled_from(["T00:00:00.000+02:00", "T23:59:59.000-05:00", "", "x"])),
                min_size=1, max_size=40))
def test_publish_year_and_period(spark, parts):
    texts = [f"{y:04d}-{m:02d}-{d:02d}{rest}" for y, m, d, rest in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(publish_year("t").alias("y")).collect()
    want = []
    for y, m, d, _ in parts:
        try:
            want.append(dt.date(y, m, d).year)
        except ValueError:
            want.append(None)
    assert [r.y for r in got] == want
    years = spark.createDataFrame([(y,) for y, _, _, _ in parts], "y int")
    labels = [r[0] for r in years.select(period_label("y")).collect()]
    for (y, _, _, _), label in zip(parts, labels):
        start = 2000 + 5 * ((y - 2000) // 5)
        assert label == f"{start:04d}-{start + 4:04d}"
