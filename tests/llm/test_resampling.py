"""Resampling against plain Python. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from cinestat.llm import resampling

SCHEMA = "doc_id bigint, text string, weight int, rank string"


def plain_features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10000


def plain(texts, target):
    s, t = (Counter(bucket(f) for x in table for f in plain_features(x)) for table in ([x for _, x in texts], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
    rows = []
    for i, text in texts:
        found = plain_features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    open_ = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(open_[:25 * len(open_) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def test_resampling_matches_plain_python(spark):
    rng = random.Random(4)
    words = ["Wort", "café", "A1", "the", "x" * 40, "日本", "b_c", "don't", "\x7f", "Z-9"]
    texts = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 19, 20, 60])))) for i in range(300)]
    texts += [(400, None), (401, ""), (402, " \n,;"), (403, "word\n" * 60000), (404, texts[5][1])]
    target = ["the café the café", None, "", "日本 A1"]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in texts], SCHEMA)
    items = spark.createDataFrame([(1, t) for t in target], "item_id long, text string")
    assert sorted(map(tuple, resampling.resample(docs, items).collect())) == plain(texts, target)


def test_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b " * 30, 1, "r")] * 3 + [(1, "a b " * 30, 1, "r")] * 4, SCHEMA)
    got = resampling.resample(docs, docs.limit(0)).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in got) == [(0, 0)] * 3 + [(1, 0)] * 3 + [(1, 1)]
    assert resampling.resample(docs.limit(0), docs).count() == 0


def test_table_tells_features_with_equal_keys_apart(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda feature: 5)
    table = resampling.FeatureTable(resampling.find_words([b"one two three one", b"", b"two three threefold"]))
    counts = sorted(table.count[table.count > 0].tolist())
    assert counts == [1, 1, 1, 1, 2, 2, 2, 2] and len(np.unique(table.slots)) == 8
