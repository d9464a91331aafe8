"""Corpus operators on whole tables against plain Python. The odd rows added to
them, with their keys, addresses and passwords, are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from cinestat.llm import benchmark_leaks, chat, lines, personal_data, secrets
from cinestat.llm.common import read_table

SECRET = 'api_key = "Zk3Jd82hLq0PwmX7" and password:hunter2 token: aaaa.bbbb=cc'
PERSONAL = "a.b@c.example.org, +1 (202) 555-0143, 4111-1111-1111-1111, 10.20.30.40.50, 1.2.3.999"
SHARED = "A closing line that very many of the documents have in common."


@pytest.fixture(scope="module")
def docs(spark, data_root):
    """The smallest table with nulls, empty, repeated and very long texts."""
    rng = random.Random(4)
    long_text = "\n".join(" ".join(rng.choice([SECRET, PERSONAL, "word", "Ünïcode", "x" * 30]) for _ in range(9)) for _ in range(900))
    odd = [None, "", "\n\n", " ", SECRET, PERSONAL, SECRET, long_text, f"😀 {PERSONAL}\n{SHARED}"] + [f"{i}\n\t{SHARED.upper()}" for i in range(6)]
    rows = spark.createDataFrame([(-i, text) for i, text in enumerate(odd, 1)], "doc_id bigint, text string")
    return read_table(spark, f"{data_root}/sf0.001", "documents").select("doc_id", "text").unionByName(rows)


@pytest.fixture(scope="module")
def texts(docs):
    return dict(map(tuple, docs.collect()))


def matches(kind, pattern, text, passes=lambda m: True):
    return [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if passes(m)]


def in_kind_order(spans, kinds):
    return [(kind, start, end) for start, kind, end in sorted(spans, key=lambda s: (s[0], kinds.index(s[1])))]


def known(found):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.known] for r in found.select("doc_id", "known").collect()}


def test_known_secrets(docs, texts):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    def plain(text):
        spans = matches("assign", assign, text, lambda m: len(m[2]) >= 8)
        spans += matches("access", "AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 16)
        return in_kind_order(spans + matches("hex", "[0-9a-f]+", text, lambda m: len(m[0]) >= 32), secrets.KINDS)
    assert known(secrets.find_secrets(docs)) == {i: plain(t or "") for i, t in texts.items()}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_known_personal_data(docs, texts):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    def plain(text):
        spans = matches("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
        spans += matches("ip", r"[0-9]+(\.[0-9]+){3}", text, lambda m: max(map(int, m[0].split("."))) <= 255)
        spans += matches("card", r"[0-9]([ -]?[0-9])+", text, lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m)))
        spans += matches("phone", r"\+[0-9][ ().0-9-]+[0-9]", text, lambda m: 9 <= len(digits(m)) <= 15)
        return in_kind_order(spans, personal_data.KINDS)
    found = personal_data.find_personal_data(docs)
    assert known(found) == {i: plain(t or "") for i, t in texts.items()}
    assert found.where(F.size(F.array_except("known", "spans")) > 0).count() == 0


def test_repeated_lines(docs, texts):
    ascii_lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    key = lambda line: ascii_lower(line.strip(" \t\n\v\f\r"))
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    goes = lambda i, k: len(k) >= 40 and len(holders[k]) >= 5 and i != max(holders[k])
    want = {i: None if t is None else "\n".join(line for line in t.split("\n") if not goes(i, key(line))) for i, t in texts.items()}
    assert want != texts
    assert dict(map(tuple, lines.drop_repeated_lines(docs).collect())) == want


@pytest.mark.parametrize("literal_parts", [benchmark_leaks.MAX_FILTER_PARTS, 0])
def test_benchmark_passages(spark, data_root, docs, texts, monkeypatch, literal_parts):
    monkeypatch.setattr(benchmark_leaks, "MAX_FILTER_PARTS", literal_parts)
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = read_table(spark, f"{data_root}/sf0.001", "benchmark").select(F.col("item_id").cast("string"), "text")
    items = items.unionByName(spark.createDataFrame([("none", None), ("empty", "?"), ("short", "Api key!")], items.schema))
    windows = collections.defaultdict(set)
    for item, text in items.collect():
        words = cut(text)
        for at in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[at:at + 10])].add(item)
    want = {}
    for i, text in texts.items():
        words, hit, found = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if (run := tuple(words[at:at + size])) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[run]
        if hit:
            want[i] = (len(hit), sorted(found))
    got = benchmark_leaks.benchmark_hits(docs, items)
    assert want and {r.doc_id: (r.n_hit, r["items"]) for r in got.collect()} == want


def test_conversations_read_back(texts):
    for text in texts.values():
        turns = [{"role": "user", "text": text or ""}, {"role": "assistant", "text": f"### {text}"}]
        assert chat.parse(chat.render(turns)["formatted"]) == turns
