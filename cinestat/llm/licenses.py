"""Licence notices found by Dice coefficient over word bigrams.

Texts are compared with licence templates, short notices and full texts, as
sets of adjacent word pairs: dice = 2 * shared / (pairs of one + pairs of the
other). Compared are a text's lines, its paragraphs of two or more lines, and,
for notices inside longer lines or over several paragraphs, the word windows
closest to a template.

A passage that reaches ``threshold`` t shares at least t / (2 - t) of the
template's pairs. So it also has a number of the template's longest pairs,
which are rare elsewhere; texts without them are not compared any further.

Null and empty texts carry no licence. Each row is judged on its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, LongType, StringType, StructField, StructType,
)

from cinestat.llm.common import read_table

THRESHOLD = 0.75

# Short licence notices as commonly placed in files and pages, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
                   "to in writing, software distributed under the License is distributed on an \"AS IS\" "
                   "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
                   "License for the specific language governing permissions and limitations under the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the "
                     "LICENSE file."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or "
                "neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions: The above copyright notice "
            "and this permission notice shall be included in all copies or substantial portions of the "
            "Software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

# Licences named in one short sentence.
NAMED = [
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("ISC", "ISC License"),
    ("MIT", "MIT License"), ("MPL-2.0", "Mozilla Public License, version 2.0"), ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"), ("OFL-1.1", "SIL Open Font License, Version 1.1"),
]
GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
FULL_TEXTS = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0",
              "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "NCSA", "OFL-1.1", "Unlicense"]


@cache
def all_templates() -> list[tuple[str, str]]:
    """``TEMPLATES``, the variants of notices that differ in a name or version,
    and the full licence texts."""
    found = TEMPLATES + [(spdx, f"{verb} under the {name}.") for spdx, name in NAMED for verb in ("Licensed", "Released")]
    for spdx, kind, version in GNU:
        name = f"GNU {kind} Public License"
        found += [(spdx, f"{verb} under the {name}, version {version}.") for verb in ("This work is licensed", "Licensed", "Released")]
        found += [(spdx, f"This {what} is free software{sign} you can redistribute it and/or modify it under the terms of the "
                         f"{name} as published by the Free Software Foundation, {which}.")
                  for what, sign in (("program", ":"), ("library", ";"))
                  for which in (f"either version {version} of the License, or (at your option) any later version", f"version {version}")]
    for code, name in CREATIVE_COMMONS.items():
        for version, area in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")):
            spdx = f"CC-{code}-{version}"
            found += [(spdx, f"Licensed under CC {code} {version}."),
                      (spdx, f"This work is licensed under a Creative Commons {name} {version} {area} License."),
                      (spdx, f"Licensed under the Creative Commons {name} {version} License.")]
    texts = {name: (files("cinestat.llm") / "license_texts" / f"{name}.txt").read_text("utf-8") for name in FULL_TEXTS}
    # These differ from a text at hand in their name and a few clauses; with
    # the name put in, they are closer to their own template than to the other.
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU(\s+)General", r"GNU\1Affero General", texts["GPL-3.0"])
    for code, base in (("BY-NC", "BY"), ("BY-ND", "BY"), ("BY-NC-ND", "BY"), ("BY-NC-SA", "BY-SA")):
        old, new = CREATIVE_COMMONS[base], CREATIVE_COMMONS[code]
        texts[f"CC-{code}-4.0"] = re.sub(rf"{old}(?=\s+4\.0)", new, texts[f"CC-{base}-4.0"])
    return found + list(texts.items())


NOTICE = StructType([
    StructField("license", StringType()), StructField("dice", DoubleType()),
    StructField("start", LongType()), StructField("end", LongType())])

_WORD = re.compile(r"[^\W_]+")


def word_pairs(text: str) -> frozenset[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return frozenset(zip(words, words[1:]))


class Matcher:
    """Licence templates with the rare word pairs that lead to them."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        self.templates = [(name, p, len(_WORD.findall(text))) for name, text in templates if (p := word_pairs(text))]
        self.threshold = threshold
        self.owners: dict[tuple[str, str], list[int]] = {}
        self.needed = []
        for number, (_, pairs, _) in enumerate(self.templates):
            shared = ceil(len(pairs) * threshold / (2 - threshold) - 1e-9)
            rare = sorted(pairs, key=lambda p: (-len(p[0]) - len(p[1]), p))[:ceil(0.7 * len(pairs))]
            if len(rare) + shared <= len(pairs):
                rare = sorted(pairs)
            self.needed.append(len(rare) + shared - len(pairs))
            for pair in rare:
                self.owners.setdefault(pair, []).append(number)

    def near(self, pairs: frozenset[tuple[str, str]]) -> list[int]:
        """The templates that some passage with only these pairs may match."""
        hits = Counter(number for pair in self.owners.keys() & pairs for number in self.owners[pair])
        return [number for number, n in hits.items() if n >= self.needed[number]]

    def best(self, passage: str) -> tuple[float, str] | None:
        """The closest template and its Dice coefficient, if high enough."""
        pairs = word_pairs(passage)
        scored = [(2 * len(pairs & known) / (len(pairs) + len(known)), name)
                  for name, known, _ in map(self.templates.__getitem__, self.near(pairs))]
        found = max(scored, default=(0.0, ""))
        return found if found[0] >= self.threshold else None

    @staticmethod
    def passages(text: str) -> Iterator[tuple[int, int]]:
        """Spans of the lines, and of runs of two or more non-empty lines."""
        start = began = lines = 0
        for line in [*text.split("\n"), ""]:
            if line:
                yield start, start + len(line)
                lines += 1
            else:
                if lines > 1:
                    yield began, start - 1
                began, lines = start + 1, 0
            start += len(line) + 1

    def windows(self, pairs: list[tuple[str, str]], number: int) -> Iterator[tuple[int, float, int, int]]:
        """Windows of ``pairs`` that match a template: (score, dice, first
        pair, last pair). A window's dice reaches the threshold t when 2 / t
        for each shared pair, less one for each pair, reaches the template's
        size; the sum is followed from a shared pair for as long as it helps.
        The score takes unshared pairs from shared ones, to compare templates."""
        _, known, words = self.templates[number]
        gain, longest = 2 / self.threshold - 1, ceil(words * (2 - self.threshold) / self.threshold)
        places = [i for i, pair in enumerate(pairs) if pair in known]
        following = 0
        for place in places:
            if place < following:
                continue
            seen, total, shared, top = set(), 0.0, 0, (0.0, 0, 0, place)
            for at in range(place, min(place + longest, len(pairs))):
                pair = pairs[at]
                if pair in seen:
                    continue
                seen.add(pair)
                if pair in known:
                    total, shared = total + gain, shared + 1
                    if total > top[0]:
                        top = (total, shared, len(seen) + len(known), at)
                else:
                    total -= 1
                    if total < 0:
                        break
            _, shared, both, last = top
            if 2 * shared >= self.threshold * both:
                yield 3 * shared - both, 2 * shared / both, place, last
                following = last + 1
            else:
                following = place + max(1, (at - place) // 4)

    def notices(self, text: str | None) -> list[dict]:
        """Matching passages by position (code points, end exclusive)."""
        text = text or ""
        near = self.near(word_pairs(text))
        if not near:
            return []
        found = [(start, end, *best) for start, end in self.passages(text) if (best := self.best(text[start:end]))]
        # A line that is part of a closer paragraph is no notice of its own.
        found = [p for p in found if not any(w[2] > p[2] and w[0] <= p[0] and p[1] <= w[1] for w in found)]
        # Lower case may change a text's length, so words are lowered one by one.
        spans = [(m.start(), m.end(), m.group().lower()) for m in _WORD.finditer(text)]
        pairs = [(a[2], b[2]) for a, b in zip(spans, spans[1:])]
        inside = [(score, dice, self.templates[number][0], spans[first][0], spans[last + 1][1])
                  for number in near for score, dice, first, last in self.windows(pairs, number)]
        # Of a passage and a window that share half of either, the closer one counts.
        same = lambda a, b: 2 * (min(a[1], b[1]) - max(a[0], b[0])) >= min(a[1] - a[0], b[1] - b[0])
        chosen = []
        for _, dice, name, start, end in sorted(inside, reverse=True):
            window = (start, end, dice, name)
            if not any(same(window, w) for w in chosen) and not any(
                    p[2] >= dice and 2 * (min(end, p[1]) - max(start, p[0])) >= end - start for p in found):
                chosen.append(window)
        found = [p for p in found if not any(w[2] > p[2] and same(w, p) for w in chosen)]
        return [{"license": name, "dice": dice, "start": start, "end": end}
                for start, end, dice, name in sorted(found + chosen)]


def license_notices(text: Column, templates: list[tuple[str, str]] | None = None,
                    threshold: float = THRESHOLD) -> Column:
    """The licence notices in ``text``: array of (license, dice, start, end)."""
    matcher = Matcher(all_templates() if templates is None else templates, threshold)

    @F.arrow_udf(ArrayType(NOTICE))
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()),
                                   ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([matcher.notices(t.as_py()) for t in texts], kind)

    return scan(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licences (distinct, in order) and their notices."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", license_notices(F.col("text")).alias("notices")).select(
        "doc_id",
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"),
        F.size("notices").cast("bigint").alias("n_notices"),
        F.array_max("notices.dice").alias("best_dice"), "notices")
