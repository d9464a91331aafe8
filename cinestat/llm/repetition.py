"""Quality rules on repetition inside a text, found with suffix arrays.

The words of a text are sorted as suffixes by prefix doubling. The longest
common prefix (LCP) of neighbouring suffixes says how far each position's
words occur again elsewhere; the positions whose LCP interval is deep enough
start a repeated passage, and the union of the passages is the repeated part
of the text. A text is rejected when that part, or its longest repeated
passage, is too large a share of the text.

Words are runs of characters other than space and the control characters
tab to carriage return. A null or empty text has no words and is rejected as
too short. Every text is judged on its own, so repeated rows and null keys
need no special treatment, and texts are held one at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinestat.llm.common import BLANKS, read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
WINDOW_WORDS = 5            # a repeat counts from this many words
MAX_REPEATED_PERCENT = 20   # of the words
MAX_LONGEST_PERCENT = 15    # of the words, for one repeated passage (also when it overlaps itself)

STATS = StructType([StructField(name, LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")])


def suffix_array(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of a sequence of small integers, and the LCP of each
    suffix with its successor in that order."""
    n = len(ids)
    rank, width, levels = ids.astype(np.int64), 1, []
    while True:
        levels.append((width, rank.astype(np.int32)))
        behind = np.zeros(n, np.int64)
        behind[:max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + behind
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
        width *= 2
        if n == 0 or rank[order[-1]] == n - 1:
            break
    left, right = order[:-1].copy(), order[1:].copy()
    lcp = np.zeros(len(left), np.int64)
    for width, rank in reversed(levels):
        inside = np.maximum(left, right) < n
        same = inside & (rank[np.where(inside, left, 0)] == rank[np.where(inside, right, 0)])
        step = same * width
        left, right, lcp = left + step, right + step, lcp + step
    return order, lcp


def repeated_words(ids: np.ndarray, at_least: int = WINDOW_WORDS) -> tuple[int, int]:
    """Words covered by passages of ``at_least`` words found twice or more
    (all occurrences), and the length of the longest such passage."""
    if len(ids) <= at_least:
        return 0, 0
    order, lcp = suffix_array(ids)
    reach = np.empty(len(ids), np.int64)
    reach[order] = np.maximum(np.append(lcp, 0), np.insert(lcp, 0, 0))
    reach[reach < at_least] = 0
    ends = np.maximum.accumulate(np.arange(len(ids)) + reach)
    return int((ends > np.arange(len(ids))).sum()), int(reach.max())


def text_stats(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The values of ``STATS`` for one text."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()                      # splits at exactly the characters of BLANKS
    lines = [line for line in raw.split(b"\n") if not line.isspace() and line]
    number = {word: i for i, word in enumerate(set(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    covered, longest = repeated_words(ids)
    blanks = len(raw) - len(raw.translate(None, BLANKS.encode()))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), covered, longest


@F.arrow_udf(STATS)
def repetition_stats(texts: pa.Array) -> pa.Array:
    rows = np.array([text_stats(text.as_py()) for text in texts], np.int64).reshape(-1, len(STATS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], STATS.names)


def too_repetitive(stats: Column) -> Column:
    """The base rule: too few words, or too many of them repeated."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]))


def acceptable(stats: Column) -> Column:
    """The base rule holds and no single repeated passage is too long."""
    return ~too_repetitive(stats) & (
        100 * stats["longest_repeat"] <= MAX_LONGEST_PERCENT * stats["n_words"])


def keep_unrepetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the repetition rules."""
    return docs.where(acceptable(repetition_stats(F.col(text))))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    return (docs.select("doc_id", repetition_stats("text").alias("stats"))
                .select("doc_id", "stats.*", too_repetitive(F.col("stats")).alias("base_failed"),
                        acceptable(F.col("stats")).alias("kept")))
