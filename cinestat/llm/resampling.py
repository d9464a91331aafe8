"""Resampling of a corpus towards a target distribution.

Documents are drawn in proportion to how much more likely their word features
(single words and pairs of neighbours) are in the target texts than in the corpus:

1. features are hashed to ``BUCKETS`` buckets and counted over both tables, which
   leaves a table of fixed size;
2. a bucket's gain is the logarithm of its smoothed ratio of frequencies, a
   document's weight the mean gain of its features;
3. Gumbel noise, fixed by the ``doc_id`` and a seed, is added to the weight. The
   highest sums are a sample without replacement, the weights being log-odds.

Texts are read in Arrow batches. The features of a batch are interned in an
open-addressed table of NumPy arrays: XXH64 keys choose the slots, and the bytes
are compared before two occurrences share one. Slots hold bucket and count, so
every distinct feature of the batch is hashed to its bucket once, and gains are
gathered by the slots of a document's features.

A null text has no features and weight 0. Rows without ``doc_id`` get no noise
and are never drawn; repeated rows are weighed alike and drawn side by side.
Columns besides ``doc_id`` and ``text`` are ignored. With an empty target or an
empty corpus all gains follow from the smoothing alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from cinestat.llm.common import read_table, stored
from cinestat.llm.numbering import numbered

BUCKETS = 10_000
MIN_WORDS, PERCENT, SEED = 20, 25, 7
BYTES_AT_ONCE = 1 << 20

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_IN_WORD = np.array([chr(b).isascii() and chr(b).isalnum() or b > 127 for b in range(256)])
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass
class Words:
    """The words of some texts, one blank apart in ``line`` (padded at its end),
    as begin and end, with the number of words before each text and the last."""
    line: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def find_words(texts: list[bytes]) -> Words:
    raw = np.frombuffer(b"\n".join(texts).translate(_LOWER) + b"\n", np.uint8)
    inside = _IN_WORD[raw]
    change = np.flatnonzero(np.diff(inside, prepend=False))
    begin, end = change[::2], change[1::2]
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    kept = inside.copy()
    kept[end] = True                             # the first character behind a word
    line = np.where(inside, raw, np.uint8(32))[kept]
    size = end - begin
    at = np.cumsum(size + 1) - size - 1
    return Words(np.pad(line, (0, 8)), at, at + size, np.searchsorted(begin, starts))


def _same_bytes(line: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes at ``a`` and ``b`` agree, eight at a time."""
    eight = np.ndarray(len(line) - 7, "<u8", line, strides=(1,))
    same, open_ = np.ones(len(a), bool), np.arange(len(a))
    while len(open_):
        left = size[open_]
        same[open_] &= (eight[a[open_]] ^ eight[b[open_]]) & _FIRST_BYTES[np.minimum(left, 8)] == 0
        a, b, size = a + 8, b + 8, size - 8
        open_ = open_[(left > 8) & same[open_]]
    return same


class FeatureTable:
    """Distinct features of some texts: ``slots`` has the slot of every word,
    then of every pair of neighbours, and each slot its bucket and count.
    ``word`` has the number of the word that each feature begins with."""

    def __init__(self, words: Words):
        line, n = words.line, len(words.begin)
        names = line[:-9].tobytes().split(b" ") if n else []
        names += map(b" ".join, zip(names, names[1:]))
        keys = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
        last = words.first[1:][np.diff(words.first) > 0] - 1      # the last word of a text has no neighbour
        kept = np.delete(np.arange(len(names)), n + last[:-1])
        self.word = kept - n * (kept >= n)
        begin, end, keys = words.begin[self.word], words.end[self.word + (kept >= n)], keys[kept]
        capacity = 1 << (2 * len(kept)).bit_length()
        owner = np.full(capacity, -1)                         # the feature that a slot was taken for
        self.slots = np.empty(len(kept), np.int64)
        waiting, at = np.arange(len(kept)), (keys & np.uint64(capacity - 1)).astype(np.int64)
        size = end - begin
        while len(waiting):
            free = owner[at] < 0
            owner[at[free]] = waiting[free]
            held = owner[at]
            same = (keys[held] == keys[waiting]) & (size[held] == size[waiting])
            same[same] = _same_bytes(line, begin[held[same]], begin[waiting[same]], size[waiting[same]])
            self.slots[waiting[same]] = at[same]
            waiting, at = waiting[~same], (at[~same] + 1) & (capacity - 1)
        taken = np.flatnonzero(owner >= 0)
        chosen = map(names.__getitem__, kept[owner[taken]].tolist())
        self.bucket = np.zeros(capacity, np.int64)
        self.bucket[taken] = np.fromiter(map(zlib.crc32, chosen), np.int64, len(taken)) % BUCKETS
        self.count = np.bincount(self.slots, minlength=capacity)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut to about ``BYTES_AT_ONCE`` of text, at least one row each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in _pieces(batches):
            table = FeatureTable(find_words(_texts(batch)))
            np.add.at(total, table.bucket, table.count)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    rows = (docs.select("text").mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())         # at most BUCKETS rows
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's ratio of frequencies."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_features and weight."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            words = find_words(_texts(batch))
            table, first = FeatureTable(words), words.first
            by_word = np.bincount(table.word, gains[table.bucket][table.slots], first[-1]).astype(np.int64)
            total = np.append(0, np.cumsum(by_word))
            n_words = np.diff(first)
            n_features = n_words + np.maximum(n_words - 1, 0)
            weight = (total[first[1:]] - total[first[:-1]]) // np.maximum(n_features, 1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words), pa.array(n_features), pa.array(weight)],
                                  ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED) -> DataFrame:
    """Weight and score of every row of ``docs``, and the rank (from 1) of those
    drawn: ``percent`` of the documents with ``min_words`` words or more."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    uniform = (drawn_by.cast("double") + 0.5) / 2.0 ** 32
    # Stored, so that finding the ranges of scores does not weigh all texts again.
    scored = (stored(weights(docs, gains), "weights")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
              .withColumn("open", (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()))
    ranked = numbered(scored, [F.desc("open"), F.desc("score"), F.asc("doc_id")])
    n_drawn = ranked.where("open").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(
        F.col("open") & (F.col("rank") < n_drawn), F.col("rank") + 1).alias("rank"))


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of ``documents`` towards the texts of ``benchmark``."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
