"""Removal of lines repeated across documents, over levelled runs of hashes.

``LineRuns`` keeps what is known about the lines of a growing corpus as sorted
runs: Parquet tables with one row per line (a 128-bit hash), the number of
documents holding it and the largest ``doc_id`` among them. Batches come by
descending ``doc_id``, so the batch that brings a line first also has the
document that keeps it. Each new batch is merge-joined with the runs: lines that
they lack (the anti-join) enter with their largest ``doc_id``, known ones only
add to the number of documents. The outcome is a run of its own at level 0; when
a level has ``fan_out`` runs they are merged into one run of the next level, so a
corpus of n batches has a few runs per level and every line is rewritten about
log(n) times.

``drop_repeated_lines`` then looks the lines of the documents up: those found in
``min_docs`` documents or more stay only in the largest ``doc_id``.

Lines are compared without blanks at their ends and with A-Z as a-z, and count
from ``min_chars`` characters. A null or empty text is one empty line. Rows
sharing a ``doc_id`` are parts of one document; rows without one are neither
counted nor changed. Batches must not share documents; ids are numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinestat.llm.common import BLANKS, ascii_lower, read_table, stored

MIN_CHARS, MIN_DOCS = 40, 5
BATCHES, FAN_OUT = 4, 4


def line_key(line: Column) -> Column:
    return ascii_lower(F.trim(line, F.lit(BLANKS)))


def line_hash(key: Column) -> Column:
    """128 bits: two 64-bit hashes with different beginnings."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def long_line_hashes(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Hashes of the distinct lines of a text that are long enough."""
    keys = F.transform(F.filter(F.split(text, "\n"), lambda line: F.length(line) >= min_chars), line_key)
    return F.transform(F.array_distinct(F.filter(keys, lambda key: F.length(key) >= min_chars)), line_hash)


class LineRuns:
    """Sorted runs (line, n_docs, last_doc), by level. Over all runs a line has
    one row with ``last_doc``; rows of later batches have none."""

    def __init__(self, fan_out: int = FAN_OUT):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = []

    def add_batch(self, lines: DataFrame) -> None:
        """Add (doc_id, line) pairs of documents below all those added before."""
        run = lines.distinct().groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if any(self.levels):
            known = reduce(DataFrame.unionByName, self._runs()).where(F.col("last_doc").isNotNull())
            known = known.select("line", F.lit(True).alias("known")).hint("merge")
            run = run.join(known, "line", "left").select(
                "line", "n_docs", F.when(F.col("known").isNull(), F.col("last_doc")).alias("last_doc"))
        self._add(run, 0)

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _add(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("line"), "line_run"))
        if len(self.levels[level]) == self.fan_out:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._add(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("line").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def repeated(self, min_docs: int) -> DataFrame:
        """Lines of ``min_docs`` documents or more, and the last document."""
        runs = self._runs()
        known = runs[0] if len(runs) == 1 else self._merged(runs)
        return known.where(F.col("n_docs") >= min_docs).select("line", "last_doc")


def repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                   batches: int = BATCHES) -> DataFrame:
    """Per document the hashes of the lines it must lose: doc_id, lost."""
    shares = [1 - (number + 1) / batches for number in range(batches - 1)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares).alias("bounds")).first().bounds if shares else None
    batch = sum([(F.col("doc_id") <= bound).cast("int") for bound in bounds or []], F.lit(0)).alias("batch")
    pairs = docs.where(F.col("doc_id").isNotNull()).select(
        batch, "doc_id", F.explode(long_line_hashes(F.col("text"), min_chars)).alias("line"))
    lines = stored(pairs, "document_lines")
    runs = LineRuns()
    for number in range(batches):
        runs.add_batch(lines.where(F.col("batch") == number).select("doc_id", "line"))
    return (lines.join(runs.repeated(min_docs), "line").where(F.col("doc_id") != F.col("last_doc"))
            .groupBy("doc_id").agg(F.collect_set("line.a").alias("lost")))


def kept_lines(text: Column, lost: Column) -> Column:
    """The lines of a text without those whose hash is in ``lost``."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.when(lost.isNull(), lines).otherwise(F.filter(
        lines, lambda line: ~F.array_contains(lost, F.xxhash64(line_key(line)))))


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the repeated lines gone from ``text``."""
    lost = repeated_lines(docs, min_docs, min_chars).select(F.col("doc_id").alias("__doc"), F.col("lost").alias("__lost"))
    text = F.when(F.col("__lost").isNull(), F.col("text")).otherwise(
        F.array_join(kept_lines(F.col("text"), F.col("__lost")), "\n"))
    return docs.join(lost, docs["doc_id"] == lost["__doc"], "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and digest of what is left, per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = docs.join(repeated_lines(docs), "doc_id", "left").select(
        "doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("bigint").alias("n_lines"),
        kept_lines(F.col("text"), F.col("lost")).alias("kept"))
    return kept.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                       F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"))
