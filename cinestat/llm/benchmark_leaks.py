"""Benchmark passages in training documents, by hashed word windows.

Every benchmark item is cut into windows of ``WINDOW`` consecutive words (an
item with fewer words is one window). Their hashes form a set that is sent to
every task, and the windows of all documents that share half a window with the
benchmark are looked up in it; a second, independent hash confirms each hit.
Words are runs of letters, digits and any non-ASCII characters, with A-Z read as
a-z.

The set is broadcast up to ``MAX_SENT_WINDOWS`` windows (about 100 MB); with
more, Spark is left to join the two sides by hash.

Null and empty texts have no words and never match. Rows alike in ``doc_id``
and text share one result, and every row of ``docs`` keeps its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinestat.llm.common import ascii_lower, let, read_table, stored

WINDOW = 10
MAX_SENT_WINDOWS = 2_000_000
MAX_FILTER_PARTS = 20_000
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def windows(words: Column, length: int) -> Column:
    """All runs of ``length`` words: (at, length, hash, check)."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1))).otherwise(
        F.array().cast("array<int>"))
    runs = F.transform(starts, lambda i: F.struct(i.alias("at"), F.slice(words, i, length).alias("run")))
    return F.transform(runs, lambda r: F.struct(r["at"].alias("at"), F.lit(length).alias("length"),
                                                F.xxhash64(r["run"]).alias("hash"), F.hash(r["run"]).alias("check")))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the benchmark: item_id, length, hash, check."""
    worded = items.select("item_id", text_words(F.col("text")).alias("words"))
    whole = [F.when(F.size("words") == n, windows(F.col("words"), n)) for n in range(1, window)]
    found = F.coalesce(*whole, windows(F.col("words"), window))
    return worded.select("item_id", F.explode(found).alias("w")).select(
        "item_id", "w.length", "w.hash", "w.check").distinct()


def may_match(worded: DataFrame, items: DataFrame, shortest: int) -> DataFrame:
    """``worded`` without texts that can hold no window of ``shortest`` words
    or more.

    Every such window spans half a window that starts at a multiple of the
    stride, so only those halves of a text need looking up: in a literal set,
    or by a join where the benchmark has too many halves for one.
    """
    half = (shortest + 1) // 2
    stride = shortest - half + 1
    parts = (items.select(F.explode(windows(text_words(F.col("text")), half)).alias("w"))
             .select(F.col("w.hash").alias("part")).distinct())
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - half + 1, F.lit(1)), F.lit(stride))
    long_enough = worded.where(F.size("words") >= half)
    few = parts.limit(MAX_FILTER_PARTS + 1).collect()
    if len(few) <= MAX_FILTER_PARTS:
        hashes = [row.part for row in few]
        return long_enough.where(let(F.col("words"), lambda w: F.exists(
            starts(w), lambda i: F.xxhash64(F.slice(w, i, half)).isin(hashes))))
    halves = F.transform(starts(F.col("words")), lambda i: F.xxhash64(F.slice("words", i, half)))
    found = (long_enough.select("text_hash", F.explode(F.array_distinct(halves)).alias("part"))
             .join(parts, "part", "left_semi").select("text_hash").distinct())
    return long_enough.join(found, "text_hash", "left_semi")


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents with benchmark passages, by ``doc_id`` and hash of the text:
    words hit, and the items found (as sorted strings)."""
    known = item_windows(items, window).cache()
    lengths = [row.length for row in known.select("length").distinct().collect()]      # at most ``window`` values
    few = known.count() <= MAX_SENT_WINDOWS
    hashes = known.select("length", "hash", "check").distinct()
    worded = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text_words(F.col("text")).alias("words"))
    every = F.concat(*[windows(F.col("words"), n) for n in sorted(lengths)]) if lengths else windows(F.col("words"), window)
    if lengths:
        worded = may_match(worded, items, min(lengths))
    hits = (worded.select("doc_id", "text_hash", F.explode(every).alias("w")).select("doc_id", "text_hash", "w.*")
            .join(F.broadcast(hashes) if few else hashes, ["length", "hash", "check"]))
    passages = stored(hits.groupBy("doc_id", "text_hash", "length", "hash", "check")
                      .agg(F.collect_set("at").alias("places")), "benchmark_passages")
    covered = (passages.select("doc_id", "text_hash", F.explode("places").alias("at"), "length")
               .select("doc_id", "text_hash", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1)).alias("word"))
               .distinct().groupBy("doc_id", "text_hash").agg(F.count("*").alias("n_hit")))
    found = (passages.drop("places").join(F.broadcast(known) if few else known, ["length", "hash", "check"])
             .select("doc_id", "text_hash", F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list("item")).alias("items")))
    same = covered["doc_id"].eqNullSafe(found["doc_id"]) & (covered["text_hash"] == found["text_hash"])
    return covered.join(found, same).select(covered["doc_id"], covered["text_hash"], "n_hit", "items")


def _same_text(docs: DataFrame, hits: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(hits["hit_doc"]) & (F.xxhash64(docs["text"]) == hits["hit_text"])


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage."""
    hits = benchmark_hits(docs, items, window).select(F.col("doc_id").alias("hit_doc"), F.col("text_hash").alias("hit_text"))
    return docs.join(hits, _same_text(docs, hits), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, words hit and items found of every document."""
    docs = read_table(spark, data_dir, "documents")
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.size(text_words(F.col("text"))).cast("bigint").alias("n_words"))
    same = sized["doc_id"].eqNullSafe(hits["doc_id"]) & (sized["text_hash"] == hits["text_hash"])
    items = F.coalesce("items", F.array().cast("array<string>"))
    return sized.join(hits, same, "left").select(
        sized["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))
