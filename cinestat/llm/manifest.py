"""A Merkle manifest of a dataset: one digest for all rows, and short proofs.

Every row is a leaf, the SHA-256 of its columns. The leaves of a source are
ordered and joined three by three until one digest is left, its subroot; the
subroots, by source, are joined in the same way into the root. A row is proved
by the digests beside its path: folded with its leaf they give the root, unless
a byte has changed.

A manifest folder is a content-addressed store. A record maps a digest to the
digests below it, ``LEVELS`` levels deep, so equal parts are one record:

* ``leaves``: the rows given, each with its tree and its place there;
* ``records``, ``source_records``: the records of the source trees and of the
  tree over the sources, by height;
* ``roots``, ``source_roots``: the tops of those trees.

``proofs`` descends from the root. Wanted leaves travel together: each step looks
up the digests that lie above any of them, follows the digits of the rank to the
digests wanted below, and collects the siblings left aside; reversed, that path
leads from the leaf to the root. Work and memory stay even whatever the size of
a source.

A null source is a source of its own, before all others, and a null column
differs from an empty one. Rows sharing source and ``doc_id`` are ordered by
their leaf, and exact repeats are leaves of their own. An empty table has no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinestat.llm.common import let, stored
from cinestat.llm.numbering import numbered

BRANCHES, LEVELS = 3, 4
SPAN = BRANCHES ** LEVELS

STEP = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the columns, each as its size in bytes, a colon and its value,
    or as a hyphen if null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    """The level above ``nodes``: a digest for every three of them."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / BRANCHES).cast("int")),
                       lambda i: F.sha2(F.array_join(F.slice(nodes, i * BRANCHES + 1, BRANCHES), ""), 256))


def _write_records(nodes: DataFrame, folder: str) -> DataFrame:
    """Write the records above ``nodes`` (tree, rank, n, digest), lowest first,
    and return the top of every tree: tree, digest, height (of its last record)."""
    spark = nodes.sparkSession
    most = nodes.agg(F.max("n")).first()[0] or 1
    height, tops = 0, []
    while True:
        below = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"]
        grouped = nodes.groupBy("tree", F.floor(F.col("rank") / SPAN).alias("up")).agg(
            below.alias("nodes"), F.max("n").alias("n"))
        # The last record of a tree ends where a single digest is left.
        add = lambda levels, _: let(F.element_at(levels, -1), lambda top: F.when(
            (F.col("n") <= SPAN) & (F.size(top) == 1), levels).otherwise(F.concat(levels, F.array(_joined(top)))))
        levels = F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array("nodes"), add)
        (grouped.select("tree", F.col("up").alias("rank"), "n", levels.alias("levels"))
                .withColumn("digest", F.element_at("levels", -1)[0]).write.parquet(f"{folder}/{height}"))
        written = spark.read.parquet(f"{folder}/{height}")
        tops.append(written.where(F.col("n") <= SPAN).select("tree", "digest", F.lit(height).alias("height")))
        if most <= SPAN:
            break
        nodes = written.where(F.col("n") > SPAN).select("tree", "rank", F.ceil(F.col("n") / SPAN).alias("n"), "digest")
        most, height = -(-most // SPAN), height + 1
    whole = tops[0]
    for top in tops[1:]:
        whole = whole.unionByName(top)
    return whole


def write_manifest(leaves: DataFrame, folder: str) -> None:
    """Write the manifest of ``leaves`` (source, doc_id, leaf and any others)."""
    spark = leaves.sparkSession
    # Sorts a null source first, and all others by their bytes.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("tree")
    rows = stored(leaves.select(tree, F.struct("*").alias("row")), "leaves")
    order = ["tree", F.col("row.doc_id"), F.col("row.leaf")]
    numbered(rows, order, "tree").write.parquet(f"{folder}/leaves")
    found = spark.read.parquet(f"{folder}/leaves").select("tree", "rank", "n", F.col("row.leaf").alias("digest"))
    _write_records(found, f"{folder}/records").write.parquet(f"{folder}/roots")
    sources = numbered(spark.read.parquet(f"{folder}/roots").withColumnRenamed("tree", "source_tree"), ["source_tree"])
    sources.withColumn("tree", F.lit("root")).write.parquet(f"{folder}/sources")
    _write_records(spark.read.parquet(f"{folder}/sources").select("tree", "rank", "n", "digest"),
                   f"{folder}/source_records").write.parquet(f"{folder}/source_roots")


def _siblings(levels: Column, at: Column) -> Column:
    """Digests left aside on the way down a record to its node ``at``."""
    def aside(i: Column) -> Column:
        place = F.floor(at / F.pow(F.lit(BRANCHES), i)).cast("int")
        return F.struct(
            F.array_join(F.slice(levels[i], place - place % BRANCHES + 1, place % BRANCHES), "").alias("before"),
            F.array_join(F.slice(levels[i], place + 2, BRANCHES - 1 - place % BRANCHES), "").alias("after"))

    return F.when(F.size(levels) > 1, F.transform(F.sequence(F.size(levels) - 2, F.lit(0), F.lit(-1)), aside)).otherwise(
        F.array().cast(STEP))


def _descend(tops: DataFrame, wanted: DataFrame, folder: str, height: int) -> DataFrame:
    """``wanted`` (tree, rank, others) with what ``tops`` (tree, digest, height,
    path, others) holds of its tree, and the path extended down to it."""
    carried = [c for c in tops.columns if c not in ("tree", "digest", "height", "path")]
    ranks = [wanted]
    for _ in range(height):
        ranks.append(ranks[-1].select("tree", F.floor(F.col("rank") / SPAN).alias("rank")).distinct())
    reached = None
    for level in range(height, -1, -1):
        begun = tops.where(F.col("height") == level).select(
            "tree", F.lit(0).cast("bigint").alias("rank"), "digest", "path", *carried)
        reached = begun if reached is None else reached.unionByName(begun)
        records = (tops.sparkSession.read.parquet(f"{folder}/{level}").groupBy("digest")
                   .agg(F.any_value("levels").alias("levels")))
        opened = reached.join(records, "digest").select(
            F.col("tree").alias("__tree"), F.col("rank").alias("__up"), "levels", "path", *carried)
        at = (F.col("rank") % SPAN).cast("int")
        asked = ranks[level]
        reached = (asked.join(opened, (F.col("tree") == F.col("__tree")) & (F.floor(F.col("rank") / SPAN) == F.col("__up")))
                   .select(*[F.col(c) for c in asked.columns], F.col("levels")[0][at].alias("digest"),
                           F.concat("path", _siblings(F.col("levels"), at)).alias("path"), *carried))
    return reached.drop("digest")


def _highest(roots: DataFrame) -> int:
    return roots.agg(F.max("height")).first()[0] or 0


def proofs(spark: SparkSession, folder: str, wanted: Column | None = None) -> DataFrame:
    """The rows of a manifest, or those that ``wanted`` holds for (a condition on
    ``row``): row, subroot, root and path (siblings from the leaf up)."""
    leaves = spark.read.parquet(f"{folder}/leaves").select("tree", "rank", "row")
    if wanted is not None:
        leaves = leaves.where(wanted)
    top = spark.read.parquet(f"{folder}/source_roots").select(
        "tree", "digest", "height", F.array().cast(STEP).alias("path"), F.col("digest").alias("root"))
    sources = spark.read.parquet(f"{folder}/sources")
    subroots = _descend(top, sources.select("tree", "rank", "source_tree", F.col("digest").alias("subroot"),
                                            F.col("height").alias("of_source")), f"{folder}/source_records", _highest(top))
    begin = stored(subroots.select(F.col("source_tree").alias("tree"), F.col("subroot").alias("digest"),
                                   F.col("of_source").alias("height"), "path", "subroot", "root"), "subroots")
    return _descend(begin, leaves, f"{folder}/records", _highest(sources)).select(
        "row", "subroot", "root", F.reverse("path").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
