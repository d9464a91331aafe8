"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

A document is the set of its distinct 5-word shingles; two are linked when
their Jaccard similarity is 0.75 or more, and linked documents form groups.

1. Documents with equal sets are one from here on, so copies cost nothing.
2. Every set gets ``BANDS * ROWS`` minima. Whole minima of a band make up its
   bucket key; of each minimum only the low ``BITS`` bits are kept, packed into
   a signature of a few machine words.
3. Members of a bucket are compared by signature: equal bits are counted and
   corrected for chance agreement. Pairs estimated within ``MARGIN`` of the
   threshold or above it connect their documents into candidate families.
4. Families are compared exactly, as a product of document-by-shingle
   matrices, which gives the links and with them the groups.

Large buckets and families are dealt out as pairs of blocks of at most
``BLOCK`` documents, so no task holds a whole group, and each block returns
only links that join its documents, not all pairs. Nothing is capped: with
these bands a pair at the threshold is missed about once in 50,000.

Texts without words, null ones included, are linked with nothing. Rows without
a ``doc_id`` get no group. Rows that repeat a ``doc_id`` and text share a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinestat.llm.common import read_table, stored
from cinestat.llm.components import connected_components
from cinestat.operators.skew import salted_join

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, ROWS, BITS = 40, 5, 4
MARGIN = 0.17                # five standard deviations of the estimate
BLOCK = 500

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MULTIPLIERS = np.random.default_rng(7).integers(1 << 62, dtype=np.uint64, size=BANDS * ROWS) * 2 + 1
_MIX = [np.uint64(m * 2 + 1) for m in np.random.default_rng(11).integers(1 << 62, dtype=np.uint64, size=SHINGLE_WORDS + 1)]


class WordHashes(dict):
    """64-bit hashes of words, each computed once while the table is small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    mixed = np.full(n, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        mixed = (mixed ^ hashes[i:i + n]) * _MIX[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * _MIX[-1])


def signature(values: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Bucket keys of all bands, and the packed low bits of the minima."""
    minima = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(values), 1024):
        np.minimum(minima, (values[begin:begin + 1024, None] * _MULTIPLIERS).min(axis=0), out=minima)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).T:
        keys = (keys ^ column) * _MIX[0]
        keys ^= keys >> np.uint64(31)
    low = (minima >> np.uint64(32)).astype(np.uint8) & (2 ** BITS - 1)
    return keys.view(np.int64), (low[::2] | low[1::2] << BITS).tobytes()


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarities of packed signatures, all of ``a`` with all of ``b``."""
    apart = a[:, None] ^ b[None]
    low = np.uint64(0x1111111111111111)
    for shift in (1, 2):                      # a group of four bits differs if any of them does
        apart = apart | apart >> np.uint64(shift)
    different = np.bitwise_count(apart & low).sum(axis=2)
    chance = 2.0 ** -BITS
    return (1 - different / (BANDS * ROWS) - chance) / (1 - chance)


def local_groups(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric matrix of links the first row connected with it."""
    root = np.arange(len(linked))
    while True:
        heard = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        told = heard.copy()
        np.minimum.at(told, root, heard)
        told = told[told]
        if (told == root).all():
            return root
        root = told


def fold_links(linked: np.ndarray, ids: np.ndarray, block: np.ndarray) -> list[tuple[int, int]]:
    """Few links with the same connections as all marked in ``linked``.

    Within a single block every document is linked with the first of its group.
    Two blocks only add what joins their groups: each block's own links come
    from the block compared with itself.
    """
    root = local_groups(linked & (block[:, None] == block[None]))
    if block.min() == block.max():
        rows = np.flatnonzero(root != np.arange(len(root)))
        return list(zip(ids[rows].tolist(), ids[root[rows]].tolist()))
    rows, columns = np.nonzero(linked & (block[:, None] < block[None]))
    joined = np.unique(np.stack([root[rows], root[columns]]), axis=1).T.tolist()
    leader = {}

    def find(x: int) -> int:
        while leader.setdefault(x, x) != x:
            leader[x] = leader[leader[x]]
            x = leader[x]
        return x

    links = []
    for a, b in joined:
        if find(a) != find(b):
            leader[find(a)] = find(b)
            links.append((int(ids[a]), int(ids[b])))
    return links


def block_pairs(members: DataFrame, group: str, size: int = BLOCK) -> DataFrame:
    """Deal the members of every group out to all pairs of its blocks, adding
    columns first, second (the pair) and block (the member's own)."""
    # Few groups need more than one block, and their members may be very many.
    large = members.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks")).where("blocks > 1")
    placed = (salted_join(members, large, group, ["node"], how="left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("first"), F.greatest("block", other).alias("second")))
    return placed.withColumn("pair", F.explode(pair)).select(*members.columns, "pair.first", "pair.second", "block")


LINK = "a bigint, b bigint"
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _table(links: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*links) if links else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=_LINKS)


def similar_signatures(rows: pa.Table) -> pa.Table:
    """Links between the documents of a bucket with near signatures."""
    rows = rows.sort_by("node")          # so that links of many buckets lead to the same few documents
    ids = rows["node"].to_numpy()
    packed = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
    packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
    near = estimated_similarity(packed, packed) >= MIN_PERCENT / 100 - MARGIN
    return _table(fold_links(near, ids, rows["block"].to_numpy()))


def similar_sets(rows: pa.Table) -> pa.Table:
    """Links between documents whose whole sets are similar enough."""
    rows = rows.sort_by("node")
    ids = rows["node"].to_numpy()
    known = WordHashes()
    sets = [shingles(text.as_py(), known) for text in rows["text"]]
    sizes = np.array([len(s) for s in sets])
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = min(len(values), max(1, (1 << 23) // len(sets)))      # at most 32 MB of matrix at a time
    for begin in range(0, len(values), width):
        part = slice(*np.searchsorted(columns, (begin, begin + width)))
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[owners[part], columns[part] - begin] = 1
        shared += matrix @ matrix.T
    union = sizes[:, None] + sizes[None] - shared
    return _table(fold_links(100 * shared >= MIN_PERCENT * union, ids, rows["block"].to_numpy()))


def document_sets(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, a fingerprint of the set, its bucket keys
    and its signature."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("fingerprint", pa.binary()),
                        ("keys", pa.list_(pa.int64())), ("signature", pa.binary())])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()         # of this task only: workers live on, and other steps need their memory
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = shingles(text.as_py(), known)
                if len(values):
                    keys, bits = signature(values)
                    rows.append((doc_id, len(values), hashlib.blake2b(values.tobytes(), digest_size=16).digest(), keys, bits))
                else:
                    rows.append((doc_id, 0, None, None, None))
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)

    return docs.select("doc_id", "text").mapInArrow(
        sets, "doc_id bigint, n_shingles bigint, fingerprint binary, keys array<bigint>, signature binary")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest ``doc_id`` of its group)."""
    sets = stored(document_sets(docs), "document_sets")
    usable = sets.where(F.col("fingerprint").isNotNull() & F.col("doc_id").isNotNull())
    same = stored(usable.groupBy("fingerprint").agg(
        F.min_by(F.struct("doc_id", "keys", "signature"), "doc_id").alias("one")).select("fingerprint", "one.*"), "distinct_sets")
    nodes = same.select(F.col("doc_id").alias("node"), "keys", "signature")

    buckets = nodes.select("node", F.explode("keys").alias("bucket"))
    # Close documents meet in most bands; buckets with the same members, told
    # by count and two combined hashes, need comparing once.
    shared = (buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                            F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y"))
              .where(F.col("n") > 1).groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket"))
    members = stored(buckets.join(shared, "bucket"), "buckets").join(nodes.select("node", "signature"), "node")
    near = block_pairs(members, "bucket").groupBy("bucket", "first", "second").applyInArrow(similar_signatures, LINK)
    families = connected_components(near)

    texts = docs.select(F.col("doc_id").alias("node"), "text").join(families, "node")
    links = (block_pairs(stored(texts, "family_texts"), "component")
             .groupBy("component", "first", "second").applyInArrow(similar_sets, LINK))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    named = same.select("fingerprint", "doc_id").join(groups, "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "fingerprint").join(named, "fingerprint", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those near-duplicate to a smaller id."""
    groups = near_duplicate_groups(docs)
    lost = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("lost_doc")).distinct()
    return docs.join(lost, docs["doc_id"] == lost["lost_doc"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document, and whether it is the one that stays."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
