"""A reproducible shuffle of a corpus into shards of equal size.

Rows are numbered in the order of their key. A Feistel network permutes the
numbers: it splits a number into two halves and in each round adds a keyed hash
of one half to the other, which can be undone and thus never sends two numbers
to one place. Halves are counted modulo two sizes whose product is just above
the number of rows; the few numbers that leave the range are sent on until they
are back inside (cycle walking).

Place ``p`` is slot ``p div shards`` of shard ``p mod shards``, so shard sizes
differ by one row at most. A row's shard and slot follow from its number, the
number of rows and the seed alone, and ``number_at`` turns a place back into a
row number: a reader can find any row, or resume anywhere, without a lookup table.

Null keys come first, and rows that share a key are told apart by the other
columns of the order; exact repeats are all placed. An empty table gives none.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinestat.llm.common import let, read_table
from cinestat.llm.numbering import numbered

SHARDS, SEED = 40, 20
ROUNDS = 6                   # an even number, so that the halves end where they began


class RowShuffle:
    """A permutation of the numbers from 0 to ``n - 1``, as column expressions."""

    def __init__(self, n: int, seed: int = SEED):
        self.n, self.seed = max(n, 1), seed
        self.sizes = [math.isqrt(self.n - 1) + 1]
        self.sizes.append(-(-self.n // self.sizes[0]))

    def _add(self, number: Column, half: Column, i: Column, sign: int) -> Column:
        size = F.when(i % 2 == 0, self.sizes[0]).otherwise(self.sizes[1]).cast("bigint")
        return F.pmod(number + sign * F.pmod(F.xxhash64(F.lit(self.seed), i, half), size), size)

    def _rounds(self, number: Column, sign: int) -> Column:
        """All rounds forwards (sign 1) or backwards (-1)."""
        low = F.lit(self.sizes[1]).cast("bigint")
        halves = F.struct(F.floor(number / low).alias("a"), F.pmod(number, low).alias("b"))
        order = range(ROUNDS) if sign > 0 else reversed(range(ROUNDS))

        def step(s: Column, i: Column) -> Column:
            if sign > 0:
                return F.struct(s["b"].alias("a"), self._add(s["a"], s["b"], i, 1).alias("b"))
            return F.struct(self._add(s["b"], s["a"], i, -1).alias("a"), s["a"].alias("b"))

        return F.aggregate(F.array(*map(F.lit, order)), halves, step, lambda s: s["a"] * low + s["b"])

    def _walk(self, number: Column, sign: int) -> Column:
        # A walk ends at the latest when it has met every number beyond the rows.
        beyond = self.sizes[0] * self.sizes[1] - self.n
        first = self._rounds(number.cast("bigint"), sign)
        if not beyond:
            return first
        on = lambda at, _=None: F.when(at < self.n, at).otherwise(self._rounds(at, sign))
        return let(first, lambda at: F.when(at < self.n, at).otherwise(
            F.aggregate(F.sequence(F.lit(1), F.lit(beyond)), at, on)))

    def place_of(self, number: Column) -> Column:
        return self._walk(number, 1)

    def number_at(self, place: Column) -> Column:
        return self._walk(place, -1)


def assign_shards(rows: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with shard (int) and slot (bigint, gapless from 0 in its shard),
    which replace columns of these names."""
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = numbered(rows.select(F.struct(*kept).alias("row")), [F.col("row")[c] for c in order])
    place = RowShuffle(placed.count(), seed).place_of(F.col("rank"))
    return (placed.select("row", place.alias("place")).select(
        "row.*", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot")))


def write_shards(placed: DataFrame, folder: str, tasks: int) -> None:
    """Write rows with shard and slot as one folder per shard, in order of slot.
    Large shards are written by several tasks, whose files follow one another."""
    (placed.repartitionByRange(tasks, "shard", "slot").sortWithinPartitions("shard", "slot")
           .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
