"""Shards of made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinestat.llm import sharding
from cinestat.session import fresh_dir


@pytest.mark.parametrize("n", [1, 2, 3, 5, 40, 101, 1000, 4099])
def test_permutation_is_reversible(spark, n):
    shuffle = sharding.RowShuffle(n, seed=3)
    rows = spark.range(n).select("id", shuffle.place_of(F.col("id")).alias("place"))
    got = rows.select("id", "place", shuffle.number_at(F.col("place")).alias("back")).collect()
    assert sorted(r.place for r in got) == list(range(n)) and all(r.back == r.id for r in got)
    if n > 1000:                          # neighbours end up far apart
        places = [r.place for r in sorted(got)]
        assert sum(abs(a - b) > n / 20 for a, b in zip(places, places[1:])) > 0.8 * n


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = [(i, "same" if i % 3 else None, 1, 2, 3) for i in range(333)] + [(None, "", 1, 2, 3)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, rank int, n int")
    found = sharding.assign_shards(docs, ["doc_id", "text"], shards=10)
    slots = {}
    for r in found.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [33] * 3 + [34] * 7
    again = sharding.assign_shards(docs.repartition(5), ["doc_id", "text"], shards=10)
    assert sorted(map(str, found.collect())) == sorted(map(str, again.collect()))
    assert sharding.assign_shards(docs.limit(0), ["doc_id"]).count() == 0


def test_written_shards_hold_rows_in_order(spark):
    docs = sharding.assign_shards(spark.range(200).withColumnRenamed("id", "doc_id"), ["doc_id"], shards=4)
    folder = fresh_dir(spark, "shards")
    sharding.write_shards(docs, folder, 3)
    one = spark.read.parquet(f"{folder}/shard=2").coalesce(1)
    assert sorted(r.slot for r in one.collect()) == list(range(50))
