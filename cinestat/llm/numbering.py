"""Consecutive row numbers for tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cinestat.llm.common import shuffle_partitions, stored


def numbered(rows: DataFrame, order: list[str | Column], group: str | None = None) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 in ``order``, and ``n``, the
    number of rows; both within ``group``, a column without nulls that the
    order must begin with.

    Rows are dealt out in ranges of the order and sorted there. Counts per
    range then tell how many rows precede each of them, so no task ever holds
    all rows, or all rows of one group. ``rows`` is read twice, once to find
    the ranges. Rows that are equal in ``order`` are numbered in any order.
    """
    placed = stored(rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *order)
                    .sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
                    .withColumn("__range", F.shiftright("__at", 33)), "ranges")
    keys = [group] if group else []
    sizes = placed.groupBy("__range", *keys).agg(F.count("*").alias("size"), F.min("__at").alias("first"))
    whole = Window.partitionBy(*keys)            # a row per range
    before = F.sum("size").over(whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__range", *keys, (F.coalesce(before, F.lit(0)) - F.col("first")).alias("__offset"),
                           F.sum("size").over(whole).alias("n"))
    return (placed.join(offsets if group else F.broadcast(offsets), ["__range", *keys])
            .select(*[F.col(c) for c in rows.columns], (F.col("__at") + F.col("__offset")).alias("rank"), "n"))
