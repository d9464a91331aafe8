"""Per-group selection and share operators.

Top-n selection uses ranking windows filtered by rank. Spark turns
``row_number() <= n`` and ``rank() <= n`` into a ``WindowGroupLimit`` that
trims every input partition to its own top rows *before* the shuffle, so a
group holding a third of all rows still sends at most ``n`` rows per map
task to the reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cinestat.session import ensure_checkpoint_dir


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    n: int = 1, rank_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``.

    ``order`` must be a total order within the group (end it with a unique
    key) for the result to be deterministic. ``rank_col`` names a column
    holding the 1-based position; without it the position is dropped.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    name = rank_col or "__pos"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def top_ties_per_group(df: DataFrame, keys: Sequence[str],
                       order: Sequence[str | Column]) -> DataFrame:
    """Keep every row of each group that ties for first place in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") == 1).drop("__rank")


def share_of_groups(df: DataFrame, keys: Sequence[str], value: str,
                    threshold: float, out_col: str = "pct_users",
                    by: Sequence[str] = ()) -> DataFrame:
    """Percentage of ``keys`` groups whose mean ``value`` exceeds ``threshold``.

    Rows with a NULL ``value`` are ignored. With ``by`` the share is taken
    within each ``by`` group (the groups are then ``by + keys``); without it
    the result is one row, NULL when no row remains. Both aggregations run
    partially on the map side, so a heavy group does not skew the shuffle.
    """
    means = (df.where(F.col(value).isNotNull())
               .groupBy(*by, *keys).agg(F.avg(value).alias("__mean")))
    above = F.count_if(F.col("__mean") > F.lit(threshold))
    pct = F.try_divide(F.lit(100.0) * above, F.count(F.lit(1)).cast("double"))
    if by:
        return means.groupBy(*by).agg(F.count(F.lit(1)).alias("user_count"), pct.alias(out_col))
    return means.agg(pct.alias(out_col))


def distinct_pairs(genres: DataFrame) -> DataFrame:
    """The movie/genre bridge with repeated pairs removed."""
    return genres.select("movie_id", "genre").distinct()


def numbered(df: DataFrame, out_col: str) -> DataFrame:
    """``df`` with its rows numbered from 0 without gaps, in no fixed order.

    Rows are checkpointed with their partition and place in it; a table with
    one row per partition then says how many rows come before each.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = (df.withColumn("__part", F.spark_partition_id())
                .withColumn("__place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)).checkpoint())
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows")).select(
        "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    return (placed.join(F.broadcast(offsets), "__part")
                  .withColumn(out_col, F.col("__before") + F.col("__place")).drop("__part", "__place", "__before"))


def percent_rank_by_range(df: DataFrame, group: str, order: str, out_col: str = "pct_rank",
                          partitions: int | None = None) -> DataFrame:
    """``percent_rank()`` of ``order`` within each ``group``, without putting
    a whole group into one task.

    Rows are range-partitioned on (group, order), so equal keys share a
    partition and partitions hold consecutive key ranges; the partitioned
    rows are checkpointed once. A row's rank is
    1 + the rows of its group in earlier partitions (from a table with one
    row per partition and group) + the rows before it in its own partition
    (a window inside the partition). The result is
    (rank - 1) / (n - 1), or 0 for a group of one row.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    # The partition id is stored with the rows (checkpoint) so that the
    # counts and the local ranks below read one and the same partitioning;
    # re-evaluating the range partitioning could move rows between ranges.
    ranged = (df.repartitionByRange(n_parts, group, order)
                .withColumn("__part", F.spark_partition_id())
                .checkpoint())
    per_part = ranged.groupBy(group, "__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        group, "__part",
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"),
        F.sum("__rows").over(Window.partitionBy(group)).alias("__n"))
    local = Window.partitionBy(group, "__part").orderBy(order)
    ranked = ranged.withColumn("__local", F.rank().over(local)).join(offsets, [group, "__part"])
    pct = F.when(F.col("__n") > 1,
                 (F.col("__before") + F.col("__local") - 1) / (F.col("__n") - 1)).otherwise(F.lit(0.0))
    return ranked.withColumn(out_col, pct).drop("__part", "__local", "__before", "__n")
