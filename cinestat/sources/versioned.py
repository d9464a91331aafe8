"""A Parquet table updated by merging batches into new snapshots.

Each update reads the latest committed snapshot, merges a batch into it with
a DataFrame function and writes the next snapshot beside it. Nothing is
overwritten in place, so a failed update leaves the previous snapshot as
the table's state and can simply be retried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinestat.sources.tables import committed_versions


def read_latest(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The latest committed snapshot, or an empty table of ``schema``."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir.rstrip('/')}/v={versions[-1]}")


def upsert(spark: SparkSession, table_dir: str, schema: StructType, batch: DataFrame,
           merge: Callable[[DataFrame, DataFrame], DataFrame],
           cluster_by: list[str] | None = None) -> int:
    """Merge ``batch`` into the table and commit it as the next snapshot.

    ``merge(state, batch)`` returns the new state. With ``cluster_by`` the
    snapshot is hash-partitioned on those keys, so each file holds a
    disjoint key range. Returns the new version number.
    """
    versions = committed_versions(spark, table_dir)
    state = read_latest(spark, table_dir, schema)
    new_state = merge(state, batch)
    if cluster_by:
        new_state = new_state.repartition(*cluster_by)
    version = (versions[-1] if versions else 0) + 1
    new_state.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/v={version}")
    return version
