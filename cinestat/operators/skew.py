"""Salted joins for fact tables whose keys may be very unequal.

A fact table may hold a large share of its rows under a few keys (one
movie rated by a third of all users). A shuffle join on that key alone
sends all of them to one task. ``salted_join`` adds a salt to the key: a
fact row gets salt ``hash(spread columns) mod salts`` and every dimension
row is repeated once per salt, so a key's fact rows are spread over
``salts`` tasks while each still meets all of its dimension rows.

The cost is ``salts`` copies of the dimension side, which is small when
the dimension has few rows per key (a movie's genres or listings) and the
fact side many; no pass is needed to find the hot keys first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

SALTS = 16
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """Into how many partitions to deal the rows of ``df`` so that a task holds
    about ``ROWS_PER_TASK`` of them, however large the table is; at least the
    session's number. Counting a Parquet table reads its footers only."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_TASK))


def salted_join(fact: DataFrame, dim: DataFrame, key: str | Sequence[str],
                spread: Sequence[str], salts: int = SALTS, how: str = "inner",
                tasks: int | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key``, each key's fact rows spread over
    ``salts`` tasks by a hash of the ``spread`` columns.

    ``how`` is "inner", "left", "left_semi" or "left_anti": every fact row
    meets exactly the dimension rows of its key, so each keeps its meaning.
    ``tasks`` sets the number of tasks (see ``tasks_for``).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    keys = [key] if isinstance(key, str) else list(key)
    salted_fact = fact.withColumn(
        "__salt", F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(salts)).cast("int"))
    if tasks:
        salted_fact = salted_fact.repartition(tasks, *keys, "__salt")
    salted_dim = dim.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_fact.join(salted_dim, keys + ["__salt"], how).drop("__salt")
