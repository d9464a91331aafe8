"""The manifest against a plain recursive tree. All rows are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cinestat.llm import manifest
from cinestat.session import fresh_dir

SCHEMA = "doc_id bigint, source string, text string, tree string, path int, rank int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def top(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def siblings(nodes, at):
    out = []
    while len(nodes) > 1:
        run = at // 3 * 3
        out += [node for i, node in enumerate(nodes[run:run + 3], run) if i != at]
        nodes, at = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return out


def plain(rows):
    """(doc_id, leaf, subroot, root, proof) of every row."""
    leaf = {row: sha(value(row[0]), value(row[1]), value(row[2])) for row in rows}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [[leaf[r] for r in sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf[r]))]
             for s in sources]
    subroots = [top(tree) for tree in trees]
    return sorted((d, subroots[t], top(subroots), sha(*siblings(tree, at), *siblings(subroots, t)))
                  for t, tree in enumerate(trees) for at, d in enumerate(tree))


def leaves(spark, rows):
    docs = spark.createDataFrame([(*r, "t", 1, 2) for r in rows], SCHEMA)
    return docs.withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))


def proved(spark, rows, wanted=None):
    folder = fresh_dir(spark, "manifest")
    manifest.write_manifest(leaves(spark, rows), folder)
    return manifest.proofs(spark, folder, wanted).select(
        "row.doc_id", "row.leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof"),
        manifest.fold(F.col("row.leaf"), F.col("path")).alias("folded"),
        manifest.fold(F.lit("0" * 64), F.col("path")).alias("wrong")).collect()


@pytest.mark.parametrize("sizes", [[1], [1, 1], [3, 4, 82], [400, 1, 81, 9, 10]])
def test_digests_and_proofs_match_plain_trees(spark, sizes):
    rng = random.Random(len(sizes))
    rows = [(rng.randrange(10 ** 9), None if s == 1 else f"sourceé{s}", rng.choice([None, "", "text", "é\n" * 9]))
            for s, n in enumerate(sizes) for _ in range(n)]
    got = proved(spark, rows)
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == plain(rows)
    assert all(r.folded == r.root != r.wrong for r in got)


def test_many_sources_repeats_and_null_keys(spark):
    rows = [(i, f"s{i % 90}", "x" * i) for i in range(270)] + [(None, "s1", "a"), (None, None, None), (5, "s5", "other")]
    rows += rows[:40]                                  # repeated rows are leaves of their own
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in proved(spark, rows)) == plain(rows)


def test_proofs_of_single_rows_and_of_an_empty_table(spark):
    rows = [(i, "a", "x") for i in range(500)]
    got = proved(spark, rows, F.col("row.doc_id").isin(3, 499))
    assert {r.doc_id for r in got} == {3, 499} and all(r.folded == r.root for r in got)
    assert proved(spark, []) == []
