"""Turn the ``documents`` table into encoded training text, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read back as the input of the next one. All stages but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinestat.llm import benchmark_leaks, lines, near_duplicates, pieces, repetition
from cinestat.llm.common import read_table, stored
from cinestat.llm.jobs import tokenizer_file


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return repetition.keep_unrepetitive(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines shared by many documents stay in one of them."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table."""
    return benchmark_leaks.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return pieces.encode_texts(docs, pieces.PieceModel(tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("quality rules", drop_repetitive),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
