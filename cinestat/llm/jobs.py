"""Jobs over the corpus tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinestat.llm import pieces, token_files
from cinestat.llm.common import read_table, stored
from cinestat.session import fresh_dir

END_ID = 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and check-sum the
    ids of each document."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = fresh_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_json, END_ID)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to
    its text (a literal word mark decodes to a blank). The ids are written
    first and decoded as read back, so no task encodes and decodes at once."""
    model = pieces.PieceModel(tokenizer_file("piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    marked = docs.select(F.struct("doc_id", F.xxhash64(F.translate(
        F.coalesce("text", F.lit("")), pieces.BLANK, " ")).alias("digest")).alias("row"), "text")
    coded = stored(pieces.encode_texts(marked, model, key="row"), "document_pieces")
    return coded.select("row.doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "ids",
                        (F.xxhash64(pieces.decode_pieces(F.col("ids"), model)) == F.col("row.digest")).alias("decodes"))
