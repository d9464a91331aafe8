"""Token ids of a corpus in compact files with cheap access to one document.

``write_token_files`` encodes every text, appends an end id and stores the
documents in ascending order of ``doc_id``. Each document is compressed on its
own with a zstandard dictionary shared by the whole corpus, which makes short
documents about as small as in one long stream, yet readable alone.

A folder holds three Parquet tables:

* ``dictionary``: the dictionary's bytes and SHA-256, and the width of an id;
* ``blocks``: rows of a few MB with the compressed documents one after another,
  the dictionary's hash, and an index (ids, sizes and byte offsets) of them;
* ``parts``: how many tokens of the corpus precede each partition of blocks.

The dictionary is trained on ``SAMPLE_DOCS`` texts of at most ``SAMPLE_CHARS``
characters, picked by a hash of ``doc_id``; it affects size, never content.

A null text counts as empty and yields the end id alone. Null ids come first,
and rows sharing an id are ordered by a hash of their text; exact repeats are
all stored. Columns besides ``doc_id`` and ``text`` are ignored, and an empty
table gives files that read back as no rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from cinestat.llm.common import shuffle_partitions

BLOCK_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCS, SAMPLE_CHARS = 1000, 8192
CACHED_WORDS = 1_200_000
TEXTS_AT_ONCE, WORDS_AT_ONCE = 30, 100
PUNCTUATION = string.punctuation.encode()

BLOCKS = ("part int, first_token bigint, first_doc bigint, last_doc bigint, dictionary_hash string, "
          "doc_ids array<bigint>, sizes array<bigint>, offsets array<bigint>, payload binary")


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> tuple[Callable[[list[str]], list[bytes]], str]:
    """An encoder from texts to packed ids, and the numpy type of an id.

    The tokenizer must split at white space and drop it, and split punctuation
    from letters, as word-level BPE does: a text's ids are then those of its
    words in turn, and each distinct word is encoded once. Words met after
    ``CACHED_WORDS`` others are encoded again for the next texts.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")     # Spark runs a task on every core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    dtype = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    width = np.dtype(dtype).itemsize
    suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix") or "\0"
    ends_word = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    known: dict[bytes, bytes] = {}

    def each(words: list[bytes]) -> Iterator[bytes]:
        for found in tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False):
            yield np.array(found.ids, dtype).tobytes()

    def together(words: list[bytes]) -> Iterator[bytes]:
        """Words of letters, many at a time: each ends at a piece with the suffix."""
        groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        lines = tokenizer.encode_batch_fast([b" ".join(group).decode() for group in groups], add_special_tokens=False)
        for group, line in zip(groups, lines):
            ids = np.array(line.ids, dtype)
            ends = ((np.flatnonzero(ends_word[ids]) + 1) * width).tolist()
            if len(ends) == len(group):
                packed = ids.tobytes()
                yield from (packed[a:b] for a, b in zip([0, *ends], ends))
            else:                         # a letter that is written as two in lower case
                yield from each(group)

    def learn(words: set[bytes]) -> dict[bytes, bytes]:
        # Capitals and punctuation behind a word leave its ids as they are.
        parts, letters, others = {}, set(), set()
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if stem.decode().isalpha():
                parts[word] = stem.lower(), word[len(stem):]
                letters.add(parts[word][0])
                others.add(parts[word][1])
            else:
                others.add(word)
        found = {b"": b""}
        for new, encode_words in ((letters, together), (others, each)):
            new = list(new.difference(known, found))
            found.update(zip(new, encode_words(new)))
        ids = lambda part: known[part] if part in known else found[part]
        found.update([(word, ids(stem) + ids(tail)) for word, (stem, tail) in parts.items()])
        return found

    def encode(texts: list[str]) -> list[bytes]:
        split = [text.encode("utf-8", "replace").split() for text in texts]
        found = learn(set().union(*[set(words).difference(known) for words in split]))
        if len(known) < CACHED_WORDS:
            known.update(found)
            return [b"".join(map(known.__getitem__, words)) for words in split]
        return [b"".join([known[w] if w in known else found[w] for w in words]) for words in split]

    return encode, dtype


def train_dictionary(docs: DataFrame, tokenizer_json: str) -> bytes:
    """A zstandard dictionary from a bounded sample of short documents."""
    encode, _ = text_encoder(tokenizer_json)
    # Keys are drawn without reading the texts; then only the sample's texts travel.
    drawn = F.xxhash64("doc_id")
    last = docs.select(drawn.alias("drawn")).orderBy("drawn").limit(SAMPLE_DOCS).agg(F.max("drawn")).first()[0]
    chosen = docs.where((drawn <= (last or 0)) & (F.length("text") <= SAMPLE_CHARS))
    sample = [row.text for row in chosen.select("text").limit(SAMPLE_DOCS).collect()]
    packed = [ids for ids in encode(sample) if ids]
    if sum(map(len, packed)) < 10 * DICTIONARY_BYTES:      # too little to train on: use it as it is
        return b"".join(packed)[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(DICTIONARY_BYTES, packed).as_bytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``text`` of ``docs`` and write the three tables to ``folder``."""
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_json)
    digest = hashlib.sha256(dictionary).hexdigest()
    _, dtype = text_encoder(tokenizer_json)
    spark.createDataFrame([(digest, dtype, bytearray(dictionary))],
                          "hash string, id_type string, data binary").write.parquet(f"{folder}/dictionary")
    schema = pa.schema([("part", pa.int32()), ("first_token", pa.int64()), ("first_doc", pa.int64()),
                        ("last_doc", pa.int64()), ("dictionary_hash", pa.string()),
                        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                        ("offsets", pa.list_(pa.int64())), ("payload", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, dtype = text_encoder(tokenizer_json)
        end = np.array([end_id], dtype).tobytes()
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, first_token = TaskContext.get().partitionId(), 0
        doc_ids, sizes, offsets, payload = [], [], [], bytearray()

        def coded(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, texts = (column.to_pylist() for column in batch.slice(begin, TEXTS_AT_ONCE).columns)
                yield from zip(ids, encode([text or "" for text in texts]))

        def block() -> pa.RecordBatch:
            row = [part, first_token, doc_ids[0], doc_ids[-1], digest, doc_ids, sizes, offsets, bytes(payload)]
            return pa.record_batch([pa.array([value], field.type) for value, field in zip(row, schema)], schema)

        for batch in batches:
            for doc_id, ids in coded(batch):
                ids += end
                doc_ids.append(doc_id)
                sizes.append(len(ids) // len(end))
                offsets.append(len(payload))
                payload += compressor.compress(ids)
                if len(payload) >= BLOCK_BYTES:
                    yield block()
                    first_token += sum(sizes)
                    doc_ids, sizes, offsets, payload = [], [], [], bytearray()
        if doc_ids:
            yield block()

    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(spark), *order)
         .sortWithinPartitions(*order).mapInArrow(pack, BLOCKS).write.parquet(f"{folder}/blocks"))
    sizes = (spark.read.schema(BLOCKS).parquet(f"{folder}/blocks").select("part", F.explode("sizes").alias("size"))
             .groupBy("part").agg(F.sum("size").alias("tokens")))     # one row per partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"))
          .write.parquet(f"{folder}/parts"))


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of a folder: doc_id, start (ids of all documents before
    it), n_tokens and ids (little-endian unsigned 32-bit integers). With
    ``doc_ids``, only blocks that can hold them are read and only their own
    bytes are decompressed."""
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    dictionary, digest, dtype = bytes(stored.data), stored.hash, stored.id_type
    wanted = None if doc_ids is None else set(doc_ids)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    if wanted is not None:
        inside = [F.col("first_doc").isNull() | ((F.col("first_doc") <= i) & (F.col("last_doc") >= i))
                  for i in sorted(wanted)]
        blocks = blocks.where(F.exists(F.array(*inside), lambda hit: hit) if inside else F.lit(False))
    out = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                if block["dictionary_hash"] != digest:
                    raise ValueError(f"block written with dictionary {block['dictionary_hash']}, not {digest}")
                payload, found, start = memoryview(block["payload"]), [], block["start"]
                ends = [*block["offsets"][1:], len(payload)]
                for doc_id, size, begin, end in zip(block["doc_ids"], block["sizes"], block["offsets"], ends):
                    if wanted is None or doc_id in wanted:
                        ids = np.frombuffer(reader.decompress(payload[begin:end]), dtype)
                        found.append((doc_id, start, size, ids.astype("<u4").tobytes()))
                    start += size
                if found:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), out)], out)

    # ``parts`` has one row per written partition, whatever the corpus holds.
    placed = blocks.join(F.broadcast(spark.read.parquet(f"{folder}/parts")), "part")
    return (placed.select((F.col("tokens_before") + F.col("first_token")).alias("start"), "dictionary_hash",
                          "doc_ids", "sizes", "offsets", "payload")
            .mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
