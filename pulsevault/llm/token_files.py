"""Token ids of a corpus as binary files, with document boundaries in near-minimal space.

Documents are sorted by doc_id and encoded into blocks of a few million ids. A block is one row
of a Parquet table, so Spark commits, compresses and finds the files on any shared store:

* ``ids``: the documents' ids one after the other, each document closed by an end id. Little-endian
  unsigned numbers of 2 bytes where the vocabulary allows, else 4;
* ``low``, ``high``, ``samples``: where each document ends, in Elias-Fano code. About 2 bits and the
  logarithm of the mean length a document replace a table of 64-bit offsets, and ``Boundaries.select`` finds
  any document without decoding the others;
* ``doc_ids``, ``shard``, ``block``, ``width`` and ``n_ids``.

Byte-level tokenizers are run by the faster of two libraries that give the same ids for the same merges.

Odd input: null and empty texts hold the end id alone. Rows that repeat a doc_id follow each other in order of
their texts' hashes, and rows without one come first. A text longer than a block has a block of its own.
An empty table gives an empty one. Other columns are not read.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsevault.session import new_work_dir
from pulsevault.sources.tables import read_table

TOKENIZER_NAME = "byte_bpe_50k.json"
#: Ids after which a block is closed.
BLOCK_IDS = 2_000_000
#: Every so many documents, a block says where their bits begin.
SAMPLE_EVERY = 256

BLOCK_SCHEMA = ("shard int, block int, width int, n_ids long, doc_ids array<long>, ids binary, "
                "low binary, high binary, samples binary")


class Boundaries(NamedTuple):
    """Ascending positions in Elias-Fano code: low bits packed, high bits as gaps in unary code."""

    count: int
    last: int
    low: bytes
    high: bytes
    samples: bytes

    @staticmethod
    def low_bits(count: int, last: int) -> int:
        return max(0, (last // max(1, count)).bit_length() - 1)

    @classmethod
    def encode(cls, positions: np.ndarray) -> Boundaries:
        count, last = len(positions), int(positions[-1]) if len(positions) else 0
        bits = cls.low_bits(count, last)
        ones = (positions >> bits) + np.arange(count)
        high = np.zeros(count + (last >> bits) + 1, np.uint8)
        high[ones] = 1
        low = (positions[:, None] >> np.arange(bits)) & 1
        return cls(count, last, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(),
                   ones[::SAMPLE_EVERY].astype("<u4").tobytes())

    def _low(self, first: int, count: int) -> np.ndarray:
        bits = self.low_bits(self.count, self.last)
        start = first * bits
        packed = np.frombuffer(self.low, np.uint8, -(-(start + count * bits) // 8) - start // 8, start // 8)
        values = np.unpackbits(packed)[start % 8:start % 8 + count * bits].reshape(count, bits)
        return values.astype(np.int64) @ (1 << np.arange(bits, dtype=np.int64))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))
        return ((ones - np.arange(self.count)) << self.low_bits(self.count, self.last)) + self._low(0, self.count)

    def select(self, i: int) -> int:
        """The ``i``-th position, from the bits between two samples."""
        samples = np.frombuffer(self.samples, "<u4")
        part = i // SAMPLE_EVERY
        start = int(samples[part])
        end = int(samples[part + 1]) if part + 1 < len(samples) else len(self.high) * 8
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8, -(-end // 8) - start // 8, start // 8))[start % 8:]
        one = start + int(np.flatnonzero(bits)[i % SAMPLE_EVERY])
        return ((one - i) << self.low_bits(self.count, self.last)) + int(self._low(i, 1)[0])


#: How byte-level tokenizers split text before they merge bytes, apart from blanks.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
#: The last of several blanks goes with the next word. Where none stand together, the simpler pattern says the same and is much faster.
BLANKS, SINGLE_BLANKS = r"|\s+(?!\S)|\s+", r"|\s"
BLANKS_TOGETHER = re.compile(r"\s\s")
#: The characters that stand for bytes without a visible one of their own in byte-level vocabularies.
STAND_INS = {chr(c): byte for c, byte in zip(range(256, 324), [*range(33), *range(127, 161), 173], strict=True)}


def byte_level_mergers(settings: dict) -> tuple | None:
    """The tokenizer's merges in a faster library, for texts without and with blanks together.

    None where these would not give the same ids.
    """
    pattern, model = settings["pre_tokenizer"] or {}, settings["model"]
    if not (settings["normalizer"] is None and pattern.get("type") == "ByteLevel" and pattern["use_regex"]
            and not pattern["add_prefix_space"] and model["type"] == "BPE" and not model["dropout"]):
        return None
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != list(range(256, 256 + len(merged))):
        return None
    from tiktoken import Encoding

    added = {token["content"] for token in settings["added_tokens"]}
    ranks = {bytes(STAND_INS.get(c, ord(c) & 255) for c in piece): i for piece, i in model["vocab"].items() if piece not in added}
    return tuple(Encoding("byte level", pat_str=BYTE_LEVEL_WORDS + blanks, mergeable_ranks=ranks, special_tokens={})
                 for blanks in (SINGLE_BLANKS, BLANKS))


class TextEncoder:
    """Encodes whole texts to the ids that the tokenizer gives."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        settings = json.loads(self.tokenizer.to_str())
        self.mergers = byte_level_mergers(settings)
        self.added = [token["content"] for token in settings["added_tokens"]]

    def encode(self, text: str) -> np.ndarray:
        if self.mergers and not any(token in text for token in self.added):
            return np.array(self.mergers[bool(BLANKS_TOGETHER.search(text))].encode_ordinary(text), self.type)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type)


@cache
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for all tasks that a worker process runs."""
    return TextEncoder(tokenizer_file)


def default_tokenizer() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def encode_blocks(documents: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Blocks of encoded documents in ascending order of doc_id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        end = np.array([end_id], encoder.type)
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(i) + 1 for i in ids], dtype=np.int64)
            bounds = Boundaries.encode(ends)
            joined = np.concatenate([part for i in ids for part in (i, end)])
            values = (shard, block, encoder.type.itemsize, bounds.last, doc_ids, joined.tobytes(), bounds.low, bounds.high, bounds.samples)
            types = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)],
                                              names=["shard", "block", "width", "n_ids", "doc_ids", "ids", "low", "high", "samples"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                encoded = encoder.encode(text.as_py() or "")
                if doc_ids and size + len(encoded) > BLOCK_IDS:
                    yield close()
                    block, doc_ids, ids, size = block + 1, [], [], 0
                doc_ids.append(doc_id)
                ids.append(encoded)
                size += len(encoded)
        if doc_ids:
            yield close()

    # The hash lets rows that repeat an id spread over partitions and gives them a fixed order.
    order = ["doc_id", "order"]
    in_order = documents.select("doc_id", "text", F.xxhash64("text").alias("order")).repartitionByRange(*order)
    return in_order.sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(encode, BLOCK_SCHEMA)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode ``documents`` into files under ``path``, which must not exist yet."""
    encode_blocks(documents, tokenizer_file, end_id).write.parquet(path)


def block_ids(ids: bytes, width: int) -> np.ndarray:
    return np.frombuffer(ids, f"<u{width}")


def block_starts(blocks: DataFrame) -> DataFrame:
    """shard, block and ``before``: the ids in all blocks before it."""
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    # One row a shard; blocks are only summed within theirs.
    before = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before_shard"))
    within = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    return blocks.select("shard", "block", within.alias("within")).join(before, "shard").select(
        "shard", "block", (F.col("before_shard") + F.col("within")).alias("before"))


def describe_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files back: doc_id, start, n_tokens and ids_crc32 of every document.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end id, and ``ids_crc32`` is taken over its
    ids as unsigned 32-bit little-endian numbers.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("shard", "block", "width", "n_ids", "low", "high", "samples")}
                doc_ids = batch.column("doc_ids")[i].values
                ends = Boundaries(len(doc_ids), row["n_ids"], row["low"], row["high"], row["samples"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = memoryview(block_ids(batch.column("ids")[i].as_buffer(), row["width"]).astype("<u4")).cast("B")
                crcs = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), row["shard"], np.int32)), pa.array(np.full(len(ends), row["block"], np.int32)),
                    doc_ids, pa.array(starts), pa.array(ends - starts), pa.array(crcs, pa.int64())],
                    names=["shard", "block", "doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    documents = blocks.mapInArrow(describe, "shard int, block int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return documents.join(block_starts(blocks), ["shard", "block"]).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def write_and_describe_from_tables(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of every document to token files and describe them from these."""
    path = new_work_dir(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file or default_tokenizer())
    return describe_token_files(spark, path)
