"""Token files against the tokenizer itself, and their boundaries against plain arrays."""

import random
import zlib

import numpy as np
import pytest

from pulsevault.llm import token_files

#: Pieces that tokenizers split in special ways.
PIECES = [" ", "  ", "\n", "\r\n", "\t", "a", "Bcd", "don't", "'s", "12", "²", "!?", "é", "漢字", "<|endoftext|>", "\x1c", "\xa0", "😀", "­"]


@pytest.mark.parametrize("gap", [1, 3, 700])
@pytest.mark.parametrize("count", [1, 255, 256, 257, 1000])
def test_boundaries(count, gap):
    positions = np.cumsum(np.random.default_rng(3).integers(1, gap + 1, count))
    bounds = token_files.Boundaries.encode(positions)
    assert bounds.all().tolist() == positions.tolist()
    assert [bounds.select(i) for i in range(count)] == positions.tolist()
    assert len(bounds.low) + len(bounds.high) + len(bounds.samples) < count * (3 + max(1, gap).bit_length()) / 8 + 8


def test_ids_equal_the_tokenizers_own():
    encoder = token_files.TextEncoder(token_files.default_tokenizer())
    rng = random.Random(1)
    assert encoder.mergers
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(12)))
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_files_read_back(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_IDS", 300)
    rng = random.Random(2)
    rows = [(i * 3 - 50, "".join(rng.choices(PIECES, k=rng.randrange(60))), "other") for i in range(300)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "word " * 30_000, "long"), (None, "no id", "x"), (-50, rows[0][1], "repeated")]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    path = f"{scratch}/files"
    token_files.write_token_files(documents, path, token_files.default_tokenizer())
    found = sorted(token_files.describe_token_files(spark, path).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(token_files.default_tokenizer()), 0
    expected = []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    token_files.write_token_files(documents.where("doc_id < -99"), f"{scratch}/none", token_files.default_tokenizer())
    assert token_files.describe_token_files(spark, f"{scratch}/none").collect() == []
