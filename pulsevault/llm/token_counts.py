"""Token counts of whole documents under a SentencePiece model.

No piece of the vocabulary continues past a space, so a text's token count is
the sum of the counts of its pre-tokens (a run of spaces with the word after
it). Natural text repeats its words: each task reduces a document to
pre-token frequencies, encodes every distinct pre-token once, and joins the
two, so no token ids of whole texts are ever built.

The join stays inside the task on purpose. Per-document frequencies hold nearly
as many rows as the corpus has words; shuffling them to one global
dictionary would move more bytes than the texts themselves.

Odd input: null and empty texts have no tokens. A text without spaces is one
pre-token, whatever its length. Repeated rows are counted alike.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulsevault.sources.tables import read_table

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "▁"
#: Spaces, written as such or as the model's own sign for them, with the word they lead.
PRE_TOKEN = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")
#: Distinct pre-tokens remembered by a task before it starts afresh.
REMEMBERED = 500_000


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def load_model(model_file: str):
    """Open a model and make sure that its pieces respect pre-token borders."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    crossing = [p for p in map(model.id_to_piece, range(model.vocab_size())) if SPACE in p.lstrip(SPACE)]
    if crossing:
        raise ValueError(f"pieces such as {crossing[0]!r} continue past a space; texts can't be counted by word")
    return model


class PieceCounts(dict):
    """Pre-token to its number of pieces, encoded on first use."""

    def __init__(self, model):
        super().__init__()
        self.model = model

    def learn(self, pre_tokens: Iterable[str]) -> None:
        new = [t for t in pre_tokens if t not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list(pre_tokens)
        # The model puts one space before each text, so the pre-token's own first one is left out; a lone
        # space (the end of a text) is then empty, but is one piece.
        encoded = self.model.encode([t[1:] for t in new], num_threads=1)
        self.update((t, len(ids) or 1) for t, ids in zip(new, encoded, strict=True))

    def total(self, text: str) -> int:
        frequencies = Counter(PRE_TOKEN.findall(" " + text))
        if not self.keys() >= frequencies.keys():
            self.learn(frequencies)
        return sum(n * self[t] for t, n in frequencies.items())


@cache
def piece_counts(model_file: str) -> PieceCounts:
    """One dictionary for all tasks that a worker process runs."""
    return PieceCounts(load_model(model_file))


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(model_file)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            tokens = [counts.total(text) if text else 0 for text in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in tokens], pa.bool_()),
            })

    return documents.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_tokens_from_tables(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"), model_file or default_model())
