"""SentencePiece encoding with the N best segmentations, and decoding.

``ids`` are the model's own, as its library gives them. Beside them stand the N most probable segmentations, for training
with varied splits. Every text is a lattice of vocabulary pieces. A forward Viterbi pass gives the best score up to
each character; a backward A* search from the end then uses these scores as exact estimates, so
it meets the segmentations from best to worst and stops after N.

Pieces never continue past a space, so a text's lattice is a chain of its words' lattices. The
forward pass runs once per distinct word, for all new words of one length at once, and also tells what the word's second choice
loses. Only the N - 1 words that lose least can differ from the best segmentation, so
the backward search is left to these. Scores are whole numbers inside, which makes equal segmentations exactly equal: the
search then finishes one before it begins the next, whatever the length of the word.

Odd input: null and empty texts have no pieces and one segmentation. Characters outside the
vocabulary become byte pieces. Texts of one word without spaces are searched as a whole, in memory
proportional to their length. Equal scores are ranked in the order found, which is the same for the same text. Repeated
rows are encoded alike.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pulsevault.llm.texts import mixed
from pulsevault.llm.token_counts import PRE_TOKEN, SPACE, default_model, load_model
from pulsevault.sources.tables import read_table

#: Score of each byte of a character that the vocabulary lacks.
BYTE_SCORE = -12.0
#: Scores are kept in this fraction of a unit.
UNIT = 1 << 20
#: Characters of texts encoded at a time, and of words remembered, which bound a worker's memory.
TEXT_BATCH_CHARS, REMEMBERED_CHARS = 1_000_000, 2_000_000
#: Longer words are rare and searched one by one.
LONGEST_TOGETHER = 32

_NONE = -(1 << 60)
Segmentation = tuple[int, tuple[int, ...]]


class Word(NamedTuple):
    """A word's own ids and those of its most probable segmentation, as bytes; its score, and what the second choice loses."""

    ids: bytes
    best: bytes
    score: int
    loss: int


def piece_scores(model) -> list[float]:
    """Log-probability of every piece.

    Models trained by merging only know the order of merges, which follows
    frequency; Zipf's law turns such ranks into log-probabilities.
    """
    scores = [model.get_score(i) for i in range(model.vocab_size())]
    if any(s != int(s) for s in scores):
        return scores
    total = math.log(sum(1 / (2 - s) for s in scores))
    return [-math.log(2 - s) - total for s in scores]


def _add_character(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + characters + np.uint64(1))


class PieceTable:
    """Finds many pieces at once by the hashes of their characters."""

    SLOT_BITS = 20

    def __init__(self, pieces: dict[str, tuple[int, int]]):
        hashes = np.zeros(len(pieces), np.uint64)
        for k, piece in enumerate(pieces):
            for char in piece:
                hashes[k:k + 1] = _add_character(hashes[k:k + 1], np.array([ord(char)], np.uint64))
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        # One more entry stands for what is no piece.
        self.scores = np.append(np.array([score for score, _ in pieces.values()], np.int64)[order], _NONE)
        self.ids = np.append(np.array([i for _, i in pieces.values()], np.int32)[order], -1)
        slots = (self.hashes >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        self.first = np.searchsorted(slots, np.arange(1 << self.SLOT_BITS)).astype(np.int32)
        self.deepest = int(np.bincount(slots).max())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each piece in ``scores`` and ``ids``."""
        at = self.first[(hashes >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)]
        found = np.full(hashes.shape, len(self.hashes), np.int32)
        for step in range(self.deepest):
            place = np.minimum(at + step, len(self.hashes) - 1)
            found = np.where(self.hashes[place] == hashes, place, found)
        return found


class Lattice:
    """Vocabulary, scores and the segmentations found so far."""

    def __init__(self, model_file: str, n_best: int):
        self.model = load_model(model_file)
        scores = piece_scores(self.model)
        self.n_best = n_best
        #: Score and id of each piece.
        self.pieces: dict[str, tuple[int, int]] = {}
        self.byte_ids = [0] * 256
        for i in range(self.model.vocab_size()):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)):
                self.pieces[piece] = round(scores[i] * UNIT), i
        # A character of one byte, such as a line end, is one byte piece and needs no special case.
        for byte in range(128):
            self.pieces.setdefault(chr(byte), (round(BYTE_SCORE * UNIT), self.byte_ids[byte]))
        self.longest = max(map(len, self.pieces))
        self.table = PieceTable(self.pieces)
        self.known: dict[str, Word] = {}
        self.searched: dict[str, list[Segmentation]] = {}
        self.remembered = 0

    def arcs(self, word: str, end: int) -> Iterator[tuple[int, int, tuple[int, ...]]]:
        """Pieces of ``word`` that end at ``end``: where they start, their scores and ids."""
        for start in range(end - 1, max(-1, end - self.longest - 1), -1):
            piece = self.pieces.get(word[start:end])
            if piece:
                yield start, piece[0], piece[1:]
            elif start == end - 1:
                data = word[start].encode(errors="replace")
                yield start, round(BYTE_SCORE * UNIT) * len(data), tuple(self.byte_ids[b] for b in data)

    def forward(self, word: str) -> tuple[np.ndarray, int]:
        """Best score up to each character of ``word``, and the second best of the whole."""
        n = len(word)
        best, second = np.full(n + 1, _NONE), np.full(n + 1, _NONE)
        best[0] = 0
        for end in range(1, n + 1):
            totals = [before + score for start, score, _ in self.arcs(word, end) for before in (int(best[start]), int(second[start]))]
            totals.sort(reverse=True)
            best[end], second[end] = totals[:2]
        return best, int(second[n])

    def search(self, word: str, best: np.ndarray | None = None, limit: int | None = None) -> list[Segmentation]:
        """The most probable segmentations of ``word``, best first."""
        best = self.forward(word)[0] if best is None else best
        results: list[Segmentation] = []
        # Of equal totals the one nearest to the start is finished first. Each entry points to the one it continues.
        queue: list[tuple] = [(-int(best[-1]), len(word), 0, 0, None)]
        entries = 0
        while queue and len(results) < (limit or self.n_best):
            total, at, _, after, path = heapq.heappop(queue)
            if at == 0:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                results.append((-total, tuple(ids)))
                continue
            for start, score, ids in self.arcs(word, at):
                entries += 1
                heapq.heappush(queue, (-(int(best[start]) + after + score), start, entries, after + score, (ids, path)))
        return results

    def measure_one(self, word: str) -> tuple[bytes, int, int]:
        """Best ids, score and loss of one word."""
        best, second = self.forward(word)
        (score, ids), = self.search(word, best, 1)
        return np.array(ids, np.int32).tobytes(), score, score - second

    def measure(self, words: list[str]) -> Iterator[tuple[bytes, int, int]]:
        """Best ids, score and loss of words of one length, all passed through at once."""
        size, count = len(words[0]), len(words)
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(count, size).T.astype(np.uint64)
        found, hashes = {}, np.zeros((size + 1, count), np.uint64)
        for length in range(1, min(self.longest, size) + 1):
            hashes = _add_character(hashes[:-1], chars[length - 1:])
            found[length] = self.table.find(hashes)
        best, second = np.full((size + 1, count), _NONE), np.full((size + 1, count), _NONE)
        last_id, last_length = np.zeros((size + 1, count), np.int32), np.zeros((size + 1, count), np.int64)
        best[0] = 0
        for end in range(1, size + 1):
            for length in range(1, min(self.longest, end) + 1):
                piece = found[length][end - length]
                first, other = best[end - length] + self.table.scores[piece], second[end - length] + self.table.scores[piece]
                second[end] = np.maximum(np.minimum(best[end], first), np.maximum(second[end], other))
                better = first > best[end]
                best[end] = np.where(better, first, best[end])
                last_id[end] = np.where(better, self.table.ids[piece], last_id[end])
                last_length[end] = np.where(better, length, last_length[end])
        ids, at, rows, pieces = np.zeros((count, size), np.int32), np.full(count, size), np.arange(count), np.zeros(count, np.int64)
        for column in range(size - 1, -1, -1):
            going = at > 0
            ids[going, column] = last_id[at[going], rows[going]]
            at = at - last_length[at, rows] * going
            pieces += going
        data = ids.tobytes()
        # Words with a character that is no piece need its bytes.
        raw = (found[1] == len(self.table.hashes)).any(axis=0).tolist()
        for k, (n, score, other) in enumerate(zip(pieces.tolist(), best[size].tolist(), second[size].tolist(), strict=True)):
            yield self.measure_one(words[k]) if raw[k] else (data[4 * (size * (k + 1) - n):4 * size * (k + 1)], score, score - other)

    def learn(self, texts: list[list[str]]) -> None:
        """Measure all words of ``texts`` that are new."""
        words = set().union(*texts)
        new = words - self.known.keys()
        self.remembered += sum(map(len, new))
        if self.remembered > REMEMBERED_CHARS:
            self.known.clear()
            self.searched.clear()
            new, self.remembered = words, sum(map(len, words))
        by_size = defaultdict(list)
        for word in new:
            by_size[len(word)].append(word)
        lone_space = [self.pieces[SPACE][1]]
        for size, group in by_size.items():
            # The library puts a space before each text, so the word's own is left out.
            own = self.model.encode([word[1:] for word in group], num_threads=1)
            signs = [word.replace(" ", SPACE) for word in group]
            measured = self.measure(signs) if size <= LONGEST_TOGETHER else map(self.measure_one, signs)
            for word, ids, rest in zip(group, own, measured, strict=True):
                self.known[word] = Word(np.array(ids or lone_space, np.int32).tobytes(), *rest)

    def alternatives(self, words: list[str], losses: np.ndarray) -> list[tuple[int, list[tuple[int, tuple[int, ...]]]]]:
        """The next best segmentations of a text: what each loses against the best, and the words it splits otherwise."""
        wanted = min(self.n_best - 1, len(words))
        if not wanted:
            return []
        least = np.flatnonzero(losses <= np.partition(losses, wanted - 1)[wanted - 1])
        places = sorted(least[np.argsort(losses[least], kind="stable")][:wanted].tolist())
        options: list[tuple[int, list[tuple[int, tuple[int, ...]]]]] = [(0, [])]
        for place in places:
            word = words[place]
            if word not in self.searched:
                self.searched[word] = self.search(word.replace(" ", SPACE))
            (score, _), *others = self.searched[word]
            options = heapq.nsmallest(self.n_best, options + [
                (before + score - other, [*changes, (place, ids)]) for before, changes in options for other, ids in others], key=lambda o: o[0])
        return options[1:]


@cache
def lattice(model_file: str, n_best: int) -> Lattice:
    """One lattice for all tasks that a worker process runs."""
    return Lattice(model_file, n_best)


_CHANGES = pa.list_(pa.struct({"word": pa.int32(), "ids": pa.list_(pa.int32())}))
_ALTERNATIVES = pa.list_(pa.struct({"loss": pa.float64(), "changes": _CHANGES}))


def _lists(parts: list[bytes]) -> pa.ListArray:
    """Lists of ids from their bytes."""
    ends = np.cumsum([0, *[len(part) // 4 for part in parts]], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(parts), np.int32))


def encode_pieces(documents: DataFrame, model_file: str, n_best: int = 4) -> DataFrame:
    """doc_id, the model's own ``ids``, and the ``n_best`` most probable segmentations of every text.

    ``best_ids`` and ``score`` are the most probable one. Each of the ``alternatives`` says how much score it loses
    against that, and which words (counted from 0) it splits into which other ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model_file, n_best)
        for batch in batches:
            for rows in _small_batches(batch):
                texts = [PRE_TOKEN.findall(" " + text) if text else [] for text in rows.column("text").to_pylist()]
                pieces.learn(texts)
                ids, best, scores, others = [], [], [], []
                for words in texts:
                    own, likely, score, losses = zip(*map(pieces.known.__getitem__, words), strict=True) if words else [()] * 4
                    ids.append(b"".join(own))
                    best.append(b"".join(likely))
                    scores.append(sum(score) / UNIT)
                    others.append([{"loss": loss / UNIT, "changes": [{"word": p, "ids": i} for p, i in changes]}
                                   for loss, changes in pieces.alternatives(words, np.array(losses, np.int64))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), _lists(ids), pa.array(scores, pa.float64()), _lists(best), pa.array(others, _ALTERNATIVES)],
                    names=["doc_id", "ids", "score", "best_ids", "alternatives"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>, score double, best_ids array<int>, "
                "alternatives array<struct<loss: double, changes: array<struct<word: int, ids: array<int>>>>>")


def _small_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = size = 0
    for i, text in enumerate(batch.column("text")):
        size += len(text.as_py() or "")
        if size > TEXT_BATCH_CHARS:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    yield batch.slice(start)


@cache
def piece_bytes(model_file: str) -> list[bytes]:
    """What every piece stands for in a text; special pieces stand for nothing."""
    model = load_model(model_file)
    pieces = [b""] * model.vocab_size()
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            pieces[i] = bytes([int(piece[3:5], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i] = piece.replace(SPACE, " ").encode()
    return pieces


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to the other columns of ``encoded``, which stay where they are."""

    def decode(column: pa.Array) -> pa.Array:
        pieces = piece_bytes(model_file)
        return pa.array([b"".join(map(pieces.__getitem__, ids.values.to_numpy().tolist()))[1:].decode(errors="replace")
                         if ids.is_valid else None for ids in column], pa.string())

    return encoded.drop("text").withColumn("text", F.arrow_udf(decode, StringType())("ids"))


def encode_and_decode(documents: DataFrame, model_file: str, n_best: int = 4) -> DataFrame:
    """Encoded texts with n_pieces and text_key, the hash of the text that their ids decode to."""
    decoded = decode_pieces(encode_pieces(documents, model_file, n_best), model_file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "score", "ids", "best_ids", "alternatives",
                          F.xxhash64("text").alias("text_key"))


def encode_and_decode_from_tables(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The ids and best segmentations of every document."""
    return encode_and_decode(read_table(spark, tables_dir, "documents"), model_file or default_model())
