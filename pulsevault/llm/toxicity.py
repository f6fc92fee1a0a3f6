"""Toxicity by the nearest labelled examples.

Labelled documents are the examples. A text is the vector of all its words that occur in
at least two examples, weighted by TF-IDF, with document frequencies taken over the whole
corpus, and by how clearly a word goes with a label, so that a few telling words count beside many
ordinary ones. The most similar examples by cosine vote with their similarity as weight,
which gives a score and, as evidence, the examples themselves.

The search is exact: every text is compared with every example. Words that many examples hold are
multiplied as a dense matrix for many texts at once, the others through lists of their examples.

At most ``MOST_EXAMPLES`` labelled rows are used, which bounds vocabulary and index; they are
broadcast. Every text is scored as a whole.

Odd input: null and empty texts, and texts that share no word with two examples, have no
neighbours and get the toxic share of the examples like them. Without labels
every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsevault.llm.labels import held_out, training_labels
from pulsevault.llm.texts import MARKS, hash_words, text_slices, word_table
from pulsevault.operators.sinks import materialize
from pulsevault.sources.tables import read_table

MOST_EXAMPLES = 20_000
NEIGHBOURS = 15
#: Words in more than this share of the examples are kept as a dense matrix.
DENSE_SHARE = 1 / 8
#: Texts compared at once.
TOGETHER = 64
#: Weight of the base rate beside the neighbours' votes.
PRIOR_WEIGHT = 0.5


class Vector(NamedTuple):
    words: np.ndarray
    weights: np.ndarray


def word_counts(documents: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """doc_id, words (hashes) and counts of each text, of the sorted ``vocabulary`` alone if given."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    table = word_table(MARKS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lower = pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.utf8_lower(batch.column("text"))], ["doc_id", "text"])
            for rows, texts in text_slices(lower):
                hashes, offsets, *_ = hash_words(texts, table)
                text = np.repeat(np.arange(len(texts)), np.diff(offsets))
                if known is not None:
                    at = np.searchsorted(known, hashes)
                    found = known[np.minimum(at, len(known) - 1)] == hashes if len(known) else np.zeros(len(hashes), bool)
                    hashes, text = hashes[found], text[found]
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order], text[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(new)
                ends = np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"),
                    pa.ListArray.from_arrays(ends, hashes[first].view(np.int64)),
                    pa.ListArray.from_arrays(ends, np.diff(np.append(first, len(hashes))).astype(np.int64)),
                ], names=["doc_id", "words", "counts"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, words array<long>, counts array<long>")


def document_frequency(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Number of documents that hold each word of the sorted ``vocabulary``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            words = batch.column("words").flatten().to_numpy().view(np.uint64)
            total += np.bincount(np.searchsorted(known, words), minlength=len(known))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["place", "n"])

    found = word_counts(documents, vocabulary).select("words").mapInArrow(tally, "place long, n long").groupBy("place").agg(
        F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[found["place"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return frequency


def choose_vocabulary(examples: DataFrame, n: int, n_toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all words in two or more examples, and each one's association with a label (chi-square).

    ``examples`` has words and label.
    """
    seen = examples.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("all"), F.sum("label").alias("toxic")).where(F.col("all") >= 2).toPandas()
    words = seen["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    held, toxic = seen["all"].to_numpy(float)[order], seen["toxic"].to_numpy(float)[order]
    expected = held * n_toxic / max(n, 1)
    spread = expected * (1 - n_toxic / max(n, 1)) * (1 - held / (n + 1))
    return words[order], (toxic - expected) ** 2 / np.maximum(spread, 1e-9)


class ExampleIndex:
    """Every word's weights in the examples: dense rows for frequent words, lists for the others."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list[Vector], n_words: int, base_rate: float):
        self.ids, self.labels, self.base_rate = ids, labels, base_rate
        words = np.concatenate([np.empty(0, np.int32), *[v.words for v in vectors]])
        weights = np.concatenate([np.empty(0, np.float32), *[v.weights for v in vectors]]).astype(np.float32)
        places = np.repeat(np.arange(len(ids), dtype=np.int32), [len(v.words) for v in vectors])
        frequent = np.flatnonzero(np.bincount(words, minlength=n_words) > DENSE_SHARE * len(ids))
        self.row = np.full(n_words, -1)
        self.row[frequent] = np.arange(len(frequent))
        self.dense = np.zeros((len(frequent), len(ids)), np.float32)
        row = self.row[words]
        self.dense[row[row >= 0], places[row >= 0]] = weights[row >= 0]
        order = np.flatnonzero(row < 0)
        order = order[np.argsort(words[order], kind="stable")]
        self.places, self.weights = places[order], weights[order]
        self.starts = np.searchsorted(words[order], np.arange(n_words + 1))

    def cosines(self, queries: list[Vector]) -> np.ndarray:
        """Cosine of every query with every example."""
        frequent = np.zeros((len(queries), len(self.dense)), np.float32)
        for weights, query in zip(frequent, queries, strict=True):
            row = self.row[query.words]
            weights[row[row >= 0]] = query.weights[row >= 0]
        cosines = frequent @ self.dense
        for total, query in zip(cosines, queries, strict=True):
            starts = self.starts[query.words]
            sizes = self.starts[query.words + 1] - starts
            at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            total += np.bincount(self.places[at], np.repeat(query.weights, sizes) * self.weights[at], minlength=len(total))
        return cosines

    def nearest(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` most similar examples, best first; fewer if fewer share a word."""
        return self._largest(self.cosines([query])[0], k)

    @staticmethod
    def _largest(cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0
        places = np.flatnonzero((cosines >= least) & (cosines > 0))
        places = places[np.lexsort((places, -cosines[places]))[:k]]
        return places, cosines[places].astype(float)

    def vote(self, queries: list[Vector], k: int = NEIGHBOURS) -> Iterator[tuple[float, list[dict]]]:
        """Each query's chance of being toxic by its neighbours' weighted votes, and the three nearest as evidence."""
        for start in range(0, len(queries), TOGETHER):
            together = queries[start:start + TOGETHER]
            for query, cosines in zip(together, self.cosines(together), strict=True):
                places, cosines = self._largest(cosines, k)
                if not len(query.words) or not len(places):
                    yield self.base_rate, []
                    continue
                votes = float(cosines @ self.labels[places]) + PRIOR_WEIGHT * self.base_rate
                evidence = [{"doc_id": int(self.ids[p]), "cosine": float(c), "toxic": int(self.labels[p])}
                            for p, c in zip(places[:3], cosines[:3], strict=True)]
                yield votes / (float(cosines.sum()) + PRIOR_WEIGHT), evidence


def vectors_of(words: pa.ListArray, counts: pa.ListArray, vocabulary: np.ndarray, importance: np.ndarray) -> list[Vector]:
    """Unit vector of each text's vocabulary words."""
    vectors = []
    for hashes, often in zip(words, counts, strict=True):
        hashes, often = hashes.values.to_numpy().view(np.uint64), often.values.to_numpy()
        at = np.searchsorted(vocabulary, hashes)
        known = np.flatnonzero(at < len(vocabulary))
        known = known[vocabulary[at[known]] == hashes[known]]
        weights = (1 + np.log(often[known])) * importance[at[known]]
        weights /= max(np.sqrt(weights @ weights), 1e-12)
        vectors.append(Vector(at[known].astype(np.int32), weights.astype(np.float32)))
    return vectors


def score_toxicity(documents: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """doc_id, held_out, score (0 to 1), predicted and evidence for every document.

    ``labels`` has doc_id and toxic (1: toxic). The held-out fold is never learned from.
    """
    chosen = F.broadcast(materialize(training_labels(labels, "toxic", most_examples)))
    examples = materialize(word_counts(documents.join(chosen, "doc_id", "left_semi")).join(chosen, "doc_id"))
    n, n_toxic = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    vocabulary, association = choose_vocabulary(examples, n, n_toxic)
    frequency = document_frequency(documents, vocabulary)
    importance = np.log1p(documents.count() / np.maximum(frequency, 1)) * np.sqrt(1 + association)

    rows = examples.orderBy("doc_id").toArrow().combine_chunks()
    vectors = vectors_of(rows["words"], rows["counts"], vocabulary, importance)
    known = np.array([len(v.words) > 0 for v in vectors], bool)
    toxic = rows["label"].to_numpy().astype(float)
    base_rate = float(toxic[~known].mean()) if (~known).any() else n_toxic / max(n, 1)
    index = ExampleIndex(rows["doc_id"].to_numpy()[known], toxic[known],
                         [v for v, k in zip(vectors, known, strict=True) if k], len(vocabulary), base_rate)
    shared = documents.sparkSession.sparkContext.broadcast((index, vocabulary, importance))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, vocabulary, importance = shared.value
        for batch in batches:
            results = list(index.vote(vectors_of(batch.column("words"), batch.column("counts"), vocabulary, importance)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([r[0] for r in results], pa.float64()),
                pa.array([r[1] for r in results], pa.list_(pa.struct(
                    {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.int32()})))],
                names=["doc_id", "score", "evidence"])

    scored = word_counts(documents, vocabulary).mapInArrow(
        score, "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double, toxic: int>>")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def score_toxicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from ``labels``."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
