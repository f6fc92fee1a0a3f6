"""Stretches of text that repeat one passage over and over, and texts with these collapsed.

A run is a stretch of words with smallest period p (words p apart are the same) that holds its period at
least four times, has at least six words, and can't be extended.

Runs are found without comparing all distances. At each scale t (8, 16, 32, ...) a string synchronising set
picks the words where the hash of the next t words is smallest around; the choice depends on the next
2t words alone, so a run with a period of t to 2t picks the same places in each of its periods. Neighbouring places with
equal context are then exactly one period apart and propose it, and only proposed runs are extended word by word. Places
inside runs of much smaller periods are left out, which keeps the sets small; those runs are known from
smaller scales, and periods below 8 from a direct comparison.

Many texts are searched at once in numpy, one slice of bounded size after the other; a longer text is a slice of its own.

Odd input: null and empty texts have no runs and collapse to empty text. Repeated rows are treated alike, whatever their
doc_id, which may be null. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsevault.llm.texts import hash_words, mixed, text_slices, word_table

MIN_WORDS = 6
MIN_PERIODS = 4
#: Smallest scale of the synchronising sets; smaller periods are compared directly.
FIRST_SCALE = 8

_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
Run = tuple[int, int, int]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows."""
    with np.errstate(over="ignore"):
        return mixed(left * np.uint64(0xD6E8FEB86659FD93) + right)


def small_period_runs(words: np.ndarray, text_end: np.ndarray) -> dict[tuple[int, int], int]:
    """(start, end) to period of the runs with a period below ``FIRST_SCALE``."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, min(FIRST_SCALE, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = (words[:-period] == words[period:]) & (text_end[:-period] == text_end[period:])
        edges = np.flatnonzero(np.diff(same))
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= max(MIN_WORDS, MIN_PERIODS * period)
        for run in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            # A multiple of the smallest period gives the same stretch.
            runs.setdefault(run, period)
    return runs


def synchronising_places(ids: np.ndarray, scale: int) -> np.ndarray:
    """Which places hold the smallest of ``ids`` up to ``scale`` places on, there or at the end; the last ``scale`` are left out."""
    least, reach = ids, 1
    while reach < scale:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:-1], least[1:])
    return ((least == ids[:-scale]) | (least == ids[scale:])) & (least != _NEVER)


def proposed_periods(places: np.ndarray, contexts: np.ndarray, scale: int) -> list[Run]:
    """Stretches of which neighbouring places with equal contexts show a period of ``scale`` up to twice as many words."""
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    periods = np.diff(places)
    shown = (contexts[1:] == contexts[:-1]) & (periods >= scale) & (periods < 2 * scale)
    starts, periods = places[:-1][shown], periods[shown]
    order = np.lexsort((starts, periods))
    starts, periods = starts[order], periods[order]
    if not len(starts):
        return []
    # Stretches with one period that share at least that many words are one.
    new = np.flatnonzero(np.append(True, (np.diff(periods) > 0) | (np.diff(starts) > 2 * scale)))
    last = np.append(new[1:], len(starts)) - 1
    return list(zip(starts[new].tolist(), (starts[last] + periods[last] + 2 * scale).tolist(), periods[new].tolist(), strict=True))


def extend_run(words: np.ndarray, run: Run, first: int, end: int) -> Run:
    """``run`` with all neighbouring words, from ``first`` to ``end``, that keep its period."""
    start, stop, period = run
    step = MIN_PERIODS * period
    while start > first:
        at = max(first, start - step)
        other = np.flatnonzero(words[at:start] != words[at + period:start + period])
        start = at + int(other[-1]) + 1 if len(other) else at
        if len(other):
            break
    while stop < end:
        at = min(end, stop + step)
        other = np.flatnonzero(words[stop:at] != words[stop - period:at - period])
        stop = stop + int(other[0]) if len(other) else at
        if len(other):
            break
    return start, stop, period


def find_runs(words: np.ndarray, offsets: np.ndarray) -> list[Run]:
    """(start, end, period) of every run in texts whose words' hashes stand one after the other.

    ``offsets`` says where each text begins, and where the last one ends.
    """
    sizes = np.diff(offsets)
    text_start, text_end = np.repeat(offsets[:-1], sizes), np.repeat(offsets[1:], sizes)
    small = small_period_runs(words, text_end)
    runs = {(start, end, period) for (start, end), period in small.items()}
    scale, places, hashes = 1, np.arange(len(words)), words
    while True:
        # Only texts that can hold a run of this scale's periods stay.
        stay = (text_end - text_start)[places] >= MIN_PERIODS * max(scale, FIRST_SCALE)
        if not stay.all():
            places, hashes = places[stay], hashes[stay]
        if len(places) < 2 * scale:
            return sorted(runs, key=lambda run: (run[0], run[2]))
        twice = _joined(hashes[:-scale], hashes[scale:])
        if scale >= FIRST_SCALE:
            ids = hashes
            periodic = [(start, end - scale + 1) for start, end, period in runs if MIN_PERIODS * period <= scale <= end - start]
            if periodic:
                depth = np.zeros(len(words) + 1, np.int32)
                for change, at in zip((1, -1), np.array(periodic).T, strict=True):
                    np.add.at(depth, at, change)
                ids = np.where(np.cumsum(depth)[places] > 0, _NEVER, hashes)
            chosen = np.flatnonzero(synchronising_places(ids, scale))
            chosen = chosen[places[chosen] + 2 * scale <= text_end[places[chosen]]]
            contexts = twice[chosen] ^ mixed(text_end[places[chosen]].astype(np.uint64))
            for run in proposed_periods(places[chosen], contexts, scale):
                run = extend_run(words, run, int(text_start[run[0]]), int(text_end[run[0]]))
                if run[1] - run[0] >= MIN_PERIODS * run[2]:
                    runs.add(run)
        # Hashes that would reach past the end are never used.
        hashes = np.append(twice, np.zeros(scale, np.uint64))
        scale *= 2


def collapse(text: bytes, runs: list[Run]) -> bytes:
    """The words of ``text``, joined by one space, without those that a run repeats after its first period."""
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, end, period in runs:
            kept[start + period:end] = False
        words = compress(words, kept.tolist())
    return b" ".join(words)


_RUNS = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))


def collapse_runs(documents: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (start, length and period in words, by start) and the collapsed ``text`` of every document."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(lower=False)
        for batch in batches:
            for rows, texts in text_slices(batch):
                words = hash_words(texts, table)
                found: list[list[Run]] = [[] for _ in texts]
                runs = find_runs(words.hashes, words.offsets)
                owners = np.searchsorted(words.offsets, [run[0] for run in runs], side="right") - 1
                for (start, end, period), text in zip(runs, owners.tolist(), strict=True):
                    first = int(words.offsets[text])
                    found[text].append((start - first, end - first, period))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"),
                    pa.array([[{"start": s, "length": e - s, "period": p} for s, e, p in runs] for runs in found], _RUNS),
                    pa.array(map(collapse, texts, found), pa.binary()).cast(pa.string())], names=["doc_id", "runs", "text"])

    return documents.select("doc_id", "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def most_periodic(runs: Column) -> Column:
    """The run that holds its period most often; the first of several."""
    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def describe_runs(documents: DataFrame) -> DataFrame:
    """n_runs, the most periodic run, and digests of all runs and of the collapsed text of every document."""
    best = F.col("best")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("best", most_periodic(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
