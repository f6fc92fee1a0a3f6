"""Licence notices in texts: named licences, and an exact set-similarity join with notice templates.

Licence names are found as consecutive words. Notices that are worded a little
differently are found by the words they share with a template: a block of text matches
if it contains at least ``CONTAINMENT`` of the template's different words. Words are
ordered from rare to frequent in the corpus, so a matching block holds one of the
template's first few words (prefix filter); only words near one of these are counted. Texts with
too few words are left out (length filter).

Blocks are runs of words, whatever line ends and comment marks stand between them, so wrapped
notices are found too. Their length follows from the template's, so that a short template does not match
scattered words. A block is tried at every place of every text.

Odd input: null and empty texts have no words, no labels and score 0. Repeated rows are
scanned alike.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsevault.llm.texts import MARKS, hash_words, text_slices, word_table
from pulsevault.llm.toxicity import word_counts
from pulsevault.sources.tables import read_table

#: Names that label a text wherever their words stand together.
LICENSE_NAMES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: Openings of common licence notices, by label.
NOTICES = (
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)
CONTAINMENT = 0.9
#: Words of a block for each word of the template; leaves room for words put in, such as a comment word on each line.
BLOCK_LENGTH = 1.25

_TABLE = word_table(MARKS)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()


def _hashes(words: Sequence[bytes]) -> np.ndarray:
    return hash_words([b" ".join(words)], _TABLE).hashes


class Notice(NamedTuple):
    """A template: hashes of its different words, of the first ones from rare to frequent, and what a block needs."""

    label: str
    words: np.ndarray
    first_words: np.ndarray
    needed: int
    block: int


class NoticeIndex:
    """Templates with their words from rare to frequent."""

    def __init__(self, notices: Sequence[tuple[str, str]], frequency: Counter, containment: float):
        self.templates = []
        for label, notice in notices:
            in_order = words_of(notice.encode())
            hashes = _hashes(sorted(set(in_order), key=lambda w: (frequency[w], w)))
            needed = math.ceil(containment * len(hashes) - 1e-9)
            self.templates.append(Notice(label, hashes, hashes[:len(hashes) - needed + 1], needed, math.ceil(BLOCK_LENGTH * len(in_order))))
        self.first_hashes = np.unique(np.concatenate([np.empty(0, np.uint64), *[t.first_words for t in self.templates]]))

    def scan(self, hashes: np.ndarray) -> dict[str, float]:
        """Best share of every label that some block of a text, given as its words' hashes, matches."""
        best: dict[str, float] = {}
        for notice in self.templates:
            rare = np.flatnonzero(np.isin(hashes, notice.first_words))
            if len(hashes) < notice.needed or not len(rare):
                continue
            places = np.flatnonzero(np.isin(hashes, notice.words))
            after = np.searchsorted(rare, places)
            near = (places - rare[np.maximum(after - 1, 0)] < notice.block) & (after > 0)
            near |= (rare[np.minimum(after, len(rare) - 1)] - places < notice.block) & (after < len(rare))
            found = most_different(places[near], hashes[places[near]], notice.block)
            if found >= notice.needed:
                best[notice.label] = max(found / len(notice.words), best.get(notice.label, 0.0))
        return best


def most_different(places: np.ndarray, words: np.ndarray, block: int) -> int:
    """Largest number of different ``words`` whose ``places`` (ascending) lie in one block."""
    most = first = 0
    inside: defaultdict[int, int] = defaultdict(int)
    places, words = places.tolist(), words.tolist()
    for place, word in zip(places, words, strict=True):
        inside[word] += 1
        while place - places[first] >= block:
            inside[words[first]] -= 1
            if not inside[words[first]]:
                del inside[words[first]]
            first += 1
        most = max(most, len(inside))
    return most


def word_frequency(documents: DataFrame, words: Sequence[bytes]) -> Counter:
    """Number of documents that hold each of ``words``."""
    hashes = _hashes(words)
    found = word_counts(documents, np.sort(hashes)).select(F.explode("words").alias("word")).groupBy("word").count().toPandas()
    count = dict(zip(found["word"].to_numpy(np.int64).view(np.uint64).tolist(), found["count"].tolist(), strict=True))
    return Counter({w: count.get(h, 0) for w, h in zip(words, hashes.tolist(), strict=True)})


def scan_licenses(documents: DataFrame, names: Sequence[tuple[str, str]] = LICENSE_NAMES,
                  notices: Sequence[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Licence names and notices of every document.

    n_base counts all places of a licence name, first_word and last_word are the smallest and
    largest word index where one starts. labels adds the notices' labels to base_labels. score is the
    largest share of a notice found, 1 for a named licence.
    """
    vocabulary = sorted({w for _, notice in notices for w in words_of(notice.encode())})
    index = NoticeIndex(notices, word_frequency(documents, vocabulary), containment)
    phrases = [(_hashes(words_of(name.encode())), label) for name, label in names]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                hashes, offsets, *_ = hash_words(texts, _TABLE)
                places: list[list[int]] = [[] for _ in texts]
                named: list[set[str]] = [set() for _ in texts]
                for phrase, label in phrases:
                    at = np.flatnonzero(hashes[:max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
                    for k in range(1, len(phrase)):
                        at = at[hashes[at + k] == phrase[k]]
                    text = np.searchsorted(offsets, at, side="right") - 1
                    for place, i in zip(at.tolist(), text.tolist(), strict=True):
                        if place + len(phrase) <= offsets[i + 1]:
                            places[i].append(place - int(offsets[i]))
                            named[i].add(label)
                near = np.flatnonzero(np.isin(hashes, index.first_hashes))
                noticed: list[dict[str, float]] = [{} for _ in texts]
                for i in np.unique(np.searchsorted(offsets, near, side="right") - 1).tolist():
                    noticed[i] = index.scan(hashes[offsets[i]:offsets[i + 1]])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"),
                    "n_words": pa.array(np.diff(offsets), pa.int64()),
                    "n_base": pa.array(map(len, places), pa.int64()),
                    "first_word": pa.array([min(p, default=None) for p in places], pa.int64()),
                    "last_word": pa.array([max(p, default=None) for p in places], pa.int64()),
                    "base_labels": pa.array([",".join(sorted(n)) for n in named], pa.string()),
                    "labels": pa.array([",".join(sorted(n | m.keys())) for n, m in zip(named, noticed, strict=True)], pa.string()),
                    "score": pa.array([1.0 if n else max(m.values(), default=0.0) for n, m in zip(named, noticed, strict=True)], pa.float64()),
                })

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def scan_licenses_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
