"""Periodic runs of words against a search of all distances."""

import hashlib
import random

import numpy as np

from pulsevault.llm import periodic_runs


def every_run(words):
    """(start, end, smallest period) of all runs, by comparing all distances."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(6, 4 * period):
                    runs.setdefault((start, i + period), period)
                start = i + 1
    return sorted(((s, e, p) for (s, e), p in runs.items()), key=lambda r: (r[0], r[2]))


def some_words(rng):
    """Made-up words with nested repeats: periods of repeated parts, each repeated several times."""
    part = [rng.randrange(3) for _ in range(rng.randrange(1, 6))]
    for _ in range(rng.randrange(4)):
        part = part * rng.randrange(1, 7) + [rng.randrange(4) for _ in range(rng.randrange(4))]
        if len(part) > 1500:
            break
    return part[rng.randrange(len(part)):] + part[:rng.randrange(1, len(part) + 1)]


def test_runs_equal_a_search_of_all_distances():
    rng = random.Random(5)
    texts = [some_words(rng) for _ in range(1200)]
    for first in range(0, len(texts), 40):
        part = texts[first:first + 40] + [[]]
        offsets = np.cumsum([0, *map(len, part)])
        words = np.array([w * 977 + 13 for text in part for w in text], np.uint64)
        expected = [(s + o, e + o, p) for text, o in zip(part, offsets.tolist()) for s, e, p in every_run(text)]
        assert periodic_runs.find_runs(words, offsets) == expected


def test_collapsed_texts_and_digests(spark):
    line = "one two three four five six seven eight nine ten "
    texts = {1: "start " + line * 5 + "end", 2: "no no\nno no no  no", 3: "a b c", 4: None, 5: "", 6: "no " * 5, 7: "x" * 100_000,
             8: "Ä ä " * 3 + "Ä", 9: " ".join(f"w{i % 3000}" for i in range(12_500))}
    rows = [(i, text, "other") for i, text in texts.items()] + [(None, texts[2], "no id"), (2, texts[2], "repeated")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    collapsed = {r.doc_id: r for r in periodic_runs.collapse_runs(documents).collect()}
    assert collapsed[1].text == "start " + line + "end"
    assert collapsed[1].runs == [(1, 50, 10)]
    assert collapsed[2].text == "no" and collapsed[None].text == "no"
    assert collapsed[6].text == "no no no no no" and collapsed[6].runs == []
    assert collapsed[9].runs == [(0, 12_500, 3000)]
    described = {r.doc_id: r for r in periodic_runs.describe_runs(documents).collect()}
    assert described[2][1:6] == (1, 0, 6, 1, 6000)
    assert described[9].exponent_milli == 4166
    assert described[3][1:6] == (0, None, None, None, None)
    assert described[1].runs_sha256 == hashlib.sha256(b"1,50,10\n").hexdigest()
    assert described[4].collapsed_sha256 == described[5].collapsed_sha256 == described[5].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.describe_runs(documents.where("doc_id < 0")).collect() == []
