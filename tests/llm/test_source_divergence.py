"""Distances and typical terms of sources against a direct evaluation of every term."""

import random
import re
from collections import Counter, defaultdict

import pytest

from pulsevault.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def direct_audit(rows, top_terms):
    """The same result from a full table of terms by sources."""
    langs = defaultdict(list)
    for lang, source, text in rows:
        langs[lang or ""].append((source or "", TERM.findall((text or "").translate(SMALL))))
    result = []
    for lang, texts in langs.items():
        documents = Counter(t for _, terms in texts for t in set(terms))
        kept = [t for t, n in documents.items() if n >= 3]
        counts = {source: Counter() for source, _ in texts}
        for source, terms in texts:
            counts[source].update(t for t in terms if documents[t] >= 3)
        counts[None] = sum(counts.values(), Counter())

        def shares(group):
            total = counts[group].total() + len(kept)
            return {t: 1 + 1_000_000_000 * (counts[group][t] + 1) // total for t in kept}

        p = {group: shares(group) for group in counts}
        for source in counts.keys() - {None}:
            pairs = [(other, sum((p[source][t] - p[other][t]) ** 2 // p[other][t] for t in kept)) for other in counts.keys() - {None, source}]
            terms = [(t, (p[source][t] - p[None][t]) ** 2 // p[None][t]) for t in kept if counts[source][t] and p[source][t] > p[None][t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top_terms)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                result += [(lang, source, part, item, value, rank + 1) for rank, (item, value) in enumerate(items[:limit])]
    return sorted(result)


@pytest.mark.parametrize("top_terms", [3, 200])
def test_audit_equals_direct_evaluation(spark, monkeypatch, top_terms):
    monkeypatch.setattr(source_divergence, "COUNTED_AT_ONCE", 500)
    rng = random.Random(4)
    words = ["The", "the", "über", "Ünder", "x1y", "don't", "漢字", "a", "B", "\x7f", "42", *[f"w{chr(97 + i)}" for i in range(20)]]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None, ""]), " ".join(rng.choices(words, k=rng.randrange(30))))
            for _ in range(150)]
    rows += [("en", rng.choice(["s1", "s4"]), rows[0][2]) for _ in range(20)] + [("en", "s1", None), ("en", "empty", ""), ("none", "a", "1 2"), ("none", "b", "")]
    rows += [("en", "s2", "word the " * 20_000)]
    documents = spark.createDataFrame([(*row, "other", 1) for row in rows], "lang string, source string, text string, term string, count int")
    found = source_divergence.audit_sources(documents, top_terms)
    assert sorted(map(tuple, found.collect())) == direct_audit(rows, top_terms)
    assert source_divergence.audit_sources(documents.where("lang = 'xx'")).collect() == []
