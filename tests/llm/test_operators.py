"""Each operator on small built rows, against brute force or known answers, odd rows included."""

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import textwrap
from collections import Counter

import numpy as np
import pytest
from pulsevault.llm import (
    bitmaps,
    decontamination,
    jaccard_join,
    license_scan,
    piece_lattice,
    quality_ranking,
    quality_rules,
    token_counts,
    toxicity,
    url_filter,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, spans string, set_key string"
WORDS = [a + b for a, b in itertools.product(["ba", "co", "di", "fu", "ge", "li"], ["ma", "no", "pe", "ri", "su", "ta"])]


def invented_texts(n: int = 60, seed: int = 1) -> list[str]:
    """Made-up prose with near copies, exact copies and a shared passage."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(3, 90))) for _ in range(n)]
    passage = " ".join(rng.choices(WORDS, k=14))
    for i in range(0, n, 5):
        near = texts[rng.randrange(n)].split()
        near[rng.randrange(len(near))] = "other"
        texts.append(" ".join(near))
        texts.append(f"{texts[i]} {passage}, end {i}")
        texts.append(texts[i])
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    texts = invented_texts() + [None, "", " \n\t ", "One", "Ünï çödé 日本 " * 8, "long" * 5000, "aaaa " * 60, "a\x00b\r\nc"]
    rows = [(i, t, "en" if i % 3 else None, "s", 0, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def texts_of(documents) -> dict:
    return {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}


def rows_by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


@pytest.fixture(scope="module")
def labels(spark, documents):
    return spark.createDataFrame([(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_NAME)


def expected_groups(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicate_groups_equal_all_pairs(documents):
    found = rows_by_id(jaccard_join.near_duplicate_groups(documents, words=4, similarity="0.85"))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == expected_groups(texts_of(documents), 4, 85)


@pytest.mark.parametrize("passes", [0, 3])
def test_large_clusters_are_split_without_losing_links(spark, monkeypatch, passes):
    rng = np.random.default_rng(3)
    base = [set(rng.choice(400, 60, replace=False).tolist()) for _ in range(3)]
    sets = [np.array(sorted((b - set(rng.choice(sorted(b), 4).tolist())) | set(rng.choice(400, 3).tolist())), np.uint64)
            for b in base for _ in range(12)]
    rows = [(7, k, len(s), bytearray(s.tobytes())) for k, s in enumerate(sets, 1)]
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", 500)
    monkeypatch.setattr(jaccard_join, "PASSES", passes)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 4)
    clusters = spark.createDataFrame(rows, "cluster long, set_key long, n long, shingles binary")

    def groups(links):
        group = {k: k for k in range(1, len(sets) + 1)}
        for a, b in links:
            group = {k: group[a] if g == group[b] else g for k, g in group.items()}
        return {frozenset(k for k in group if group[k] == g) for g in group.values()}

    pairs = [(i + 1, j + 1) for i, j in itertools.combinations(range(len(sets)), 2)
             if len(np.intersect1d(sets[i], sets[j])) >= 0.85 * len(np.union1d(sets[i], sets[j]))]
    assert groups((r.a, r.b) for r in jaccard_join.link_clusters(clusters, 0.15).collect()) == groups(pairs)


def test_token_counts_equal_the_tokenizer(documents, model_file):
    model = token_counts.load_model(model_file)
    found = rows_by_id(token_counts.count_tokens(documents, model_file, limit=50))
    for i, text in texts_of(documents).items():
        n = len(model.encode(text))
        assert tuple(found[i]) == (i, len(text.encode()), n, n > 50)


def test_token_counts_of_random_strings(model_file):
    counts = token_counts.PieceCounts(token_counts.load_model(model_file))
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices([" ", "  ", "a", "th", "▁", "\n", "é", "<s>", "日", "\x00"], k=rng.randint(1, 12)))
        assert counts.total(text) == len(counts.model.encode(text)), repr(text)


def test_segmentations_equal_enumeration(model_file):
    pieces = piece_lattice.Lattice(model_file, 4)

    def every(word, ids=(), score=0):
        if not word:
            yield score, ids
        for end in range(1, len(word) + 1):
            for start, piece_score, piece_ids in pieces.arcs(word, end):
                if start == 0:
                    yield from every(word[end:], ids + piece_ids, score + piece_score)

    text = "the thing is on 日é  x anon a\n weighing"
    words = re.findall(" +[^ ]*", " " + text)
    pieces.learn([words])
    for word in words:
        best = sorted(every(word.replace(" ", "▁")), key=lambda s: -s[0])[:4]
        found = pieces.search(word.replace(" ", "▁"))
        assert [s for s, _ in found] == [s for s, _ in best]
        assert set(found) <= set(every(word.replace(" ", "▁"))) and len(set(found)) == len(found)
        known = pieces.known[word]
        assert known.score == best[0][0] and (known.score, tuple(np.frombuffer(known.best, np.int32).tolist())) in every(word.replace(" ", "▁"))
        assert len(best) == 1 or known.loss == best[0][0] - best[1][0]
    short = words[:4]
    losses = sorted(sum(pieces.known[w].score - s for w, (s, _) in zip(short, choice, strict=True))
                    for choice in itertools.product(*[pieces.search(w.replace(" ", "▁")) for w in short]))
    assert [loss for loss, _ in pieces.alternatives(short, np.array([pieces.known[w].loss for w in short]))] == losses[1:4]


def test_ids_are_the_models_own(documents, model_file):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    encoded = rows_by_id(piece_lattice.encode_pieces(documents, model_file))
    assert {i: r.ids for i, r in encoded.items()} == {i: model.encode(text) for i, text in texts_of(documents).items()}


@pytest.mark.parametrize("word", ["x" * 100_000, "thing日" * 15_000])
def test_very_long_words_take_little_memory(model_file, word):
    pieces = piece_lattice.Lattice(model_file, 4)
    tracemalloc.start()
    pieces.learn([[" " + word]])
    assert len(pieces.alternatives([" " + word], np.array([0]))) == 3
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500_000_000


def test_decoding_restores_texts(documents, model_file):
    encoded = piece_lattice.encode_pieces(documents, model_file)
    assert {i: r.text for i, r in rows_by_id(piece_lattice.decode_pieces(encoded, model_file)).items()} == texts_of(documents)


def test_decoding_passes_only_ids_to_python(spark, model_file):
    encoded = piece_lattice.encode_pieces(spark.createDataFrame([(1, "two words")], "doc_id long, text string"), model_file)
    # Python workers can't take such intervals.
    decoded = piece_lattice.decode_pieces(encoded.selectExpr("*", "make_interval(0, 1) AS other"), model_file)
    assert [tuple(r) for r in decoded.selectExpr("text", "cast(other AS string)").collect()] == [("two words", "1 months")]


def test_quality_counts(documents):
    found = rows_by_id(quality_rules.judge_quality(documents))
    for i, text in texts_of(documents).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_outliers_of_a_kind_are_rejected(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, k=80)).capitalize() + "." for _ in range(150)] + ["### ".join(rng.choices(WORDS, k=80))] * 3
    documents = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.judge_quality(documents).where("not kept").collect()} == {150, 151, 152}


def test_small_sources_are_judged_by_their_language(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, k=80)).capitalize() + "." for _ in range(170)] + ["### ".join(rng.choices(WORDS, k=80))] * 2
    rows = [(i, t, "en", "large" if i < 150 else "small") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.judge_quality(documents).where("not kept").collect()} == {170, 171}


def test_preferences_rank_held_out_documents(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=60)) if i % 3 else "| ".join(rng.choices(WORDS, k=60)) for i in range(300)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    held = [r for r in quality_ranking.score_quality(documents, labels).collect() if r.held_out]
    assert len(held) > 30 and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)


def test_nearest_examples_judge_held_out_documents(spark):
    rng = random.Random(6)
    # "grobble" and "snark" are invented insults.
    texts = [" ".join([*rng.choices(WORDS, k=30), rng.choice(["grobble", "Snark!"]) if i % 4 == 0 else "."]) for i in range(400)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    held = [r for r in toxicity.score_toxicity(documents, labels).collect() if r.held_out]
    assert len(held) > 40 and all(r.predicted == int(r.doc_id % 4 == 0) for r in held)


def test_examples_with_the_same_rare_words_judge_a_text(spark):
    # Invented words; each stands in the four texts of one topic only, and every fourth topic is toxic.
    texts = [" ".join(f"topic{i // 4}word{k}" for k in range(12)) for i in range(160)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i // 4 % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    held = [r for r in toxicity.score_toxicity(documents, labels).collect() if r.held_out]
    judged = [r for r in held if r.evidence]
    assert len(judged) > 20 and all(r.predicted == int(r.doc_id // 4 % 4 == 0) for r in judged)


def test_index_finds_the_most_similar_examples():
    rng = np.random.default_rng(7)

    def vector():
        words = np.sort(rng.choice(30, rng.integers(1, 6), replace=False))
        weights = rng.random(len(words)) + 0.1
        return toxicity.Vector(words, weights / np.linalg.norm(weights))

    examples = [vector() for _ in range(700)]
    index = toxicity.ExampleIndex(np.arange(700), np.zeros(700), examples, 30, 0.0)
    dense = np.zeros((700, 30))
    for row, v in zip(dense, examples, strict=True):
        row[v.words] = v.weights
    for query in (vector() for _ in range(50)):
        similar = np.sort(dense[:, query.words] @ query.weights)[::-1][:15]
        assert index.nearest(query, 15)[1] == pytest.approx(similar[similar > 0])


def test_licence_names_and_notices(spark):
    texts = ["This is under the MIT-License. See the mit license", "Licensed under CC BY-NC 4.0.", None, "mit", "Apache\nLicense",
             "hello\nPermission is hereby granted, free of charge to any person obtaining copy of this software and associated "
             "documentation files"]
    found = rows_by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert tuple(found[0])[1:7] == (10, 2, 4, 8, "mit", "mit")
    assert (found[1].base_labels, found[1].labels) == ("cc-by", "cc-by,cc-by-nc")
    assert tuple(found[2])[1:] == (0, 0, None, None, "", "", 0.0)
    assert (found[4].labels, found[5].base_labels, found[5].labels) == ("apache", "", "mit")


def test_wrapped_licence_notices(spark):
    notice = dict(license_scan.NOTICES)["mit"]
    wrapped = "# " + "\n# ".join(textwrap.wrap(notice, 40))
    scattered = "This work " + "other " * 9 + "Licensed under " + "other " * 9 + "CC BY-NC 4.0"
    texts = [f"import x\n{wrapped}\ny = 1", scattered, "x " * 300 + notice.replace(" ", "\n") + " y" * 300]
    found = rows_by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].labels for i in range(3)] == ["mit", "cc-by", "mit"]


def test_benchmark_items_with_other_values(spark):
    item = "If Ann buys 1,500 apples and eats 7 pounds of them while Ann sings how many apples are left for the cat"
    texts = [item, item.replace("Ann", "Tom").replace("1,500", "12").replace("pounds", "kg"),
             item.replace("Ann sings", "Jim sings"), None, "", "other words " * 20]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    found = decontamination.find_benchmark_items(documents, benchmark).collect()
    # Document 2 names two people where the item has one, so it asks something else.
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7)}


def found_items(spark, texts, items):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(documents, benchmark).collect()}


def test_short_benchmark_items(spark):
    items = ["What is the capital of France?", "Tom has 3 apples. Tom buys 4 pears.", "Who is Ann?"]
    texts = ["Quiz: what is the capital of France? Paris.", "Jim has 5 apples. Jim buys 6 pears.", "Jim has 5 apples. Ann buys 6 pears.",
             "Who is Bob?", "So who is Ann?", "What is the capital"]
    assert found_items(spark, texts, items) == {(0, 0), (1, 1), (4, 2)}


def test_items_repeated_with_other_values(spark):
    item = "Tom buys 15 apples and 7 pears at the shop. Tom eats 2 of them. How many are left for the cat?"
    first = item.replace("Tom", "Jim").replace("15", "20")
    second = item.replace("Tom", "Eve").replace("15", "31").replace("7", "9")
    texts = [f"{first} {second}", first, item.replace("Tom eats", "Eve eats"), item.lower()]
    assert found_items(spark, texts, [item]) == {(0, 0), (1, 0), (3, 0)}


def test_url_rules_and_terms(spark):
    urls = ["http://www.Example.com/en/1?x#y", "https://a.example.com/en/", "http://a.example.com/de/", "http://b.net/es/x", "http://b.net",
            "http://casino.example.org/", "http://casinos-in-history.org/", "http://free-pills.org/a", "http://freepills.org", None, "nothing", "http://x.com"]
    found = rows_by_id(url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")))
    assert [(r.rule, r.verdict) for _, r in sorted(found.items())] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/es/", "block"), (None, "allow"),
        (None, "block"), (None, "block"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert (found[0].host, found[0].path, found[9].host, found[10].path) == ("www.example.com", "/en/1", "", "")


def test_terms_in_parameters():
    urls = {"http://x.org/search?q=porn": (1, 0), "http://x.org/a?ads=1&track=2": (0, 0), "http://x.org/?q=free+poker": (0, 2),
            "http://x.org/a#hot%20casino": (1, 0), "http://x.org/free?free=poker": (0, 2), "http://x.org/?poker": (0, 1)}
    assert {u: url_filter.count_terms(u, url_filter.STRICT_TERMS, url_filter.SOFT_TERMS) for u in urls} == urls


def test_bitmaps_of_many_values_stay_sparse(spark):
    assert bitmaps.bits_for(600_000_000) > bitmaps.bits_for(60_000_000) >= 60_000_000
    values = np.arange(0, 1 << 27, 1 << 10)
    bitmap = bitmaps.bitmap_of(spark.range(0, 1 << 27, 1 << 10), "id", 1 << 27)
    assert bitmaps.holds(bitmap, values).all()
    assert not bitmaps.holds(bitmap, values + 1).any()


def test_quality_is_learned_from_every_label(documents, labels, monkeypatch):
    learned = []
    fit_blocks = quality_ranking.fit_blocks
    monkeypatch.setattr(quality_ranking, "fit_blocks", lambda examples, names, centre, scale, blocks: (
        learned.append((examples.count(), blocks)), fit_blocks(examples, names, centre, scale, blocks))[1])
    quality_ranking.score_quality(documents, labels, block_rows=10).count()
    usable = labels.where("quality is not null and crc32(cast(doc_id as string)) % 5 != 0").join(documents, "doc_id").count()
    assert learned == [(usable, max(1, round(usable / 10)))]
