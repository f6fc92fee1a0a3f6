"""Exact near-duplicate groups by Jaccard similarity of word shingles.

One minus Jaccard similarity is a metric, which the join uses twice:

1. Single shingles are the first pivots. In any common order of shingles, the first
   few of two linked sets overlap by a known number, so a set belongs to the
   regions of its first few (rare shingles come first, which keeps passages
   that everyone quotes out). Only sets of like size meet. A set that meets others in
   too few of its regions is linked with nothing; regions that overlap form clusters.
2. Inside a cluster, documents are the pivots. A cluster that fits one task is joined
   there. A larger one is dealt out by nearest pivot (Voronoi regions); sets near
   a border are copied to the neighbouring region, and by the triangle
   inequality sets linked to a pivot stay only if an unlinked one may reach them.
   Regions are then joined the same way until each fits one task.

Sets meet as 64-bit shingle hashes, and exact copies are joined once.

Odd input: texts with fewer words than a shingle are one shingle; null, empty
and blank texts have no shingles and are linked with nothing. Repeated rows are
copies. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsevault.llm.bitmaps import bitmap_of, holds
from pulsevault.llm.cleanup import drop_finished_shuffles, frees_intermediates
from pulsevault.llm.components import connected_components
from pulsevault.llm.texts import hash_words, mixed, shingle_sets, text_slices, word_table
from pulsevault.operators.sinks import materialize
from pulsevault.sources.tables import read_table

#: Shingles in at least this share of documents come last in the order.
COMMON_SHARE = 0.0005
#: Shingles are counted together up to about this number.
COUNTED_TOGETHER = 4_000_000
#: A region with at most so many shingles in all its sets is joined in one task.
REGION_SHINGLES = 2_000_000
PIVOTS = 16
#: Stands for the region of the sets that are far from all pivots.
NO_PIVOT = 0
#: How often sets are dropped for meeting too few of those that are left.
PRUNINGS = 2
#: Voronoi passes before a region that does not shrink is compared block by block.
PASSES = 4
#: Keeps rounding in the distance bounds from losing a pair.
SLACK = 1e-9


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    table = word_table()
    for batch in batches:
        for rows, texts in text_slices(batch):
            yield rows, list(shingle_sets(hash_words(texts, table), words))


def _set_key(shingles: np.ndarray) -> int:
    """One number for the whole set."""
    with np.errstate(over="ignore"):
        return int(mixed(np.add.reduce(mixed(shingles + np.uint64(1)), keepdims=True)).view(np.int64)[0])


def describe_sets(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and set_key (null for the empty set) of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _sets(batches, words):
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_key": pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
            })

    return documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_key long")


def common_shingles(documents: DataFrame, words: int, share: float = COMMON_SHARE) -> np.ndarray:
    """Shingles that many documents hold, sorted.

    Counted over a few thousand texts at a time; those found often there and in at least
    ``share`` of all documents are named, so there are at most (mean shingles of a
    text) / ``share`` of them at any corpus size. The list orders shingles and
    decides nothing else.
    """

    def often(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
        return pa.RecordBatch.from_pydict({"shingle": found[n >= 4].view(np.int64), "n": n[n >= 4]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        for _, sets in _sets(batches, words):
            gathered += sets
            if sum(map(len, gathered)) > COUNTED_TOGETHER:
                yield often(gathered)
                gathered = []
        yield often(gathered)

    n_documents = documents.count()
    counts = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= max(4, share * n_documents)).select("shingle").toPandas()
    return np.sort(frequent["shingle"].to_numpy(np.int64).view(np.uint64))


def _meetings_needed(n, similarity: Fraction):
    """Of its first shingles, how many a set of ``n`` shares with every set linked to it."""
    return 1 + (n - -(-similarity.numerator * n // similarity.denominator)) // 2


def _first_shingles(shingles: np.ndarray, common: np.ndarray, similarity: Fraction) -> np.ndarray:
    """As many shingles, rare ones first, as a set needs for its meetings with every set linked to it."""
    n = len(shingles)
    shared = -(-similarity.numerator * n // similarity.denominator)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        is_common = common[at] == shingles
        shingles = np.concatenate([shingles[~is_common], shingles[is_common]])
    return shingles[:n - shared + _meetings_needed(n, similarity)]


def shingle_regions(documents: DataFrame, words: int, similarity: Fraction, common: np.ndarray) -> DataFrame:
    """(shingle, set_key) for the regions that each set belongs to."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, words):
            sets = [s for s in sets if len(s)]
            first = [_first_shingles(s, shared.value, similarity) for s in sets]
            keys = np.repeat(np.array([_set_key(s) for s in sets], np.int64), [len(f) for f in first])
            yield pa.RecordBatch.from_pydict({
                "shingle": np.concatenate([*first, np.empty(0, np.uint64)]).view(np.int64), "set_key": keys})

    return documents.select("text").mapInArrow(assign, "shingle long, set_key long")


def _with_shingles(documents: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """Shingles, packed as bytes, of the documents in ``members`` (doc_id, set_key, cluster).

    The texts are read once more rather than shuffled; a bitmap keeps out most other documents.
    """
    shared = documents.sparkSession.sparkContext.broadcast(bitmap_of(members, "doc_id"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member = (b.filter(pa.array(holds(shared.value, b.column("doc_id").to_numpy()))) for b in batches)
        for rows, sets in _sets(member, words):
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "text_set": pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                "n": pa.array(map(len, sets), pa.int64()), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    packed = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        pack, "doc_id long, text_set long, n long, shingles binary")
    return packed.join(members, "doc_id").where("text_set = set_key").select("cluster", "set_key", "n", "shingles")


class _Region:
    """Sets side by side, for their overlaps with one pivot at a time."""

    def __init__(self, packed: list[bytes]):
        self.sizes = np.array([len(p) // 8 for p in packed])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]]).astype(np.int64)
        self.all = np.frombuffer(b"".join(packed), np.uint64)

    def distances(self, pivot: np.ndarray) -> np.ndarray:
        """Jaccard distance of every set from ``pivot``."""
        at = np.minimum(np.searchsorted(pivot, self.all), len(pivot) - 1)
        shared = np.add.reduceat((pivot[at] == self.all).astype(np.int64), self.starts)
        return 1 - shared / (self.sizes + len(pivot) - shared)


class _Postings:
    """Which sets of a region hold each shingle."""

    def __init__(self, packed: list[bytes]):
        self.sizes = np.array([len(p) // 8 for p in packed])
        self.set_starts = np.concatenate([[0], np.cumsum(self.sizes)])
        _, self.shingles = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True)
        self.holders = np.repeat(np.arange(len(packed)), self.sizes)[np.argsort(self.shingles, kind="stable")]
        self.counts = np.bincount(self.shingles)
        self.starts = np.cumsum(self.counts) - self.counts

    def distances(self, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """The sets that share a shingle with set ``pivot``, and their Jaccard distances from it."""
        own = self.shingles[self.set_starts[pivot]:self.set_starts[pivot + 1]]
        counts = self.counts[own]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        sets, shared = np.unique(self.holders[np.repeat(self.starts[own], counts) + within], return_counts=True)
        return sets, 1 - shared / (self.sizes[sets] + len(own) - shared)


def links_of_region(packed: list[bytes], radius: float) -> list[tuple[int, int]]:
    """Fewest links that connect all sets of a region which are linked, directly or through others.

    Every set is the pivot once, unless it was linked to an earlier one and no set
    outside that pivot's ball can reach it.
    """
    region = _Postings(packed)
    open_sets = np.ones(len(packed), bool)
    group = np.arange(len(packed))
    links = []
    for pivot in range(len(packed)):
        if not open_sets[pivot]:
            continue
        open_sets[pivot] = False
        sets, distances = region.distances(pivot)
        sets, distances = sets[open_sets[sets]], distances[open_sets[sets]]
        near = distances <= radius + SLACK
        others, at = np.unique(group[sets[near]], return_index=True)
        new = others != group[pivot]
        links += [(pivot, int(i)) for i in sets[near][at[new]]]
        group[np.isin(group, others[new])] = group[pivot]
        nearest_outside = distances[~near].min(initial=1.0)
        open_sets[sets[near & (distances < nearest_outside - radius - SLACK)]] = False
    return links


def _links_within(regions: DataFrame, radius: float) -> DataFrame:
    """Join each region in one task."""

    def join(region: pd.DataFrame) -> pd.DataFrame:
        keys = region["set_key"].to_numpy()
        links = links_of_region(region["shingles"].tolist(), radius)
        return pd.DataFrame({"a": [keys[i] for i, _ in links], "b": [keys[j] for _, j in links]}, dtype="int64")

    return regions.select("cluster", "set_key", "shingles").groupBy("cluster").applyInPandas(join, "a long, b long")


def _split_by_pivots(large: DataFrame, sizes: DataFrame, radius: float) -> tuple[DataFrame, DataFrame]:
    """Deal clusters out to Voronoi regions: (links to pivots, rows of the regions that remain)."""
    shares = sizes.select("cluster", F.ceil(F.col("n") / REGION_SHINGLES).alias("shares"))
    ranked = large.select("cluster", "set_key").withColumn(
        "rank", F.expr("row_number() over (partition by cluster order by xxhash64(set_key), set_key)"))
    pivots = materialize(large.join(ranked.where(F.col("rank") <= PIVOTS).select("set_key"), "set_key").join(
        shares, "cluster").select("cluster", "set_key", "shingles", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")))
    dealt = large.join(shares, "cluster").withColumn("share", F.pmod(F.xxhash64("set_key"), "shares"))

    def measure(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({"cluster": [], "pivot": [], "set_key": [], "distance": []})
        region = _Region(rows["shingles"].tolist())
        distances = np.array([region.distances(np.frombuffer(p, np.uint64)) for p in own["shingles"]])
        nearest = distances.min(axis=0)
        # Sets that share nothing with a pivot can't be linked to those well inside its region; they meet elsewhere.
        which, row = np.nonzero((distances <= nearest + 2 * radius + SLACK) & (distances < 1))
        far = np.flatnonzero(nearest >= 1 - radius - SLACK)
        return pd.DataFrame({
            "cluster": rows["cluster"].to_numpy()[np.concatenate([row, far])],
            "pivot": np.concatenate([own["set_key"].to_numpy()[which], np.full(len(far), NO_PIVOT)]),
            "set_key": rows["set_key"].to_numpy()[np.concatenate([row, far])],
            "distance": np.concatenate([distances[which, row], np.ones(len(far))])})

    measured = materialize(dealt.groupBy("cluster", "share").cogroup(pivots.groupBy("cluster", "share")).applyInPandas(
        measure, "cluster long, pivot long, set_key long, distance double"))
    linked = F.col("distance") <= radius + SLACK
    links = measured.where(linked).select(F.col("pivot").alias("a"), F.col("set_key").alias("b"))
    open_ends = measured.where(~linked).groupBy("cluster", "pivot").agg(F.min("distance").alias("nearest"))
    left = measured.where("set_key != pivot").join(open_ends, ["cluster", "pivot"]).where(
        F.col("distance") >= F.col("nearest") - radius - SLACK)
    regions = left.select("cluster", "set_key", F.xxhash64("cluster", "pivot").alias("region"))
    return links, regions.join(large, ["cluster", "set_key"]).select(F.col("region").alias("cluster"), "set_key", "n", "shingles")


def _blocks(large: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every pair of blocks of a cluster as a region of its own."""
    counts = sizes.select("cluster", F.ceil(2 * F.col("n") / REGION_SHINGLES).alias("blocks"))
    dealt = large.join(counts, "cluster").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return pairs.select(
        F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("cluster"),
        "set_key", "n", "shingles")


def link_clusters(clusters: DataFrame, radius: float) -> DataFrame:
    """Links (a, b) that connect the linked sets of every cluster (columns cluster, set_key, n, shingles)."""
    found = []
    for level in range(PASSES + 1):
        sizes = clusters.groupBy("cluster").agg(F.sum("n").alias("n"), F.count("*").alias("sets"))
        too_large = (F.col("n") > REGION_SHINGLES) & (F.col("sets") > 2)
        large_ones = materialize(sizes.where(too_large))
        found.append(_links_within(clusters.join(large_ones, "cluster", "left_anti"), radius))
        if large_ones.isEmpty():
            break
        large = clusters.join(large_ones.select("cluster"), "cluster", "left_semi")
        if level < PASSES:
            links, regions = _split_by_pivots(large, large_ones, radius)
            clusters = materialize(regions)
            found.append(links)
        if level == PASSES or clusters.count() > large.count():
            # The pivots tell too little apart: compare what they were to split block by block.
            found.append(_links_within(_blocks(large, large_ones), radius))
            break
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def shingle_clusters(documents: DataFrame, described: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """(set_key, cluster) of the sets that may be linked; linked sets are in the same cluster."""
    regions = shingle_regions(documents, words, similarity, common_shingles(documents, words))
    shared = regions.groupBy("shingle").agg(F.min("set_key").alias("first"), F.max("set_key").alias("last")).where("first != last")
    meetings = materialize(regions.join(shared.select("shingle"), "shingle").distinct())
    sizes = described.where("set_key is not null").groupBy("set_key").agg(F.first("n_shingles").alias("n"))
    up, down = similarity.numerator, similarity.denominator
    # Linked sets differ in size by less than one step of this scale, so they meet on one of two neighbouring steps.
    step = F.floor(F.log("n") / math.log(down / up) + SLACK)
    del regions, shared
    drop_finished_shuffles(documents.sparkSession)
    left = meetings.join(sizes, "set_key").select(
        "shingle", "set_key", (1 + F.floor((F.col("n") - F.ceil(up * F.col("n") / down)) / 2)).alias("needed"),
        F.explode(F.array(step, step + 1)).alias("step"))
    for _ in range(PRUNINGS):
        shared = left.groupBy("shingle", "step").count().where("count > 1").select("shingle", "step")
        met = left.join(shared, ["shingle", "step"])
        enough = met.groupBy("set_key", "step").agg(F.count("*").alias("count"), F.first("needed").alias("needed"))
        left = materialize(met.join(enough.where("count >= needed").select("set_key", "step"), ["set_key", "step"]))
    del shared, met, enough
    drop_finished_shuffles(documents.sparkSession)
    nodes = left.select("shingle", "step", "set_key", F.xxhash64("set_key", "step").alias("a"))
    first = nodes.groupBy("shingle", "step").agg(F.min("a").alias("b"))
    clusters = connected_components(nodes.join(first, ["shingle", "step"]).select("a", "b"))
    return nodes.select(F.col("a").alias("node"), "set_key").distinct().join(clusters, "node").select(
        "set_key", F.col("component").alias("cluster"))


@frees_intermediates
def near_duplicate_groups(documents: DataFrame, words: int = 5, similarity: str = "0.8") -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked if the Jaccard similarity of their ``words``-word shingles is at
    least ``similarity`` (a decimal in text, taken exactly). component_id is the smallest
    doc_id that links lead to, the document's own included.
    """
    least = Fraction(similarity)
    described = materialize(describe_sets(documents, words))
    clusters = shingle_clusters(documents, described, words, least)
    one_of_each = described.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    members = materialize(one_of_each.join(clusters, "set_key").select("doc_id", "set_key", "cluster"))
    linked = connected_components(link_clusters(materialize(_with_shingles(documents, members, words)), float(1 - least)))
    groups = described.join(linked.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    smallest = groups.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent or more."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=4, similarity="0.85")
