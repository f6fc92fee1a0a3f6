"""How the sources of each language differ in their words, exactly.

Every source of a language is a distribution over the language's terms (those in at least three of its documents), smoothed by one
occurrence and written in parts of a billion, so all results are whole numbers and independent of the order of summing.
Two sources are compared by the chi-square distance of their distributions, and each source's typical terms are those that
contribute most to its distance from its language as a whole.

Crawls hold the same text many times. Equal texts of a language are first collapsed to one with the number of its copies in
each source, split into terms once, and counted with these weights. Only texts that a bitmap says may have copies are
shuffled for this; the others are counted where they are read.

Pairs of sources are then evaluated sparsely. If all terms were absent from both, a pair's distance would follow from two
numbers. What the terms of one source change depends on their counts alone, of which there are few, and only terms that
both hold are looked at together, once for all terms with the same counts everywhere. No table of terms by sources is built.

Odd input: null text, lang and source are read as empty text. Repeated rows count as often as they stand. A source without
terms still has rows, with distances from the smoothing alone. Equal values are ranked by name. An empty table gives an empty
result. Other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsevault.llm.bitmaps import bitmap_of, holds
from pulsevault.operators.joins import join_dimension
from pulsevault.operators.sinks import materialize
from pulsevault.sources.tables import read_table

#: Documents of its language that must hold a term.
MIN_DOCUMENTS = 3
#: Typical terms listed for each source.
TOP_TERMS = 200
#: Terms counted by a task before it hands its counts on, which bounds its memory.
COUNTED_AT_ONCE = 2_000_000

#: Makes A-Z small and everything in ASCII but letters blank.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, count long, documents long"


class TermCounts:
    """Occurrences of terms, and documents with them, by language, source and number of copies."""

    def __init__(self):
        self.groups: dict[tuple[str, str, int], tuple[Counter, Counter]] = {}
        self.counted = 0

    def add(self, lang: str, text: bytes, sources: list[tuple[str, int]]) -> None:
        terms = text.translate(_TERM_BYTES).split()
        distinct = set(terms)
        for source, copies in sources:
            occurrences, documents = self.groups.setdefault((lang, source, copies), (Counter(), Counter()))
            occurrences.update(terms)
            documents.update(distinct)
            self.counted += len(terms)

    def take(self) -> Iterator[pa.RecordBatch]:
        """Hand the counts on and begin anew."""
        for (lang, source, copies), (occurrences, documents) in self.groups.items():
            n = len(occurrences)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                pa.array(list(occurrences), pa.binary()).cast(pa.string()),
                pa.array([copies * c for c in occurrences.values()], pa.int64()),
                pa.array([copies * documents[term] for term in occurrences], pa.int64())],
                names=["lang", "source", "term", "count", "documents"])
        self.__init__()


def count_terms(documents: DataFrame) -> DataFrame:
    """lang, source, term, count and documents; several rows of one term may remain to be added up."""
    rows = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = rows.withColumn("key", F.xxhash64("lang", "text"))
    copied = documents.sparkSession.sparkContext.broadcast(
        bitmap_of(rows.groupBy("key").count().where("count > 1").select("key"), "key"))

    def may_have_copies(batch: pa.RecordBatch):
        return holds(copied.value, batch.column("key").to_numpy())

    def count_single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TermCounts()
        for batch in batches:
            columns = batch.filter(pa.array(~may_have_copies(batch)))
            texts = columns.column("text").cast(pa.binary())
            for lang, source, text in zip(columns.column("lang").to_pylist(), columns.column("source").to_pylist(), texts, strict=True):
                counts.add(lang, text.as_py(), [(source, 1)])
                if counts.counted >= COUNTED_AT_ONCE:
                    yield from counts.take()
        yield from counts.take()

    def keep_copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_have_copies(batch))).select(["lang", "source", "text"])

    def count_copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TermCounts()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, text, sources in zip(batch.column("lang").to_pylist(), texts, batch.column("sources").to_pylist(), strict=True):
                counts.add(lang, text.as_py(), [(s["source"], s["copies"]) for s in sources])
                if counts.counted >= COUNTED_AT_ONCE:
                    yield from counts.take()
        yield from counts.take()

    # Copies within a source are counted before the shuffle, so the most copied text is a few rows.
    collapsed = (rows.mapInArrow(keep_copied, "lang string, source string, text string")
                 .groupBy("lang", "source", "text").agg(F.count("*").alias("copies"))
                 .groupBy("lang", "text").agg(F.collect_list(F.struct("source", "copies")).alias("sources")))
    return rows.mapInArrow(count_single, _COUNTS).union(collapsed.mapInArrow(count_copied, _COUNTS))


def share(count: Column, total: Column) -> Column:
    """1 + floor(1,000,000,000 * (count + 1) / total), in two steps so that no product leaves 64 bits."""
    first = (count + 1) * 100_000
    return F.call_function("div", first, total) * 10_000 + F.call_function("div", (first % total) * 10_000, total) + 1


def distance(p: Column, q: Column) -> Column:
    """A term's part in the chi-square distance of share ``p`` from share ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def _sides(rows: DataFrame, groups: DataFrame, first: str, second: str) -> DataFrame:
    """Add the totals of both sources of a pair, as ``total_<side>``, and each one's share of a term it lacks, as ``none_<side>``."""
    for side in (first, second):
        totals = groups.select("lang", F.col("source").alias(side), F.col("total").alias(f"total_{side}"), F.col("none").alias(f"none_{side}"))
        rows = join_dimension(rows, totals, ["lang", side], "inner")
    return rows


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value, their distance over all terms of the language.

    ``terms`` holds each term's counts by source, ``groups`` each source's total, its share of a term it lacks, and the language's terms.
    """
    none_p, none_q = F.col("none_source"), F.col("none_item")
    neither = distance(none_p, none_q)
    alike = terms.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    alike = alike.select("lang", "terms", "counts", F.explode("counts").alias("one"))
    one = alike.groupBy("lang", F.col("one.source").alias("holder"), F.col("one.count").alias("count")).agg(F.sum("terms").alias("terms"))
    others = groups.select("lang", F.col("source").alias("other"))

    pairs = groups.select("lang", "source", "terms").join(others.withColumnRenamed("other", "item"), "lang").where("source != item")
    absent = _sides(pairs, groups, "source", "item").select("lang", "source", "item", (F.col("terms") * neither).alias("value"))

    met = one.join(others, "lang").where("holder != other")
    held_here = _sides(met.withColumnsRenamed({"holder": "source", "other": "item"}), groups, "source", "item")
    held_there = _sides(met.withColumnsRenamed({"holder": "item", "other": "source"}), groups, "source", "item")
    here = distance(share(F.col("count"), F.col("total_source")), none_q) - neither
    there = distance(none_p, share(F.col("count"), F.col("total_item"))) - neither

    both = alike.select("lang", "terms", F.col("one.source").alias("source"), F.col("one.count").alias("count"), F.explode("counts").alias("two"))
    both = both.select("lang", "terms", "source", "count", F.col("two.source").alias("item"), F.col("two.count").alias("count_item"))
    both = _sides(both.where("source != item"), groups, "source", "item").withColumns({
        "p": share(F.col("count"), F.col("total_source")), "q": share(F.col("count_item"), F.col("total_item"))})
    together = distance(F.col("p"), F.col("q")) - distance(F.col("p"), none_q) - distance(none_p, F.col("q")) + neither

    parts = absent
    for rows, change in ((held_here, here), (held_there, there), (both, together)):
        parts = parts.union(rows.select("lang", "source", "item", (F.col("terms") * change).alias("value")))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(terms: DataFrame, groups: DataFrame, langs: DataFrame) -> DataFrame:
    """lang, source, item (a term more frequent there than in the language) and value."""
    held = terms.select("lang", "term", F.col("count").alias("count_lang"), F.explode("counts").alias("one"))
    held = held.select("lang", F.col("one.source").alias("source"), F.col("term").alias("item"), F.col("one.count").alias("count"), "count_lang")
    held = join_dimension(held, groups.select("lang", "source", "total"), ["lang", "source"], "inner")
    held = join_dimension(held, langs.select("lang", F.col("total").alias("total_lang")), "lang", "inner")
    held = held.select("lang", "source", "item", share(F.col("count"), F.col("total")).alias("p"),
                       share(F.col("count_lang"), F.col("total_lang")).alias("q"))
    return held.where("p > q").select("lang", "source", "item", distance(F.col("p"), F.col("q")).alias("value"))


def audit_sources(documents: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` ranks all other sources of the language by their distance, part ``term`` the ``top_terms`` most typical terms.
    """
    # Both groupings follow one shuffle by term; tasks have added up their own counts before.
    by_source = count_terms(documents).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    terms = materialize(by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("count"),
        F.sort_array(F.collect_list(F.struct("source", "count"))).alias("counts")).where(f"documents >= {MIN_DOCUMENTS}").drop("documents"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), (F.sum("count") + F.count("*")).alias("total"))
    held = terms.select("lang", F.explode("counts").alias("one")).groupBy("lang", F.col("one.source").alias("source")).agg(
        F.sum("one.count").alias("count"))
    every = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = every.join(held, ["lang", "source"], "left").join(langs.select("lang", "terms"), "lang", "left").na.fill(0)
    # A language without terms has nothing to share; its distances are 0 whatever the total.
    groups = groups.withColumn("total", F.greatest(F.col("count") + F.col("terms"), F.lit(1)))
    groups = materialize(groups.withColumn("none", share(F.lit(0).cast("long"), F.col("total"))))

    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(terms, groups).withColumn("rank", F.row_number().over(best_first))
    typical = typical_terms(terms, groups, langs).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("part", F.lit("pair")).unionByName(typical.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")


def audit_sources_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances and typical terms of all sources of ``documents``."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
