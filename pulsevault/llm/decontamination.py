"""Benchmark questions in texts, also re-parameterised ones.

Texts are put into template form: numbers, names and units become typed placeholders. Windows
of template words are then joined by hash with those of the benchmark items. The
words behind the placeholders must agree: within an item and one place of a document, each
original value stands for one value of the same type and the other way round. So a
question with other numbers or names is caught, while a mere likeness of form is not. A
document may hold an item several times with different values.
Windows that agree word for word, whatever their capitals, need no such check.

Before the join, windows pass a bitmap of fixed size that holds all benchmark windows, so
only likely matches leave the task that reads a text; the benchmark may have any size.

Odd input: items shorter than a window are one window of their own length; with fewer than
``LEAST_FIXED`` words besides placeholders they are only found word for word. Null, empty and wordless texts and items
match nothing. Rows without an id are left out. Repeated rows match like one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsevault.llm.bitmaps import bitmap_of, holds
from pulsevault.llm.texts import MARKS, hash_words, text_slices, window_hashes, word_table
from pulsevault.operators.sinks import materialize
from pulsevault.sources.tables import read_table

WINDOW = 10
#: An item is found in a text by this many of its windows, or by half of them if it has fewer than twice as many.
LEAST_WINDOWS = 4
#: A template with fewer words besides its placeholders ("Who is Ann?") fits unrelated texts.
LEAST_FIXED = 3
#: Matches whose places are shifted by up to this many words against each other belong together: words were put in or left out.
LARGEST_SHIFT = 3

#: Words that open sentences without being names.
COMMON_WORDS = """
a about above according after again all along also although always among an and another any are as assume at based be because
before below besides between both but by calculate can choose complete compute consider could define describe determine did do
does draw during each either estimate evaluate even every everyone everything examine explain express fill finally find first for from
give given has have he help hence her here his how however identify if imagine in instead into is it its just last later
let like list many more most multiply my name neither next no nobody none not note now of often on once one only or other our out
over please predict prove read recall second select she should show similarly simplify since so solve some someone sometimes
state subtract such suppose take than that the their them then there therefore these they think this those though through thus to
today together two under until up use using was we were what when where whether which while who whom whose why with without
would write yes yet you your
""".split()

UNITS = (
    "cm", "m", "km", "mm", "inch", "inches", "feet", "foot", "yard", "yards", "mile", "miles",
    "g", "kg", "mg", "gram", "grams", "ounce", "ounces", "pound", "pounds", "ton", "tons",
    "ml", "liter", "liters", "litre", "litres", "gallon", "gallons", "cup", "cups",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
    "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degrees",
)
NUMBER, NAME, UNIT = 1, 2, 3

_IN_NUMBER = re.compile(rb"(?<=\d)[.,](?=\d)")
_SENTENCE_ENDS = np.frombuffer(b".!?:\n\"", np.uint8)


class Template(NamedTuple):
    """Template words of several texts: hashes, the plain words' hashes, first word of each text, slot types (0: none) and places."""

    hashes: np.ndarray
    plain: np.ndarray
    offsets: np.ndarray
    slots: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    chars: bytes


@cache
def _hashes_of(words: str) -> np.ndarray:
    return np.sort(hash_words([words.encode()], word_table(MARKS)).hashes)


def template_of(texts: list[bytes]) -> Template:
    """Replace numbers, names (capitalised words, but no common word that opens a sentence) and units by placeholders."""
    texts = [_IN_NUMBER.sub(b"", t) for t in texts]
    chars = b"\n".join([*texts, b""])
    words = hash_words(texts, word_table(MARKS))
    buffer = np.frombuffer(chars, np.uint8)
    slots = np.zeros(len(words.hashes), np.int8)
    first = buffer[words.starts]
    # The last character before a word that is no space tells whether a sentence begins.
    filled = np.where(buffer != 32, np.arange(len(buffer)), 0)
    before = buffer[np.maximum.accumulate(filled)[np.maximum(words.starts - 1, 0)]]
    opens = np.isin(before, _SENTENCE_ENDS)
    opens[words.offsets[:-1][words.offsets[:-1] < len(slots)]] = True
    capital = np.flatnonzero((first >= 65) & (first <= 90))
    slots[capital[~(opens[capital] & np.isin(words.hashes[capital], _hashes_of(" ".join(COMMON_WORDS))))]] = NAME
    slots[np.isin(words.hashes, _hashes_of(" ".join(UNITS)))] = UNIT
    slots[(first >= 48) & (first <= 57)] = NUMBER
    hashes = np.where(slots > 0, slots.astype(np.uint64), words.hashes)
    return Template(hashes, words.hashes, words.offsets, slots, words.starts, words.ends, chars)


def _windows(documents: DataFrame, id_column: str, sizes: Sequence[int], wanted: np.ndarray | None = None) -> DataFrame:
    """(id, place, window, plain, fixed, size, values) of every window of ``sizes`` words, or of those in the bitmap ``wanted``.

    window and plain are the hashes of the template and of the words themselves, fixed counts the
    words that are no placeholders, and values has the placeholders' words. Without ``wanted``, texts
    shorter than the only size are one window.
    """
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                template = template_of(texts)
                counts = np.diff(template.offsets)
                for size in sizes if shared.value is not None else range(1, sizes[0] + 1):
                    n_windows = np.maximum(counts - size + 1, 0)
                    if shared.value is None and size < sizes[0]:
                        n_windows = (counts == size).astype(np.int64)
                    text = np.repeat(np.arange(len(texts)), n_windows)
                    place = np.arange(len(text)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
                    at = template.offsets[text] + place
                    if not len(at):
                        continue
                    hashes, plain = window_hashes(template.hashes, size)[at], window_hashes(template.plain, size)[at]
                    if shared.value is not None:
                        likely = holds(shared.value, hashes) | holds(shared.value, plain)
                        text, place, at, hashes, plain = text[likely], place[likely], at[likely], hashes[likely], plain[likely]
                    values = [[f"{template.slots[i]}:{template.chars[template.starts[i]:template.ends[i]].decode(errors='replace').lower()}"
                               for i in range(a, a + size) if template.slots[i]] for a in at.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(id_column).take(pa.array(text)), pa.array(place, pa.int64()), pa.array(hashes.view(np.int64)),
                         pa.array(plain.view(np.int64)), pa.array([size - len(v) for v in values], pa.int64()),
                         pa.array([size] * len(values), pa.int64()), pa.array(values, pa.list_(pa.string()))],
                        names=["id", "place", "window", "plain", "fixed", "size", "values"])

    return documents.where(F.col(id_column).isNotNull()).select(id_column, "text").mapInArrow(
        cut, "id long, place long, window long, plain long, fixed long, size long, values array<string>")


def _with_keys(windows: DataFrame) -> DataFrame:
    """One row for each hash by which a window may be found."""
    return windows.withColumn("key", F.explode(F.array_distinct(F.array("window", "plain"))))


def _with_groups(met: DataFrame) -> DataFrame:
    """Put each match into the groups whose slots are checked together.

    These are the matches with the same shift between item and document, those with neighbouring shifts, and
    all of the document.
    """
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    begins = F.coalesce((F.col("shift") - F.lag("shift").over(in_order) > LARGEST_SHIFT).cast("long"), F.lit(0))
    runs = met.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
    return runs.withColumn("group", F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("shift").alias("at")), F.struct(F.lit(1).alias("kind"), F.col("run").alias("at")),
        F.struct(F.lit(2).alias("kind"), F.lit(0).cast("long").alias("at")))))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         least_windows: int = LEAST_WINDOWS) -> DataFrame:
    """(doc_id, item_id, n_windows, share, n_slots) for every benchmark item found in a document.

    share is the part of the item's windows that the document holds, at the place where it holds most.
    """
    items = materialize(_windows(benchmark, "item_id", [window]))
    keyed = _with_keys(items)
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    found = _with_keys(_windows(documents, "doc_id", sizes, bitmap_of(keyed, "key"))).select(
        F.col("id").alias("doc_id"), "key", F.col("place").alias("own_place"), F.col("plain").alias("own_plain"), "values")
    of = items.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("window").alias("of"))
    literal = F.col("own_plain") == F.col("plain")
    met = found.join(keyed.withColumnRenamed("values", "item_values"), "key").where(
        literal | (F.col("fixed") >= LEAST_FIXED) | (F.col("size") == window)).select(
        "doc_id", F.col("id").alias("item_id"), "window", (F.col("own_place") - F.col("place")).alias("shift"), literal.alias("literal"),
        "item_values", F.when(literal, F.col("item_values")).otherwise(F.col("values")).alias("values"))
    grouped = _with_groups(met).groupBy("doc_id", "item_id", "group").agg(
        F.countDistinct("window").alias("n_windows"),
        F.countDistinct(F.when(F.col("literal"), F.col("window"))).alias("n_literal"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("item_values").alias("item"), F.col("values").alias("own"))))).alias("pairs"))
    n_pairs = F.size("pairs")
    agree = (F.size(F.array_distinct(F.transform("pairs", lambda p: p["item"]))) == n_pairs) & (
        F.size(F.array_distinct(F.transform("pairs", lambda p: p["own"]))) == n_pairs)
    needed = F.least(F.lit(least_windows), F.ceil(F.col("of") / 2))
    best = grouped.join(of, "item_id").where(
        (F.col("n_literal") >= needed) | (F.col("n_windows") >= needed) & agree).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("n_windows", (F.col("n_windows") / F.col("of")).alias("share"), n_pairs.alias("n_slots"))).alias("best"))
    return best.select("doc_id", "item_id", "best.*")


def find_benchmark_items_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of ``benchmark``."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
