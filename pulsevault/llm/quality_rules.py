"""Quality rules: fixed limits on length and repetition, then robust outliers.

Every text is reduced to counts of words, symbols, repeated lines and
repeated five-word windows. Two fixed limits reject what is too short or
too repetitive. The rest is judged against its own kind: for each language and
source the minimum covariance determinant (the mean and covariance of the
tightest ``SUPPORT`` share of documents) describes ordinary texts, and documents
whose statistics lie too far from it by Mahalanobis distance are rejected.

Everything is built-in DataFrame functions. A group of documents only ever
meets in partial aggregates, so a source may hold any share of the rows.

Odd input: a null or empty text has no words and fails the length limit. Null
languages and sources are values of their own. Kinds with fewer than
``LEAST_DOCUMENTS`` usable documents are judged by their whole language, rare
languages by the whole corpus, and with too few documents at all only the
fixed limits apply. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsevault.llm.cleanup import frees_intermediates
from pulsevault.operators.sinks import materialize
from pulsevault.sources.tables import read_table

BLANK = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: The statistic vector; each is put on a scale where ordinary texts spread evenly.
STATISTICS: dict[str, Callable[[], Column]] = {
    "x_word_length": lambda: F.log(F.col("word_chars") / F.col("n_words")),
    "x_symbols": lambda: F.sqrt(F.col("n_symbols") / F.col("word_chars")),
    "x_capitals": lambda: F.sqrt(F.col("n_capitals") / F.col("word_chars")),
    "x_marks": lambda: F.sqrt(F.col("n_marks") / F.col("word_chars")),
    "x_echoes": lambda: F.sqrt(F.col("n_echoes") / F.col("n_words")),
}
#: Share of a group's documents that the estimate rests on.
SUPPORT = 0.75
#: Least standard deviation of a statistic, so that one which ordinary texts all share can't reject on a trace.
LEAST_SPREAD = 0.05
#: Medians of the chi-square distribution by degrees of freedom, to which squared distances are scaled.
CHI_SQUARE_MEDIAN = {1: 0.455, 2: 1.386, 3: 2.366, 4: 3.357, 5: 4.351, 6: 5.348}
#: Squared distance beyond which a document is rejected.
FARTHEST = 80.0
#: Shares scatter more in short texts: with this many characters in words, a squared distance counts half.
HALF_WEIGHT = 300
LEAST_DOCUMENTS = 100
REFINEMENTS = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text: what stands between blanks."""
    return F.coalesce(F.array_remove(F.split(text, f"[{BLANK}]+"), ""), F.array().cast("array<string>"))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside windows that occur twice or more in the text, the first occurrence included."""

    def window_hashes(hashes: Column) -> Column:
        return F.when(F.size(hashes) >= window, F.transform(
            F.sequence(F.lit(0), F.size(hashes) - window),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)])))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda at: _let(
            F.sort_array(F.transform(
                F.filter(at, lambda x, j: F.coalesce(x["h"] == F.get(at, j - 1)["h"], F.lit(False))
                         | F.coalesce(x["h"] == F.get(at, j + 1)["h"], F.lit(False))),
                lambda x: x["i"])),
            lambda starts: F.aggregate(
                F.transform(starts, lambda s, j: F.least(F.lit(window), F.coalesce(F.get(starts, j + 1) - s, F.lit(window)))),
                F.lit(0), lambda total, n: total + n)))

    windows = _let(F.transform(words, lambda w: F.xxhash64(w)), window_hashes)
    return F.coalesce(
        _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0)).cast("long")


def text_counts(documents: DataFrame, keep: Sequence[str] = ("doc_id", "lang", "source")) -> DataFrame:
    """Word, character, symbol and repetition counts of every text, with the columns ``keep``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    with_words = documents.select(*keep, text.alias("text"), words_of(text).alias("words"))
    return with_words.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        _let(F.col("words"), lambda w: F.size(F.filter(w, lambda x, i: F.coalesce(x == F.get(w, i - 1), F.lit(False)))))
        .cast("long").alias("n_echoes"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        F.length(F.regexp_replace("text", r"[\p{L}\p{M}\p{N}\s]+", "")).cast("long").alias("n_marks"),
    )


def base_failed() -> Column:
    """Too short, or more than a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def with_kind(rows: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Add ``kinds``: language and source, the language, all rows; and ``kind``, the first of them with ``least`` rows, or all."""
    with_nulls = {"ignoreNullFields": "false"}
    levels = [F.to_json(F.struct("lang", "source"), with_nulls), F.to_json(F.struct("lang"), with_nulls), F.lit("{}")]
    named = rows.withColumns({f"_level{i}": level for i, level in enumerate(levels)})
    for i in range(2):
        large = named.groupBy(f"_level{i}").count().where(F.col("count") >= least).select(
            f"_level{i}", F.lit(True).alias(f"_large{i}"))
        named = named.join(large, f"_level{i}", "left")
    kind = F.when(F.col("_large0"), F.col("_level0")).when(F.col("_large1"), F.col("_level1")).otherwise(F.col("_level2"))
    return named.select(*rows.columns, F.array(*[f"_level{i}" for i in range(3)]).alias("kinds"), kind.alias("kind"))


def _whitening(stats: DataFrame, names: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Turn covariances ``c_i_j`` into ``w_i_j``, the inverse of their Cholesky factor, and ``log_det``."""
    p = len(names)
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            stats = stats.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    for j in range(p):
        for i in range(j, p):
            known = sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            stats = stats.withColumn(f"w_{i}_{j}", ((1.0 if i == j else 0.0) - known) / F.col(f"l_{i}_{i}"))
    log_det = sum((F.log(f"l_{i}_{i}") for i in range(p)), F.lit(0.0))
    return stats.select(*keys, *[f"m_{i}" for i in range(p)],
                        *[f"w_{i}_{j}" for i in range(p) for j in range(i + 1)], log_det.alias("log_det"))


def _squared_distance(names: Sequence[str]) -> Column:
    centred = [F.col(x) - F.col(f"m_{i}") for i, x in enumerate(names)]
    rows = [sum((F.col(f"w_{i}_{j}") * centred[j] for j in range(i + 1)), F.lit(0.0)) for i in range(len(names))]
    return sum((y * y for y in rows), F.lit(0.0))


def robust_estimates(rows: DataFrame, names: Sequence[str], key: str = "kind", support: float = SUPPORT,
                     least_spread: float = LEAST_SPREAD, refinements: int = REFINEMENTS) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``key``: one row with centre, whitening matrix and scale.

    Two starts (documents near the medians by total and by largest scaled
    deviation) are refined by concentration: estimate from the nearest ``support``
    share, measure all again. The start that ends with the smaller determinant wins.
    """
    keys = [key, "start"]
    centres = rows.groupBy(key).agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m_{i}") for i, x in enumerate(names)])
    off = [F.abs(F.col(x) - F.col(f"m_{i}")) for i, x in enumerate(names)]
    spreads = rows.join(centres, key).groupBy(key).agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(names))],
        *[F.greatest(1.4826 * F.percentile_approx(d, 0.5, 1000), F.lit(least_spread)).alias(f"s_{i}") for i, d in enumerate(off)])
    scaled = [d / F.col(f"s_{i}") for i, d in enumerate(off)]
    starts = F.array(F.struct(F.lit(0).alias("start"), sum((d * d for d in scaled), F.lit(0.0)).alias("distance")),
                     F.struct(F.lit(1).alias("start"), F.greatest(*scaled).alias("distance")))
    measured = rows.join(materialize(spreads), key).select(key, *names, F.explode(starts).alias("at")).select(key, *names, "at.*")
    for _ in range(refinements):
        nearest = measured.groupBy(*keys).agg(F.percentile_approx("distance", support, 1000).alias("edge"))
        stats = measured.join(nearest, keys).where("distance <= edge").groupBy(*keys).agg(
            *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)],
            *[(F.covar_pop(x, names[j]) + (least_spread**2 if i == j else 0.0)).alias(f"c_{i}_{j}")
              for i, x in enumerate(names) for j in range(i + 1)])
        estimates = materialize(_whitening(stats, names, keys))
        measured = rows.join(estimates, key).select(*keys, *names, _squared_distance(names).alias("distance"))
    scales = measured.groupBy(*keys).agg(F.percentile_approx("distance", 0.5, 1000).alias("median_distance"))
    finished = estimates.join(scales, keys)
    best = finished.groupBy(key).agg(F.min_by(F.struct(*[c for c in finished.columns if c != key]), F.struct("log_det", "start")).alias("best"))
    return materialize(best.select(key, "best.*"))


@frees_intermediates
def judge_quality(documents: DataFrame, farthest: float = FARTHEST) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` marks the fixed limits, ``distance`` is the squared
    robust distance from the document's kind (null where nothing was estimated), and
    ``kept`` is false if either rejects.
    """
    names = list(STATISTICS)
    counts = materialize(text_counts(documents))
    usable = materialize(with_kind(counts.where(~base_failed()).withColumns({x: f() for x, f in STATISTICS.items()})))
    # A kind is estimated from all its rows, also from those that are judged by a finer one.
    members = materialize(usable.select(F.explode("kinds").alias("kind"), *names).join(usable.select("kind").distinct(), "kind", "left_semi"))
    large = members.groupBy("kind").count().where(F.col("count") >= LEAST_DOCUMENTS).select("kind")
    estimates = robust_estimates(members.join(large, "kind", "left_semi"), names)
    scale = CHI_SQUARE_MEDIAN[len(names)] / F.greatest("median_distance", F.lit(1e-9))
    weight = F.col("word_chars") / (F.col("word_chars") + HALF_WEIGHT)
    measured = usable.join(estimates, "kind", "left").select(*counts.columns, (_squared_distance(names) * scale * weight).alias("distance"))
    failed = counts.where(base_failed()).withColumn("distance", F.lit(None).cast("double"))
    return measured.unionByName(failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & (F.coalesce("distance", F.lit(0.0)) <= farthest)).alias("kept"), "distance")


def judge_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
