"""Quality scores learned from preferences between documents.

A Bradley-Terry model gives every text a score that is linear in its statistics; the
chance that one text is preferred to another is the logistic function of the
difference of their scores. Labelled documents yield the preference pairs (each good one
before some poor ones), and the fit minimises the logistic loss over the pairs' feature
differences. The share of poor labels then sets the score quantile that serves as threshold.

Every labelled document outside the held-out fold is learned from. They are dealt into blocks of about
``BLOCK`` rows; Spark fits each block by itself, and the model is the mean of the blocks' coefficients.

Odd input: null and empty texts have no words and all their shares are zero; they are scored
like any other. Without labels of both kinds every score is the threshold itself.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsevault.llm.labels import held_out, training_labels
from pulsevault.llm.quality_rules import text_counts
from pulsevault.operators.sinks import materialize
from pulsevault.sources.tables import read_table

#: Labelled documents that are fitted together.
BLOCK = 20_000
#: Poor documents that each good one is paired with.
RIVALS = 5
#: Weight of the squared coefficients in the loss, per pair.
SHRINKAGE = 1e-4
#: The score that stands for the threshold.
THRESHOLD_SCORE = 0.3


def _share(part: str, whole: str) -> Column:
    return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))


def features() -> dict[str, Column]:
    """Statistics of a text that the score is linear in."""
    return {
        "length": F.log1p("n_words"),
        "short": F.exp(-F.col("n_words") / 20),
        "word_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "symbols": _share("n_symbols", "word_chars"),
        "capitals": _share("n_capitals", "word_chars"),
        "marks": _share("n_marks", "word_chars"),
        "echoes": _share("n_echoes", "n_words"),
        "repeated_words": _share("n_repeat_words", "n_words"),
        "repeated_lines": F.log1p("n_dup_lines"),
    }


def fit_preferences(good: np.ndarray, poor: np.ndarray, rivals: int = RIVALS, shrinkage: float = SHRINKAGE) -> np.ndarray:
    """Coefficients that best explain why each row of ``good`` is preferred to rows of ``poor``."""
    against = (np.arange(len(good))[:, None] * rivals + np.arange(rivals)) % len(poor)
    differences = (good[:, None, :] - poor[against]).reshape(-1, good.shape[1])
    weights = np.zeros(good.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(differences @ weights, -30, 30)))
        gradient = differences.T @ (1 - chance) / len(differences) - shrinkage * weights
        curvature = (differences.T * (chance * (1 - chance))) @ differences / len(differences)
        step = np.linalg.solve(curvature + shrinkage * np.eye(len(weights)), gradient)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_blocks(examples: DataFrame, names: list[str], centre: np.ndarray, scale: np.ndarray, blocks: int) -> np.ndarray:
    """Mean of the coefficients that ``blocks`` parts of ``examples`` yield, weighted by their rows."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        x, good = (rows[names].to_numpy(float) - centre) / scale, rows["label"].to_numpy() == 1
        usable = good.any() and not good.all()
        weights = fit_preferences(x[good], x[~good]) if usable else np.zeros(len(names))
        return pd.DataFrame({"n": [len(rows) if usable else 0], "weights": [weights.tolist()]})

    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    fits = examples.groupBy(block.alias("block")).applyInPandas(fit, "n long, weights array<double>").where("n > 0").toPandas()
    return np.average(np.stack(fits["weights"]), axis=0, weights=fits["n"]) if len(fits) else np.zeros(len(names))


def _linear(weights: np.ndarray, centre: np.ndarray, names: list[str]) -> Column:
    return sum((float(w) * (F.col(n) - float(c)) for n, w, c in zip(names, weights, centre, strict=True)), F.lit(0.0))


def _threshold(scores: DataFrame, poor: int, n: int) -> tuple[float, float, float]:
    """A value between the ``poor`` lowest of ``n`` scores and the rest, and the least and greatest score."""
    # Half a row less, so that rounding can't pick the next score.
    found = scores.agg(F.percentile_approx("score", (poor - 0.5) / n, 100_000).alias("below"),
                       F.min("score").alias("least"), F.max("score").alias("most")).first()
    rest = scores.agg(F.count_if(F.col("score") <= found.below).alias("n"),
                      F.min(F.when(F.col("score") > found.below, F.col("score"))).alias("next")).first()
    gap = rest.next - found.below if rest.n <= poor and rest.next is not None else 0.0
    return found.below + gap * (1 - poor / n), found.least, found.most


def score_quality(documents: DataFrame, labels: DataFrame, block_rows: int = BLOCK) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted for every document.

    ``labels`` has doc_id and quality (1: good). The held-out fold is never learned from.
    """
    statistics = features()
    names = list(statistics)
    counts = materialize(text_counts(documents, keep=("doc_id",)).select("doc_id", *[c.alias(n) for n, c in statistics.items()]))
    examples = materialize(counts.join(training_labels(labels, "quality"), "doc_id"))
    total = examples.agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("good"),
                         *[F.avg(n).alias(f"avg_{n}") for n in names], *[F.stddev_pop(n).alias(f"std_{n}") for n in names]).first()
    weights, centre, cut, spread = np.zeros(len(names)), np.zeros(len(names)), 0.0, 1.0
    if 0 < total.good < total.n:
        centre = np.array([total[f"avg_{n}"] for n in names])
        scale = np.maximum([total[f"std_{n}"] for n in names], 1e-3)
        weights = fit_blocks(examples, names, centre, scale, max(1, round(total.n / block_rows))) / scale
        scores = examples.select(_linear(weights, centre, names).alias("score"))
        cut, least, most = _threshold(scores, total.n - total.good, total.n)
        spread = max(1.0, max(most - cut, cut - least) / 30)
    raw = _linear(weights, centre, names)
    shifted = (raw - cut) / spread + math.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE))
    scored = counts.select("doc_id", (1 / (1 + F.exp(-shifted))).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD_SCORE).cast("int").alias("predicted"))


def score_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from ``labels``."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
