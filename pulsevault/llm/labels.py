"""Labelled documents to learn from, with a fold kept apart to measure accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str, at_most: int | None = None) -> DataFrame:
    """(doc_id, label) of all labelled documents outside the held-out fold, or of ``at_most`` chosen by a hash of their id."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    return chosen if at_most is None else chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most)
