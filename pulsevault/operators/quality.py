"""Data-quality checks that return their violating rows; none filters data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing(c: Column | str) -> Column:
    """NULL, or empty text as delivered (blanks are present values)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == F.lit(""))


def not_null_violations(df: DataFrame, columns: Sequence[str], record_id: str,
                        extra: Sequence[Column] = ()) -> DataFrame:
    """One row per row and listed column that is missing."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), missing(c).alias("bad")) for c in columns])
    return (df.select(F.col(record_id).alias("record_id"), *extra, F.inline(cells))
            .where("bad").drop("bad"))


def accepted_values_violations(df: DataFrame, allowed: dict[str, Sequence[str]]) -> DataFrame:
    """(column, value, rows) for present values outside each column's list; NULL passes."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                               (F.col(c).isNotNull() & ~F.col(c).isin(*vals)).alias("bad"))
                      for c, vals in allowed.items()])
    return (df.select(F.inline(cells)).where("bad")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, occurrences) for non-NULL values held by more than one row."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return (df.select(F.inline(cells)).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
            .where(F.col("occurrences") > 1))


def balance_violations(df: DataFrame, rules: dict[str, tuple[Column, Column]], keys: Sequence[str]) -> DataFrame:
    """Rows where a rule's two sides differ, NULLs taken as 0, compared exactly."""
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"),
                               lhs.cast("decimal(38,9)").alias("lhs"), rhs.cast("decimal(38,9)").alias("rhs"))
                      for name, (lhs, rhs) in rules.items()])
    return df.select(*keys, F.inline(cells)).where(F.col("lhs") != F.col("rhs"))


def ordered_timestamps_violations(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Rows whose ``later`` timestamp is before ``earlier``; equality and NULLs pass."""
    return df.where(F.col(later) < F.col(earlier))
