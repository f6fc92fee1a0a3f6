"""Keep one row per key.

A filter on ``row_number() == 1`` plans as a window group limit: Spark keeps
the top row per key inside each map task before the shuffle, so only one row
per key and task crosses the network, and no key group is ever sorted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``; ties beyond ``order`` are arbitrary."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """The row with the greatest ``by`` columns (NULL lowest) for each key.

    Rows tied on ``by`` are decided by the remaining columns in table order,
    each greatest first with NULL lowest, so the choice is deterministic and
    prefers present values.
    """
    rest = [c for c in df.columns if c not in keys and c not in by]
    return first_per_key(df, keys, [F.col(c).desc_nulls_last() for c in (*by, *rest)])
