"""Disk space between the steps of a long job."""

from __future__ import annotations

import gc
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from pulsevault.operators.sinks import materialize, written
from pulsevault.sources import fs


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose DataFrames are gone.

    Spark's cleaner only learns of them when the driver collects its garbage, by default
    every half hour, so a job of many steps would fill the executors' disks meanwhile.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def frees_intermediates(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``step`` write its result and then remove every other table that it materialized.

    For steps whose result is small beside what they compute on the way, so that
    the steps after them find the disk free.
    """
    @wraps(step)
    def run(*args, **kwargs) -> DataFrame:
        own: list[str] = []
        outer = written.set(own)
        try:
            result = step(*args, **kwargs)
        finally:
            written.reset(outer)
        kept = materialize(result)
        del result
        for path in own:
            fs.remove_written(kept.sparkSession, path)
        drop_finished_shuffles(kept.sparkSession)
        return kept

    return run
