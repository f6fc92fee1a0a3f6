"""Sinks: write tables to a shared folder and read them back.

Writing a table also cuts the lineage: later steps read the written files,
so a lost executor only recomputes the step that was running.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders that ``materialize`` has written for the running step, where someone keeps account of them.
written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return it read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(_spark(df), path, df)


def read_back(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a written table with the writer's schema and column order."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for intermediates that several later steps read (staged providers,
    cycles, the current payment fact): they are computed once instead of once
    per reader, later plans stay small, and a lost executor recomputes from
    the checkpoint rather than from the raw exports.
    """
    from pulsevault.session import new_work_dir

    path = new_work_dir(df.sparkSession, "intermediate")
    if (account := written.get()) is not None:
        account.append(path)
    df.write.parquet(path)
    return read_back(df.sparkSession, path, df)


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent write steps ``{name: callable}`` as concurrent Spark jobs; return their results.

    The scheduler overlaps the jobs, so several small table writes share the
    cluster instead of queueing one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(max_workers, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
