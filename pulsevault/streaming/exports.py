"""Stream landed export files into the raw payments table, exactly once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsevault.sources import fs
from pulsevault.sources.landing import CSV_READ_OPTIONS, LOAD_LOG_SCHEMA, file_manifest
from pulsevault.sources.schemas import PAYMENT_EXPORT_COLUMNS, PAYMENT_EXPORT_SCHEMA

LANDING_GLOB = "/*/*/*/*/*"


def export_stream(spark: SparkSession, watch_dir: str) -> DataFrame:
    """Rows of newly arrived export files, with the fixed text schema and their file name."""
    reader = spark.readStream.schema(PAYMENT_EXPORT_SCHEMA).option("enforceSchema", "false")
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(watch_dir + LANDING_GLOB).select(
        F.col("_metadata.file_name").alias("source_file"), *PAYMENT_EXPORT_COLUMNS)


def _logged_files(spark: SparkSession, log_path: str) -> set[str]:
    if not fs.list_files_recursive(spark, log_path):
        return set()
    return {r.file_name for r in spark.read.schema(LOAD_LOG_SCHEMA).parquet(log_path)
            .select("file_name").distinct().collect()}


def _files_with_rows(spark: SparkSession, paths: list[str]) -> set[str]:
    """Names of the files that hold more than a header."""
    if not paths:
        return set()
    lines = spark.read.text(paths).groupBy(F.col("_metadata.file_name").alias("file_name")).count()
    return {r.file_name for r in lines.where("count > 1").collect()}


def _load_batch(watch_dir: str, raw_path: str, log_path: str, archive_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{raw_path}/batch={batch_id:012d}"
        # Overwriting this batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(target)
        counts = {r.source_file: r.n for r in spark.read.parquet(target).groupBy("source_file")
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
        logged = _logged_files(spark, log_path)
        fresh = {n for n, _, _ in fs.list_files_recursive(spark, watch_dir)} - logged
        manifest = file_manifest(spark, watch_dir, fresh).collect() if fresh else []
        now = dt.datetime.now(dt.timezone.utc)
        filled = _files_with_rows(spark, [f.path for f in manifest if f.file_name not in counts and f.size_bytes])
        rows, done = [], []
        for f in manifest:
            in_batch = f.file_name in counts
            # A file without rows never appears in a batch; log it once it has landed.
            empty = not in_batch and f.file_name not in filled
            if in_batch or empty:
                rows.append((f.file_name, f.md5_base64, f"batch-{batch_id}", "SUCCESS",
                             int(counts.get(f.file_name, 0)), now, None))
                done.append((f.path, f"{archive_dir}/{f.file_name}"))
        fs.copy_files(spark, done)
        if rows:
            spark.createDataFrame(rows, LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
                f"{log_path}/batch={batch_id:012d}")
    return handle


def start_export_stream(spark: SparkSession, watch_dir: str, raw_path: str, log_path: str, archive_dir: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start loading files from ``watch_dir``; progress lives in ``checkpoint``.

    With ``available_now`` the query takes every file present and stops, so a
    scheduler can run it repeatedly; a restart resumes from the checkpoint.
    """
    writer = (export_stream(spark, watch_dir).writeStream
              .foreachBatch(_load_batch(watch_dir, raw_path, log_path, archive_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_streamed_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return spark.read.parquet(raw_path).select("source_file", *PAYMENT_EXPORT_COLUMNS)
