"""Hourly capture and failure counts per endpoint, kept current from a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.session import work_path
from aisle.streaming.common import (distinct_captures, read_batches, read_stream, run_available,
                                    write_batch)

COUNTS = "stage string, window_start timestamp, captures bigint, failed bigint"


def _stage(df: DataFrame, stage: str) -> DataFrame:
    return df.select(F.lit(stage).alias("stage"), "capture_id", "fetched_at", "status")


def health_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Write the batch's capture and failure counts per stage and UTC hour.

    The stream has already dropped repeated captures, so the counts of all
    batches add up; a late row adds to its own hour.
    """
    failed = F.col("status").isNull() | (F.col("status") != 200)
    counts = (batch.groupBy("stage", F.window("fetched_at", "1 hour").start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("captures"), F.count_if(failed).alias("failed")))
    write_batch(spark, counts, root, "counts", batch_id)


def health_table(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly counts: the sum of all batch increments."""
    return (read_batches(spark, root, "counts", COUNTS)
            .groupBy("stage", "window_start")
            .agg(F.sum("captures").alias("captures"), F.sum("failed").alias("failed")))


def stream_capture_health(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Read both capture tables as streams and keep hourly health counts."""
    root = root or work_path(spark, "stream_capture_health")
    cats = _stage(read_stream(spark, data_dir, "category_captures", max_files_per_trigger), "category")
    lists = _stage(read_stream(spark, data_dir, "listing_captures", max_files_per_trigger), "listing")
    captures = distinct_captures(cats.unionByName(lists), ["stage", "capture_id"])
    stream = captures.writeStream.foreachBatch(lambda df, bid: health_batch(spark, df, bid, root))
    run_available(stream, os.path.join(root, "_checkpoint"))
    return health_table(spark, root)



