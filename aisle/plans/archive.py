"""An archive of all raw captures that keeps each response body once.

Failed requests and unchanged pages return the same body again and again.  The
archive has two tables per stage: the distinct bodies, each under the lowest
capture id that returned it, and the captures with all other columns.  Joined,
they give every capture back as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators.files import write_table
from aisle.schemas import CAPTURES
from aisle.session import run_folder
from aisle.sources import tables as T


def write_archive(captures: DataFrame, folder: str) -> None:
    """Write ``captures`` of one stage below the new ``folder``.

    Rows with the same ``capture_id`` are copies and count once.  Bodies are
    compared by their SHA-256, that is byte for byte.  Only hashes are grouped;
    of the bodies themselves just one copy each is moved.
    """
    spark = captures.sparkSession
    index = os.path.join(folder, "hashes")
    digest = captures.withColumn("body_hash", F.sha2(F.col("body").cast("binary"), 256))
    write_table(digest.drop("body").dropDuplicates(["capture_id"]), index)
    hashed = spark.read.parquet(index)
    first = (hashed.filter("body_hash is not null").groupBy("body_hash")
             .agg(F.min("capture_id").alias("body_capture_id")))
    write_table(hashed.join(first, "body_hash", "left").select(
        "capture_id", "url", "fetched_at", "ingested_at", "status", "body_capture_id"), os.path.join(folder, "captures"))
    kept = captures.join(first.select(F.col("body_capture_id").alias("capture_id")), "capture_id", "left_semi")
    write_table(kept.dropDuplicates(["capture_id"]).select(F.col("capture_id").alias("body_capture_id"), "body"),
                os.path.join(folder, "bodies"))


def restore_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in the archive at ``folder`` as it was, with its ``body_capture_id``."""
    captures = spark.read.parquet(os.path.join(folder, "captures"))
    bodies = spark.read.parquet(os.path.join(folder, "bodies"))
    return captures.join(bodies, "body_capture_id", "left").select(*CAPTURES.fieldNames(), "body_capture_id")


def archive_captures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive both capture tables; one row per capture with the hash and size of its restored body."""
    out_dir = run_folder(spark, "archive_captures", out_dir)
    parts = []
    for stage, captures in (("category", T.category_captures(spark, data_dir)),
                            ("listing", T.listing_captures(spark, data_dir))):
        folder = os.path.join(out_dir, stage)
        write_archive(captures, folder)
        parts.append(restore_captures(spark, folder).select(
            F.lit(stage).alias("stage"), "capture_id", F.sha2(F.col("body").cast("binary"), 256).alias("body_hash"),
            F.octet_length("body").cast("bigint").alias("body_bytes"), "body_capture_id"))
    return parts[0].unionByName(parts[1])
