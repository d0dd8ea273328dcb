"""Shared pieces of the streaming jobs.

Capture tables arrive as Parquet files in a folder; each job reads them with
``readStream``, drops repeated captures by their keys (state kept in the
checkpoint) and handles every micro-batch in
``foreachBatch``.  Outputs are written once per batch id and committed, so a
batch that is replayed after a failure neither duplicates nor loses rows,
and nothing is ever overwritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators.commits import commit, committed, write_once
from aisle.schemas import INPUT_SCHEMAS
from aisle.session import configure


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``.

    The table is a file or folder named ``<table>.parquet``, or a folder
    ``<table>``; it is read with its declared schema.
    """
    configure(spark)
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, f"{{{table},{table}.parquet}}"))


def distinct_captures(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Drop repeated captures from a stream, however late a copy or a first row arrives.

    The state store keeps the ``keys`` of all captures seen, and nothing else
    of them.  A watermark would bound it, but would also lose rows from files
    that are read out of time order.
    """
    return stream.dropDuplicates(keys)


def write_batch(spark: SparkSession, df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one micro-batch's output ``name`` exactly once.

    A replayed batch whose output is already committed writes nothing; one
    that failed before its commit writes a fresh attempt, and the unfinished
    one is never read.
    """
    records = os.path.join(root, "_commits", name)
    done = committed(spark, records)
    if str(batch_id) in done:
        return
    commit(spark, records, str(batch_id), write_once(df, root, f"{name}/batch-{batch_id}"), done)


def read_batches(spark: SparkSession, root: str, name: str, schema: str,
                 before: int | None = None) -> DataFrame:
    """Committed outputs ``name`` of all batches (optionally only batches < ``before``).

    Adds ``batch_id``.
    """
    done = sorted((int(k), p) for k, p in committed(spark, os.path.join(root, "_commits", name)).items())
    paths = [p for k, p in done if before is None or k < before]
    if not paths:
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return (spark.read.schema(schema).parquet(*paths)
            .withColumn("batch_id", F.regexp_extract(F.col("_metadata.file_path"),
                                                     r"/batch-([0-9]+)/", 1).cast("bigint")))


def run_available(query_builder, checkpoint: str):
    """Run a stream over everything available now and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
