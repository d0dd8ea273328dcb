"""The category forest kept current as children captures arrive as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aisle.operators import files, taxonomy
from aisle.schemas import CAPTURES
from aisle.session import work_path
from aisle.sources import tables as T
from aisle.operators.commits import attempt_path, commit, committed
from aisle.streaming.common import read_batches, read_stream, run_available, write_batch

CAPTURE_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CAPTURES.fields)


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
                  home_pages: DataFrame) -> None:
    """Store the batch's captures and rebuild the forest from all captures so far.

    Each parent's chosen response is its lowest capture_id, so the forest
    only depends on the set of captures seen, not on the batch boundaries.
    A response the walk cannot read is skipped (and logged by the batch
    crawl), so one bad capture does not stop the stream.
    """
    write_batch(spark, batch, root, "captures", batch_id)
    records = os.path.join(root, "_commits", "snapshots")
    if str(batch_id) in committed(spark, records):
        return
    captures = read_batches(spark, root, "captures", CAPTURE_SCHEMA,
                            before=batch_id + 1).drop("batch_id")
    nodes = taxonomy.build_taxonomy(spark, home_pages, captures, on_break="skip")
    snapshot = attempt_path(root, f"snapshots/batch-{batch_id}")
    files.write_taxonomy_snapshot(nodes, snapshot)
    commit(spark, records, str(batch_id), snapshot)


def current_forest(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot written by the latest committed batch."""
    done = committed(spark, os.path.join(root, "_commits", "snapshots"))
    return files.read_taxonomy_snapshot_dir(spark, done[max(done, key=int)])


def stream_taxonomy_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Read children captures as a stream; the current forest is rewritten per batch."""
    root = root or work_path(spark, "stream_taxonomy_refresh")
    pages = T.home_pages(spark, data_dir)
    stream = read_stream(spark, data_dir, "category_captures", max_files_per_trigger) \
        .writeStream.foreachBatch(lambda df, bid: refresh_batch(spark, df, bid, root, pages))
    run_available(stream, os.path.join(root, "_checkpoint"))
    return current_forest(spark, root)
