"""Flattened listing items appended from a stream, exactly once per capture."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aisle.operators.listings import listing_items
from aisle.session import work_path
from aisle.streaming.common import (distinct_captures, read_batches, read_stream, run_available,
                                    write_batch)

ITEM_SCHEMA = ("capture_id bigint, source_category_id bigint, page int, fetched_at timestamp, "
               "item_pos int, id bigint, sku string, name string, price decimal(38,6), "
               "quantity_sold int, category_id string")
ITEM_COLUMNS = [c.split()[0] for c in ITEM_SCHEMA.split(", ")]


def items_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Flatten the batch's (already de-duplicated) captures and write their items."""
    write_batch(spark, listing_items(batch, dedupe=False).select(*ITEM_COLUMNS), root, "items",
                batch_id)


def item_table(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, root, "items", ITEM_SCHEMA).select(*ITEM_COLUMNS)


def stream_listing_items(spark: SparkSession, data_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Read listing captures as a stream and append one row per listed item."""
    root = root or work_path(spark, "stream_listing_items")
    captures = distinct_captures(read_stream(spark, data_dir, "listing_captures",
                                             max_files_per_trigger),
                                 ["capture_id"])
    stream = captures.writeStream.foreachBatch(lambda df, bid: items_batch(spark, df, bid, root))
    run_available(stream, os.path.join(root, "_checkpoint"))
    return item_table(spark, root)



