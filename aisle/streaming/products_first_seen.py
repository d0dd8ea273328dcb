"""The product table kept current from a stream: the first item seen per id wins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aisle.operators.loading import first_wins
from aisle.plans.upserts import product_observations
from aisle.schemas import PRODUCTS
from aisle.session import work_path
from aisle.streaming.common import (distinct_captures, read_batches, read_stream, run_available,
                                    write_batch)

ORDER = ["ingested_at", "capture_id", "item_pos"]
CANDIDATE_SCHEMA = ("ingested_at timestamp, capture_id bigint, item_pos int, "
                    + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRODUCTS.fields))


def first_seen_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Write the batch's first row per id by (ingested_at, capture_id, item_pos).

    The stream's winners are among those of its batches, so a batch costs what
    its own rows cost, however long the stream has run.
    """
    obs = product_observations(batch, keep=["capture_id", "fetched_at", "ingested_at"])
    winners = first_wins(obs.select(*ORDER, *PRODUCTS.fieldNames()), "id", ORDER)
    write_batch(spark, winners.select(*[c.split()[0] for c in CANDIDATE_SCHEMA.split(", ")]),
                root, "products", batch_id)


def first_seen_table(spark: SparkSession, root: str) -> DataFrame:
    """The current product table: per id the earliest row that any batch wrote."""
    rows = read_batches(spark, root, "products", CANDIDATE_SCHEMA).drop("batch_id")
    return first_wins(rows, "id", ORDER).select(*PRODUCTS.fieldNames())


def stream_products_first_seen(spark: SparkSession, data_dir: str, root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read listing captures as a stream and keep the first-seen product table."""
    root = root or work_path(spark, "stream_products_first_seen")
    captures = distinct_captures(read_stream(spark, data_dir, "listing_captures",
                                             max_files_per_trigger),
                                 ["capture_id"])
    stream = captures.writeStream.foreachBatch(
        lambda df, bid: first_seen_batch(spark, df, bid, root))
    run_available(stream, os.path.join(root, "_checkpoint"))
    return first_seen_table(spark, root)
