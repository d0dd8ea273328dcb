"""One alert each time a product becomes cheaper than ever before, from a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators.listings import listing_items
from aisle.operators.sequences import earlier_greatest
from aisle.session import work_path
from aisle.streaming.common import read_batches, read_stream, run_available, write_batch

ORDER = ["ingested_at", "capture_id", "item_pos"]
LOW_SCHEMA = ("id bigint, ingested_at timestamp, capture_id bigint, item_pos int, source_category_id bigint, "
              "fetched_at timestamp, price decimal(38,6)")
LOW_COLUMNS = [column.split()[0] for column in LOW_SCHEMA.split(", ")]


def record_lows(prices: DataFrame) -> DataFrame:
    """The rows whose price is below every earlier one of the same id, with that ``previous_low``.

    An id's first row counts and has no ``previous_low``.  Exact copies of a
    row add nothing, as an equal price is no new low.
    """
    falling = earlier_greatest(prices.withColumn("_fall", -F.col("price")), "id", ORDER, "_fall")
    return (falling.withColumn("previous_low", -F.col("earlier"))
            .filter(F.col("previous_low").isNull() | (F.col("price") < F.col("previous_low")))
            .select(*prices.columns, "previous_low"))


def lows_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Write the lows among the batch's own items.

    Only these can be lows of the whole stream, so a batch never has to look
    at earlier ones, and the stream keeps no state per product or capture.
    """
    items = listing_items(batch, dedupe=False, keep=["ingested_at", "capture_id", "source_category_id", "fetched_at"])
    priced = items.filter(F.col("id").isNotNull() & (F.col("price") > 0)).select(*LOW_COLUMNS)
    write_batch(spark, record_lows(priced).select(*LOW_COLUMNS), root, "lows", batch_id)


def price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far: the lows among those of all batches, but for each product's first price.

    Items that arrive late take their place in the order, so the alerts do not
    depend on how the captures were cut into batches.
    """
    lows = record_lows(read_batches(spark, root, "lows", LOW_SCHEMA).select(*LOW_COLUMNS).distinct())
    return lows.filter(F.col("previous_low").isNotNull()).select(
        "id", "capture_id", "item_pos", "source_category_id", "fetched_at", "price",
        F.col("previous_low").cast("decimal(38,6)").alias("previous_low"))


def stream_price_lows(spark: SparkSession, data_dir: str, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read listing captures as a stream and raise an alert at each new lowest price of a product."""
    root = root or work_path(spark, "stream_price_lows")
    stream = read_stream(spark, data_dir, "listing_captures", max_files_per_trigger) \
        .writeStream.foreachBatch(lambda df, bid: lows_batch(spark, df, bid, root))
    run_available(stream, os.path.join(root, "_checkpoint"))
    return price_alerts(spark, root)
