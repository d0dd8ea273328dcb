"""Product table maintenance from listing captures: upsert and incremental loads."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators.listings import latest_per, listing_items
from aisle.operators.loading import ensure_table, first_wins, table_parts
from aisle.schemas import PRODUCTS
from aisle.operators.commits import attempt_path, commit, committed
from aisle.session import work_path
from aisle.sources import tables as T


def product_observations(captures: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Listing items as product-table rows with their observation order.

    category_id becomes BIGINT (NULL if not a number); rows need id, sku,
    name and price.
    """
    keep = keep or ["capture_id", "fetched_at", "ingested_at"]
    items = listing_items(captures, dedupe=False, keep=keep)
    rows = items.withColumn("category_id", F.col("category_id").try_cast("bigint"))
    return rows.filter(F.col("id").isNotNull() & F.col("sku").isNotNull()
                       & F.col("name").isNotNull() & F.col("price").isNotNull())


def merged_products(stored: DataFrame, captures: DataFrame) -> DataFrame:
    """Stored products with the latest observation of every listed product.

    The latest row per id by (fetched_at, capture_id, item_pos) replaces the
    stored row whole; ids never observed keep their row with a NULL
    last_seen_at.  Stored rows and observations go through one aggregate per
    id (an observation always ranks above the stored row), so the captures
    are parsed once and there is a single shuffle.
    """
    fields = PRODUCTS.fieldNames()
    obs = product_observations(captures).select(
        F.lit(1).alias("_observed"), "fetched_at", "capture_id", "item_pos", *fields)
    kept = stored.select(F.lit(0).alias("_observed"), F.lit(None).cast("timestamp").alias("fetched_at"),
                         F.lit(None).cast("bigint").alias("capture_id"),
                         F.lit(None).cast("int").alias("item_pos"), *fields)
    order = ["_observed", "fetched_at", "capture_id", "item_pos"]
    best = (obs.unionByName(kept).groupBy("id")
            .agg(F.max(F.struct(*order, *[c for c in fields if c != "id"])).alias("_w")))
    return best.select("id", *[F.col("_w." + c) for c in fields if c != "id"],
                       F.col("_w.fetched_at").alias("last_seen_at"))


def merge_products_upsert(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the latest observation of every listed product into the product table.

    The merged table is written as a new version folder and then recorded
    as the newest version, so readers see either the old or the new table
    and no version is ever rewritten; running it again writes an identical
    version.
    """
    table_root = table_root or work_path(spark, "merge_products_upsert")
    merged = merged_products(T.stored_products(spark, data_dir), T.listing_captures(spark, data_dir))
    version = attempt_path(table_root, "versions")
    merged.write.mode("errorifexists").parquet(version)
    commit(spark, os.path.join(table_root, "_versions"), f"{time.time_ns():020d}", version)
    return read_current(spark, table_root)


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest recorded version of a versioned table."""
    versions = committed(spark, os.path.join(table_root, "_versions"))
    return spark.read.parquet(versions[max(versions)])


# ---------------------------------------------------------------- incremental

def _runs(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed runs: cutoff (microseconds) -> folder of the rows it inserted."""
    return {int(k): v for k, v in committed(spark, os.path.join(root, "_runs")).items()}


def incremental_table(spark: SparkSession, root: str) -> DataFrame:
    """The product table of an incremental load: seed plus committed runs."""
    paths = table_parts(spark, os.path.join(root, "seed")) + [p for _, p in sorted(_runs(spark, root).items())]
    return spark.read.schema(PRODUCTS).parquet(*paths)


def incremental_run(spark: SparkSession, captures: DataFrame, root: str, cutoff_us: int,
                    seed: DataFrame | None = None) -> int:
    """One batch run: captures stored after the last committed run, up to ``cutoff_us``.

    The run's rows go to a new folder and the run is committed afterwards; a
    run that stops in between leaves no record, its folder is never read,
    and repeating the run writes a fresh folder.  Returns the number of
    inserted rows.
    """
    ensure_table(spark, os.path.join(root, "seed"), PRODUCTS, seed)
    runs = _runs(spark, root)
    last = max(runs) if runs else None
    if last is not None and cutoff_us <= last:
        return 0
    stored_us = F.unix_micros("ingested_at")
    batch = captures.filter(stored_us <= cutoff_us)
    if last is not None:
        batch = batch.filter(stored_us > last)
    obs = product_observations(batch).select(
        "ingested_at", "capture_id", "item_pos", *PRODUCTS.fieldNames())
    winners = first_wins(obs, "id", ["ingested_at", "capture_id", "item_pos"])
    new = (winners.join(incremental_table(spark, root).select("id"), "id", "left_anti")
           .select(*PRODUCTS.fieldNames()))
    run_path = attempt_path(root, f"runs/{cutoff_us}")
    new.write.mode("errorifexists").parquet(run_path)
    inserted = spark.read.parquet(run_path).count()
    commit(spark, os.path.join(root, "_runs"), str(cutoff_us), run_path)
    return inserted


def incremental_products_load(spark: SparkSession, data_dir: str, root: str | None = None,
                              runs: int = 4) -> DataFrame:
    """Load products from listing captures in ``runs`` batch runs of increasing cutoff.

    The cutoffs split the captures by storage time; the last covers every
    capture.  The table starts as the stored product table.
    """
    root = root or work_path(spark, "incremental_products_load")
    captures = T.listing_captures(spark, data_dir)
    stored_us = captures.select(F.unix_micros("ingested_at").alias("us"))
    probs = [i / runs for i in range(1, runs)]
    cutoffs = [int(c) for c in stored_us.approxQuantile("us", probs, 0.01)] if probs else []
    top = stored_us.agg(F.max("us")).first()[0]
    seed = T.stored_products(spark, data_dir)
    for cutoff in sorted(set(cutoffs + ([int(top)] if top is not None else []))):
        incremental_run(spark, captures, root, cutoff, seed)
    return incremental_table(spark, root)
