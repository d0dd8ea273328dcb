"""A series of crawl runs over one current taxonomy snapshot and one product folder.

Each run replaces the whole snapshot, but only those product files whose
categories got items; all others stay as earlier runs left them.  Nothing is
overwritten: a run writes its own folders and then a record, and readers put
the current state together from the recorded runs.  A run that is repeated
leaves the state as it was.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators import files, taxonomy
from aisle.operators.commits import attempt_path, commit, committed
from aisle.operators.links import root_ids
from aisle.operators.responses import OK, analyze_children, analyze_listings, explode_items
from aisle.operators.selection import first_per_key, keyed_category_captures, keyed_listing_captures
from aisle.plans.listings import utc_date
from aisle.schemas import PRODUCT_COLUMNS
from aisle.session import configure, run_folder, work_path
from aisle.sources import tables as T


def month_of(moment: Column) -> Column:
    """The first day of the UTC month of ``moment``."""
    return F.trunc(utc_date(moment), "month")


def _latest(captures: DataFrame, keys: list[str]) -> DataFrame:
    """The last capture per key by time, then id."""
    return first_per_key(captures, keys, [F.desc("fetched_at"), F.desc("capture_id")])


def _written(frame: DataFrame, name: str) -> DataFrame:
    path = work_path(frame.sparkSession, name)
    files.write_table(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def children_responses(captures: DataFrame) -> DataFrame:
    """All children captures, parsed once, with ``outcome`` and typed ``children``."""
    keyed = keyed_category_captures(captures).filter("parent_key is not null")
    return analyze_children(keyed).select("parent_key", "capture_id", "fetched_at", "ingested_at", "outcome", "children")


def monthly_leaf_items(captures: DataFrame) -> DataFrame:
    """``run_month`` and the items of each category's last first-page capture stored in that month.

    The choice reads no bodies; only the chosen ones are parsed.
    """
    pages = (keyed_listing_captures(captures).filter("page = 1 and source_category_id is not null").drop("page")
             .withColumn("run_month", month_of(F.col("ingested_at"))))
    narrow = pages.select("run_month", "source_category_id", "fetched_at", "capture_id")
    chosen = _written(_latest(narrow, ["run_month", "source_category_id"]).select("capture_id"), "chosen_pages")
    bodies = pages.join(chosen, "capture_id", "left_semi").dropDuplicates(["capture_id"])
    return explode_items(analyze_listings(bodies), ["run_month", "source_category_id", "capture_id"])


# ---------------------------------------------------------------- state of a series of runs


def record_run(nodes: DataFrame, products: DataFrame, state_dir: str) -> None:
    """Make ``nodes`` the current snapshot, and ``products`` the files of their categories."""
    spark = nodes.sparkSession
    folder = attempt_path(state_dir, "runs")
    files.write_taxonomy_snapshot(nodes, os.path.join(folder, "taxonomy"))
    written_at = time.time_ns()
    files.write_table(products.withColumn("run", F.lit(written_at)), os.path.join(folder, "products"))
    commit(spark, os.path.join(state_dir, "records"), f"{written_at:020d}", folder)


def recorded_runs(spark: SparkSession, state_dir: str) -> list[str]:
    """The folders of all finished runs, oldest first."""
    return [folder for _, folder in sorted(committed(spark, os.path.join(state_dir, "records")).items())]


def current_snapshot(spark: SparkSession, state_dir: str) -> DataFrame:
    """The taxonomy of the last finished run."""
    return files.read_taxonomy_snapshot_dir(spark, os.path.join(recorded_runs(spark, state_dir)[-1], "taxonomy"))


def current_products(spark: SparkSession, state_dir: str) -> DataFrame:
    """The product folder: per category, the rows of the last finished run that had any."""
    rows = spark.read.parquet(*[os.path.join(folder, "products") for folder in recorded_runs(spark, state_dir)])
    newest = rows.groupBy("source_category_id").agg(F.max("run").alias("run"))
    return rows.join(newest, ["source_category_id", "run"], "left_semi").drop("run")


def crawl_run(pages: DataFrame, children: DataFrame, items: DataFrame, state_dir: str) -> None:
    """One run: the tree from ``pages`` and the last response per parent, then its leaves' ``items``."""
    spark = pages.sparkSession
    chosen = _latest(children, ["parent_key"]).filter(F.col("outcome") == OK)
    nodes = taxonomy.expand(spark, taxonomy.root_nodes(root_ids(pages)), taxonomy.response_edges(chosen), "skip")
    leaves = taxonomy.leaf_ids(nodes).withColumnRenamed("id", "source_category_id")
    record_run(nodes, items.join(leaves, "source_category_id", "left_semi"), state_dir)


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of all months from ``first`` to ``last``."""
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    return [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(count)]


def replay_crawl_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay all captures as one crawl run a month; the product folder after the last run.

    A run sees the home pages fetched and the children captures stored before
    its month ended, and the listings stored within it.  ``still_leaf`` tells
    whether the last snapshot has the category as a leaf.  ``current_snapshot``
    and ``current_products`` read the state below ``out_dir`` after any run.
    """
    configure(spark)
    out_dir = run_folder(spark, "replay_crawl_runs", out_dir)
    captured = T.category_captures(spark, data_dir), T.listing_captures(spark, data_dir)
    span = captured[0].select("ingested_at").union(captured[1].select("ingested_at")).agg(
        F.min(month_of(F.col("ingested_at"))), F.max(month_of(F.col("ingested_at")))).first()
    columns = "source_category_id", "item_pos", "run_month", "capture_id"
    fields = "id", "sku", "name", "price", "quantity_sold", "category_id"
    if span[0] is None:
        empty = monthly_leaf_items(captured[1]).withColumn("still_leaf", F.lit(False))
        return empty.select(*columns, "still_leaf", *fields)
    pages = T.home_pages(spark, data_dir)
    children = _written(children_responses(captured[0]), "children_responses")
    items = _written(monthly_leaf_items(captured[1]).select(*columns, *PRODUCT_COLUMNS), "monthly_items")
    for month in months_between(*span):
        before_end = lambda column: month_of(F.col(column)) <= F.lit(month)
        crawl_run(pages.filter(before_end("fetched_at")), children.filter(before_end("ingested_at")),
                  items.filter(F.col("run_month") == F.lit(month)), out_dir)
    leaves = taxonomy.leaf_ids(current_snapshot(spark, out_dir)).select(
        F.col("id").alias("source_category_id"), F.lit(True).alias("still_leaf"))
    return current_products(spark, out_dir).join(leaves, "source_category_id", "left").select(
        *columns, F.coalesce("still_leaf", F.lit(False)).alias("still_leaf"), *fields)
