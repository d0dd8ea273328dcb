"""The published catalog, and categories to add to it that the crawl did not reach."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.functions import json_values as J
from aisle.operators.commits import commit, write_once
from aisle.operators.responses import OK, analyze_listings
from aisle.plans.crawl import taxonomy_nodes
from aisle.plans.loading import load_dim_category
from aisle.plans.upserts import merged_products, read_current
from aisle.session import checkpoint_dir, work_path
from aisle.sources import tables as T


def paths_to_the_top(categories: DataFrame) -> DataFrame:
    """``category_id, path_ids, path_names, complete`` by following ``parent_id`` upwards, topmost first.

    A path ends at a category without parent, which makes it complete, before
    a parent that is not in the table, or before a category already on it.
    Each round takes all open paths one level up and stores those that ended.
    """
    spark = categories.sparkSession
    checkpoint_dir(spark)
    ended = work_path(spark, "category_paths")
    steps = categories.select("category_id", "name", "parent_id").checkpoint()
    parents = steps.toDF("next", "next_name", "next_parent")
    paths = steps.select("category_id", F.array("category_id").alias("path_ids"), F.array("name").alias("path_names"),
                         F.col("parent_id").alias("next"))
    goes_on = F.col("next_name").isNotNull() & ~F.array_contains("path_ids", F.col("next"))
    while True:
        tried = paths.join(parents, "next", "left").withColumn("goes_on", F.coalesce(goes_on, F.lit(False))).checkpoint()
        (tried.filter(~F.col("goes_on"))
         .select("category_id", "path_ids", "path_names", F.col("next").isNull().alias("complete"))
         .write.mode("append").parquet(ended))
        paths = tried.filter("goes_on").select(
            "category_id", F.concat(F.array("next"), "path_ids").alias("path_ids"),
            F.concat(F.array("next_name"), "path_names").alias("path_names"), F.col("next_parent").alias("next"))
        if paths.isEmpty():
            return spark.read.parquet(ended)


def publish_catalog(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Every product at its latest values with the full path of its category.

    Products without a known category have empty paths.  The table is written
    as a new version and then recorded as the newest one, so readers see the
    old or the new table as a whole.
    """
    table_root = table_root or work_path(spark, "publish_catalog")
    products = merged_products(T.stored_products(spark, data_dir), T.listing_captures(spark, data_dir))
    paths = paths_to_the_top(load_dim_category(spark, data_dir))
    wide = products.join(paths, "category_id", "left").select(
        *products.columns, F.coalesce("path_ids", F.array().cast("array<bigint>")).alias("path_ids"),
        F.coalesce("path_names", F.array().cast("array<string>")).alias("path_names"),
        F.coalesce("complete", F.lit(False)).alias("complete"))
    commit(spark, os.path.join(table_root, "_versions"), f"{time.time_ns():020d}", write_once(wide, table_root, "versions"))
    return read_current(spark, table_root)


def product_category_paths(captures: DataFrame) -> DataFrame:
    """The distinct ``product`` and ``path`` of listed items: category ids from a root category downwards.

    A path with a part that is no 64-bit number is left out; its first id
    stands for the whole shop and is dropped.
    """
    fields = J.object_fields(F.col("item"), ["id", "primary_category_path"])
    items = (analyze_listings(captures).filter(F.col("outcome") == OK).select(F.explode("items_v").alias("item"))
             .select(J.as_integral(fields["id"]).alias("product"), J.as_string(fields["primary_category_path"]).alias("text"))
             .filter("product IS NOT NULL AND text IS NOT NULL").distinct())
    parts = F.filter(F.split("text", "/"), lambda part: part != "")
    ids = F.transform(parts, lambda part: F.when(part.rlike(r"^[0-9]+\z"), part.try_cast("bigint")))
    return (items.withColumn("ids", ids).filter(~F.exists("ids", lambda part: part.isNull()) & (F.size("ids") > 1))
            .select("product", F.slice("ids", 2, F.size("ids") - 1).alias("path")).distinct())


def recover_lost_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that listed products name but the crawled tree lacks, with their place in it.

    Products may disagree on the place; the one with most products wins, then
    the higher and the lower parent id.
    """
    checkpoint_dir(spark)
    known = taxonomy_nodes(spark, data_dir).select("id").distinct()
    steps = (product_category_paths(T.listing_captures(spark, data_dir))
             .select("product", "path", F.posexplode("path").alias("above", "id"))
             .select("product", "id", (F.col("above") + 1).alias("level"),
                     F.when(F.col("above") > 0, F.get("path", F.col("above") - 1)).alias("parent_id"),
                     (F.col("above") + 1 < F.size("path")).alias("goes_on"))
             .join(known, "id", "left_anti").distinct().checkpoint())
    places = (steps.select("product", "id", "level", "parent_id").distinct().groupBy("id", "level", "parent_id")
              .agg((-F.count("*")).alias("fewer")).groupBy("id")
              .agg(F.min(F.struct("fewer", "level", "parent_id")).alias("place")))
    products = steps.select("product", "id").distinct().groupBy("id").agg(F.count("*").alias("products"))
    leaves = steps.groupBy("id").agg((~F.bool_or("goes_on")).alias("is_leaf"))
    return places.join(products, "id").join(leaves, "id").select(
        "id", "place.parent_id", "place.level", "is_leaf", "products")
