"""Readers for the captured inputs and stored tables (Parquet, explicit schemas)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aisle.schemas import INPUT_SCHEMAS
from aisle.session import configure


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# Tables whose rows carry whole response bodies or files, parsed row by row.
PARSED_TABLES = {"home_pages", "category_captures", "listing_captures", "product_files",
                 "taxonomy_snapshots", "category_feeds"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference).

    Body-carrying tables are parsed row by row, so their parallelism is the
    number of input splits.  When a table has fewer splits than the session
    has cores (a few large row groups), its rows are dealt round-robin over
    all cores before any parsing; a large input already has many more splits
    than cores and is read as it is.
    """
    configure(spark)
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
    if name in PARSED_TABLES:
        try:
            cores = spark.sparkContext.defaultParallelism
            splits = df.rdd.getNumPartitions()
        except Exception:  # sessions without RDD access read the table as it is
            return df
        if splits < cores:
            df = df.repartition(cores)
    return df


def home_pages(spark, data_dir):
    return read_table(spark, data_dir, "home_pages")


def category_captures(spark, data_dir):
    return read_table(spark, data_dir, "category_captures")


def listing_captures(spark, data_dir):
    return read_table(spark, data_dir, "listing_captures")


def product_files(spark, data_dir):
    return read_table(spark, data_dir, "product_files")


def taxonomy_snapshots(spark, data_dir):
    return read_table(spark, data_dir, "taxonomy_snapshots")


def category_feeds(spark, data_dir):
    return read_table(spark, data_dir, "category_feeds")


def stored_categories(spark, data_dir):
    return read_table(spark, data_dir, "stored_categories")


def stored_products(spark, data_dir):
    return read_table(spark, data_dir, "stored_products")
