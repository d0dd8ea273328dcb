"""Choosing the one row that counts per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle.functions.urls import bigint_param, int_param


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first whole row per key by ``order``.

    A rank filter over a window: Spark plans it with a partial group limit
    before the shuffle, so each map task sends at most one row per key, which
    also takes the weight off a key that holds a large share of the rows.
    Unlike ``dropDuplicates`` the kept row is defined by ``order``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def keyed_category_captures(captures: DataFrame) -> DataFrame:
    """Children captures with ``parent_key`` (the url's parent_id)."""
    return captures.withColumn("parent_key", bigint_param(F.col("url"), "parent_id"))


def keyed_listing_captures(captures: DataFrame) -> DataFrame:
    """Listing captures with ``source_category_id`` and ``page`` from the url."""
    return (captures
            .withColumn("source_category_id", bigint_param(F.col("url"), "category"))
            .withColumn("page", int_param(F.col("url"), "page")))


def chosen_category_captures(captures: DataFrame) -> DataFrame:
    """The capture that counts per parent: the lowest capture_id."""
    keyed = keyed_category_captures(captures).filter(F.col("parent_key").isNotNull())
    return first_per_key(keyed, ["parent_key"], [F.col("capture_id")])
