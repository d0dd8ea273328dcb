"""Approximate per-category statistics with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators.listings import listing_items
from aisle.plans.products import latest_prices
from aisle.session import checkpoint_dir
from aisle.sources import tables as T

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Categories whose estimate is below this are counted exactly instead.
EXACT_BELOW = 1_000
# Rank accuracy of the quantile sketch: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listed products per category: a sketch, exact for small categories.

    A HyperLogLog++ sketch with 1% relative standard deviation is merged
    across tasks; categories it estimates below ``EXACT_BELOW`` are then
    counted exactly (two pre-aggregated shuffles over those categories only),
    so small counts carry no sketch error.  A category whose items all lack an
    id has none.
    """
    checkpoint_dir(spark)
    pairs = (listing_items(T.listing_captures(spark, data_dir), dedupe=False,
                           keep=["source_category_id"])
             .filter(F.col("source_category_id").isNotNull())
             .select("source_category_id", "id").checkpoint())
    sketch = pairs.groupBy("source_category_id").agg(
        F.approx_count_distinct("id", DISTINCT_RSD).alias("approx_products"))
    small = sketch.filter(F.col("approx_products") < EXACT_BELOW).select("source_category_id")
    exact = (pairs.join(small, "source_category_id", "left_semi").distinct()
             .groupBy("source_category_id").agg(F.count("id").alias("exact")))
    return (sketch.join(exact, "source_category_id", "left")
            .select("source_category_id",
                    F.coalesce("exact", "approx_products").cast("bigint").alias("approx_products")))


def approx_price_quantiles(spark: SparkSession, data_dir: str,
                           quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """The 50th, 90th and 99th percentile of each product's latest known price per category.

    ``percentile_approx`` returns observed values with rank error at most
    n / ``QUANTILE_ACCURACY``; its sketches merge across tasks.  They hold
    doubles, so each estimate is looked up among the category's prices, which
    keep all digits.
    """
    checkpoint_dir(spark)
    latest = latest_prices(spark, data_dir).select(
        "source_category_id", "price", F.col("price").cast("double").alias("value")).checkpoint()
    estimates = latest.groupBy("source_category_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", list(quantiles), QUANTILE_ACCURACY).alias("_q"))
    prices = latest.groupBy("source_category_id", "value").agg(F.min("price").alias("price"))
    found = (estimates.select("source_category_id", "n", F.posexplode("_q").alias("place", "value"))
             .join(prices, ["source_category_id", "value"]))
    return found.groupBy("source_category_id", "n").agg(
        *[F.max(F.when(F.col("place") == i, F.col("price"))).alias(f"p{int(round(p * 100))}")
          for i, p in enumerate(quantiles)])


def approx_frequent_products(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Products listed in more than ``support`` of all usable listing captures.

    Counts are exact: distinct (product, capture) pairs are reduced per task
    and counted per product, so any hot product is pre-aggregated before the
    shuffle.  Exact counts meet every stated frequency error bound.
    """
    checkpoint_dir(spark)
    items = (listing_items(T.listing_captures(spark, data_dir), dedupe=False,
                           keep=["capture_id"]).select("capture_id", "id").checkpoint())
    total = items.select("capture_id").distinct().count()
    counts = (items.filter(F.col("id").isNotNull()).distinct()
              .groupBy("id").agg(F.count(F.lit(1)).alias("approx_captures")))
    return counts.filter(F.col("approx_captures") > support * total)
