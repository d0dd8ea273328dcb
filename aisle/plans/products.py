"""Product analytics over flattened listing items and the stored product table.

Per-product "latest" rows use a ``max(struct(order, row))`` aggregate, which
every map task pre-reduces before the shuffle; per-group ordered statistics
use windows over pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aisle.operators.listings import latest_per, listing_items
from aisle.operators.sequences import changes_within_key, running_within_key
from aisle.plans.crawl import taxonomy_nodes
from aisle.plans.listings import utc_date
from aisle.session import work_path
from aisle.sources import tables as T

TOP_K = 10
DAY_US = 86_400_000_000


# Reference results in DuckDB SQL over the input tables.
DUPLICATE_SKUS_SQL = """
SELECT sku, list(id ORDER BY id) AS ids, CAST(count(*) AS INTEGER) AS n
FROM (SELECT DISTINCT sku, id FROM stored_products WHERE sku IS NOT NULL)
GROUP BY sku
HAVING count(*) >= 2
"""

ORPHAN_PRODUCTS_SQL = """
SELECT id, category_id,
       CASE WHEN category_id IS NULL THEN 'null_category' ELSE 'unknown_category' END AS issue
FROM stored_products p
WHERE category_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM stored_categories c WHERE c.category_id = p.category_id)
"""


def _items(spark, data_dir, dedupe=True):
    return listing_items(T.listing_captures(spark, data_dir), dedupe=dedupe)


def _latest_per_category_product(spark, data_dir) -> DataFrame:
    items = _items(spark, data_dir, dedupe=False).filter(F.col("id").isNotNull())
    return latest_per(items, ["source_category_id", "id"])


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and product, the last row that has a price."""
    items = _items(spark, data_dir, dedupe=False).filter(F.col("id").isNotNull() & F.col("price").isNotNull())
    return latest_per(items.select("source_category_id", "id", "fetched_at", "capture_id", "item_pos", "price"),
                      ["source_category_id", "id"])


# ---------------------------------------------------------------- per category

def category_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listed products per taxonomy node, including its whole subtree.

    Each node row is paired with the rows of its own ord prefixes (its
    ancestors, itself included), which is at most depth pairs per row, so the
    subtree roll-up is a join on ids rather than a comparison of all rows.
    """
    nodes = taxonomy_nodes(spark, data_dir).select("ord", "id")
    prefixes = nodes.select(
        F.col("id").alias("category_id"),
        F.explode(F.sequence(F.lit(1), F.size("ord"))).alias("k"), "ord"
    ).select("category_id", F.slice("ord", 1, F.col("k")).alias("prefix"))
    ancestors = (prefixes.join(nodes.select(F.col("ord").alias("prefix"),
                                            F.col("id").alias("ancestor_id")), "prefix")
                 .select("ancestor_id", "category_id").distinct())
    listed = (_items(spark, data_dir, dedupe=False)
              .filter(F.col("id").isNotNull())
              .select(F.col("source_category_id").alias("category_id"), "id").distinct())
    rolled = (ancestors.join(listed, "category_id")
              .groupBy("ancestor_id").agg(F.countDistinct("id").alias("products")))
    own = listed.groupBy("category_id").agg(F.count(F.lit(1)).alias("own_products"))
    ids = nodes.select("id").distinct()
    return (ids.join(rolled, ids["id"] == rolled["ancestor_id"], "left")
            .join(own, ids["id"] == own["category_id"], "left")
            .select(ids["id"], F.coalesce("products", F.lit(0)).alias("products"),
                    F.coalesce("own_products", F.lit(0)).alias("own_products")))


def _exact_median(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Median per key, interpolated between the two middle values.

    ``counts`` has the number ``_c`` of each (key, value); a running sum over the
    distinct values of each key gives every value its rank range, and the
    middle ranks are looked up in those ranges.  The sum runs within ranges of
    values that lie within two percent.
    """
    near = F.when(F.col(value) >= 1, F.floor(F.log(F.col(value).cast("double")) * 50)).otherwise(-1)
    ranged = (running_within_key(counts.filter(F.col(key).isNotNull()), key, [value], F.col("_c"), near)
              .withColumnRenamed("running", "_hi").withColumn("_lo", F.col("_hi") - F.col("_c")))
    n = counts.groupBy(key).agg(F.sum("_c").alias("_n"))
    mids = n.select(key, F.floor((F.col("_n") + 1) / 2).alias("_m1"),
                    F.ceil((F.col("_n") + 1) / 2).alias("_m2"))
    hit = ranged.join(mids, key)
    return hit.groupBy(key).agg(
        ((F.max(F.when((F.col("_lo") < F.col("_m1")) & (F.col("_m1") <= F.col("_hi")), F.col(value)))
          .cast("double")
          + F.max(F.when((F.col("_lo") < F.col("_m2")) & (F.col("_m2") <= F.col("_hi")), F.col(value)))
          .cast("double")) / 2).alias("median_" + value))


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and median of each product's latest known price per category.

    All of them follow from how often each price occurs, so these counts are
    written once and no body is parsed twice.
    """
    latest = latest_prices(spark, data_dir)
    path = work_path(spark, "price_counts")
    latest.groupBy("source_category_id", "price").agg(F.count(F.lit(1)).alias("_c")).write.parquet(path)
    counts = spark.read.schema("source_category_id bigint, price decimal(38,6), _c bigint").parquet(path)
    stats = counts.groupBy("source_category_id").agg(
        F.sum("_c").alias("n"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        (F.sum(F.col("price").cast("double") * F.col("_c")) / F.sum("_c")).alias("avg_price"))
    median = _exact_median(counts, "source_category_id", "price")
    return stats.join(median, "source_category_id").select(
        "source_category_id", "n", "min_price", "max_price", "avg_price", "median_price")


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-weighted average rating of each category's products."""
    latest = _latest_per_category_product(spark, data_dir)
    rated = latest.filter(F.col("rating_average").isNotNull() & (F.col("review_count") > 0))
    agg = rated.groupBy("source_category_id").agg(
        F.count(F.lit(1)).alias("rated_products"),
        F.sum("review_count").cast("bigint").alias("total_reviews"),
        F.sum(F.col("rating_average") * F.col("review_count")).alias("_weighted"))
    return agg.select("source_category_id", "rated_products", "total_reviews",
                      (F.col("_weighted").cast("double") / F.col("total_reviews"))
                      .alias("weighted_rating"))


def top_sellers_per_leaf(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` best-selling products per category by latest quantity sold.

    The rank filter lets Spark keep only the top ``k`` rows per category in
    each task before the shuffle.
    """
    latest = (_latest_per_category_product(spark, data_dir)
              .filter(F.col("quantity_sold").isNotNull()))
    w = Window.partitionBy("source_category_id").orderBy(F.desc("quantity_sold"), F.asc("id"))
    return (latest.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("source_category_id", "rank", "id", "quantity_sold"))


# ---------------------------------------------------------------- per product

def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold units per day between each product's first and last observation."""
    obs = (_items(spark, data_dir, dedupe=False)
           .filter(F.col("id").isNotNull() & F.col("quantity_sold").isNotNull())
           .select("id", "fetched_at", "capture_id", "item_pos", "quantity_sold"))
    order = F.struct("fetched_at", "capture_id", "item_pos", "quantity_sold")
    ends = obs.groupBy("id").agg(F.min(order).alias("a"), F.max(order).alias("b"))
    elapsed_days = (F.unix_micros("b.fetched_at") - F.unix_micros("a.fetched_at")) / F.lit(DAY_US)
    return (ends.filter(F.col("a.fetched_at") != F.col("b.fetched_at"))
            .select("id", F.col("a.fetched_at").alias("first_seen"),
                    F.col("b.fetched_at").alias("last_seen"),
                    F.col("a.quantity_sold").alias("first_sold"),
                    F.col("b.quantity_sold").alias("last_sold"),
                    ((F.col("b.quantity_sold") - F.col("a.quantity_sold")) / elapsed_days)
                    .alias("per_day")))


def new_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by the UTC day they were first seen in any listing."""
    first = (_items(spark, data_dir, dedupe=False).filter(F.col("id").isNotNull())
             .groupBy("id").agg(F.min("fetched_at").alias("first_seen")))
    return (first.groupBy(utc_date(F.col("first_seen")).alias("day"))
            .agg(F.count(F.lit(1)).alias("new_products")))


def _observations(spark, data_dir) -> DataFrame:
    return _items(spark, data_dir).filter(F.col("id").isNotNull())


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's first price and every later change of price."""
    obs = _observations(spark, data_dir).filter(F.col("price").isNotNull()).select(
        "id", "fetched_at", "capture_id", "item_pos", "price")
    changes = changes_within_key(obs, "id", ["fetched_at", "capture_id", "item_pos"], ["price"])
    return changes.select("id", "fetched_at", "capture_id", "item_pos", "price",
                          F.col("prev_price").alias("previous_price"))


def product_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each product's sku, name and price with validity intervals."""
    obs = _observations(spark, data_dir).select(
        "id", "fetched_at", "capture_id", "item_pos", "sku", "name", "price")
    starts = changes_within_key(obs, "id", ["fetched_at", "capture_id", "item_pos"],
                                ["sku", "name", "price"])
    numbered = running_within_key(starts, "id", ["fetched_at", "capture_id", "item_pos"], F.lit(1))
    return numbered.select("id", F.col("running").cast("int").alias("version"), "sku", "name", "price",
                           F.col("fetched_at").alias("valid_from"), F.col("following").alias("valid_to"),
                           F.col("following").isNull().alias("is_current"))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items listed under a category other than the one their own path names."""
    obs = _observations(spark, data_dir)
    drift = obs.filter(~F.col("category_id").eqNullSafe(F.col("source_category_id").cast("string")))
    return (drift.groupBy("id", "source_category_id", "category_id")
            .agg(F.count(F.lit(1)).alias("observations")))


def products_in_many_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed under two or more categories."""
    pairs = (_items(spark, data_dir, dedupe=False)
             .filter(F.col("id").isNotNull() & F.col("source_category_id").isNotNull())
             .select("id", "source_category_id").distinct())
    return (pairs.groupBy("id")
            .agg(F.array_sort(F.collect_list("source_category_id")).alias("categories"))
            .withColumn("n_categories", F.size("categories"))
            .filter(F.col("n_categories") >= 2))


def discount_consistency(spark: SparkSession, data_dir: str, tolerance: int = 1) -> DataFrame:
    """Items whose stated discount disagrees with price and original price."""
    items = _items(spark, data_dir).filter(
        F.col("price").isNotNull() & F.col("original_price").isNotNull()
        & F.col("discount_rate").isNotNull() & (F.col("original_price") > 0))
    # 100 * off / original rounded half up, as a whole division without rounding on the way.
    off, original = F.col("original_price") - F.col("price"), F.col("original_price")
    halves, unit = 200 * F.abs(off) + original, 2 * original
    expected = F.signum(off).cast("decimal(1,0)") * ((halves - halves % unit) / unit)
    return (items.withColumn("_expected", expected)
            .filter(F.abs(F.col("discount_rate") - F.col("_expected")) > tolerance)
            .withColumn("expected", F.col("_expected").try_cast("int"))
            .select("capture_id", "item_pos", "id", "price", "original_price",
                    "discount_rate", "expected"))


# ---------------------------------------------------------------- vs stored table

def stale_stored_products(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Stored products not listed during the last ``days`` days of captures."""
    ref = T.listing_captures(spark, data_dir).agg(F.max("fetched_at")).first()[0]
    seen = (_items(spark, data_dir, dedupe=False).filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.max("fetched_at").alias("last_seen_at")))
    stored = T.stored_products(spark, data_dir).select("id")
    if ref is None:
        return stored.join(seen, "id", "left").select("id", "last_seen_at")
    cutoff = F.lit(ref) - F.make_dt_interval(F.lit(days))
    return (stored.join(seen, "id", "left")
            .filter(F.col("last_seen_at").isNull() | (F.col("last_seen_at") < cutoff))
            .select("id", "last_seen_at"))


def price_change_vs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products whose latest observed price differs from the stored one."""
    obs = (_items(spark, data_dir, dedupe=False)
           .filter(F.col("id").isNotNull() & F.col("price").isNotNull())
           .select("id", "fetched_at", "capture_id", "item_pos", "price"))
    latest = latest_per(obs, ["id"]).select("id", F.col("price").alias("latest_price"))
    stored = T.stored_products(spark, data_dir).select("id", F.col("price").alias("stored_price"))
    ratio = F.when(F.col("stored_price") != 0,
                   (F.col("latest_price") - F.col("stored_price")).cast("double")
                   / F.col("stored_price").cast("double"))
    return (stored.join(latest, "id").filter(F.col("latest_price") != F.col("stored_price"))
            .select("id", "stored_price", "latest_price", ratio.alias("change_ratio")))


def duplicate_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skus used by more than one stored product id."""
    pairs = T.stored_products(spark, data_dir).select("sku", "id").filter(
        F.col("sku").isNotNull() & F.col("id").isNotNull()).distinct()
    return (pairs.groupBy("sku").agg(F.array_sort(F.collect_list("id")).alias("ids"))
            .withColumn("n", F.size("ids")).filter(F.col("n") >= 2))


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products whose category is missing or unknown."""
    products = T.stored_products(spark, data_dir).select("id", "category_id")
    known = T.stored_categories(spark, data_dir).select("category_id").distinct()
    unknown = (products.filter(F.col("category_id").isNotNull())
               .join(known, "category_id", "left_anti")
               .select("id", "category_id", F.lit("unknown_category").alias("issue")))
    missing = (products.filter(F.col("category_id").isNull())
               .select("id", "category_id", F.lit("null_category").alias("issue")))
    return missing.unionByName(unknown)
