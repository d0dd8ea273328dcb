"""Plans the next crawl: which pages to fetch again, and which categories overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators.listings import listing_items
from aisle.operators.sequences import changes_within_key
from aisle.session import checkpoint_dir
from aisle.sources import tables as T

DAY_US = 86_400_000_000


def mark_first(rows: DataFrame, order: list[str], count: int, name: str) -> DataFrame:
    """``rows`` with a boolean ``name``, true for the first ``count`` by ``order``, whose values are unique.

    Rows are cut into ranges by ``order``.  The ranges' sizes tell in which of
    them the last wanted row lies, so only that range is sorted.
    """
    checkpoint_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    left, last = count, None
    for part in sorted(ranged.groupBy("_range").count().collect()):
        if 0 < left <= part["count"]:
            within = ranged.filter(F.col("_range") == part["_range"]).orderBy(*order).limit(left)
            last = within.agg(F.max(F.struct(*order)).alias("last")).first()["last"]
        left -= part["count"]
    if count <= 0 or last is None:
        marked = F.lit(count > 0)
    else:
        marked = F.struct(*order) <= F.struct(*[F.lit(last[c]).cast(rows.schema[c].dataType) for c in order])
    return ranged.withColumn(name, marked).drop("_range")


def recrawl_schedule(spark: SparkSession, data_dir: str, one_in: int = 10) -> DataFrame:
    """The listing pages most likely to have changed, as many as one page in ``one_in``.

    A page's rate of change comes from how often its products or prices
    differed between successive captures; the time since its last capture
    turns it into the changes to expect by now.
    """
    checkpoint_dir(spark)
    captures = T.listing_captures(spark, data_dir)
    now = captures.agg(F.max("fetched_at").alias("now"))
    # Equal sets of products and prices have equal hashes; copies of a capture change nothing.
    content = F.md5(F.to_json(F.array_sort(F.collect_set(F.struct("id", "price")))))
    seen = (listing_items(captures, dedupe=False).filter("source_category_id IS NOT NULL AND page IS NOT NULL")
            .groupBy(F.struct("source_category_id", "page").alias("key"), "fetched_at", "capture_id")
            .agg(content.alias("content")).checkpoint())
    runs = changes_within_key(seen, "key", ["fetched_at", "capture_id"], ["content"])
    changes = runs.groupBy("key").agg((F.count("*") - 1).alias("changes"))
    times = seen.groupBy("key").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))

    def days(start: str, end: str):
        return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(DAY_US))

    rate = (F.col("changes") + 1) / (days("first", "last") + 1)
    pages = (times.join(changes, "key").join(F.broadcast(now))  # one row
             .select("key.*", "changes", (rate * days("last", "now")).alias("expected_changes"))
             .withColumn("_rest", -F.col("expected_changes")).checkpoint())
    order = ["_rest", "source_category_id", "page"]
    return mark_first(pages, order, pages.count() // one_in, "selected").drop("_rest")


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories that list at least two products in common, with exact counts.

    Of two common products, the less widespread one is not the most widespread
    product of either category.  So candidates are found without each
    category's most widespread product, and an advertised product that most
    categories list doesn't pair them all.  Those products are looked up for the
    candidates afterwards.
    """
    checkpoint_dir(spark)
    listed = (listing_items(T.listing_captures(spark, data_dir), dedupe=False)
              .filter("source_category_id IS NOT NULL AND id IS NOT NULL")
              .select(F.col("source_category_id").alias("category"), "id").distinct().checkpoint())
    spread = listed.groupBy("id").agg(F.count("*").alias("spread"))
    tops = (listed.join(spread, "id").groupBy("category")
            .agg(F.max(F.struct("spread", "id"))["id"].alias("top"), F.count("*").alias("products")).checkpoint())
    others = listed.join(tops.select("category", F.col("top").alias("id")), ["category", "id"], "left_anti")
    pairs = (others.withColumnRenamed("category", "category_a").join(others.withColumnRenamed("category", "category_b"), "id")
             .filter("category_a < category_b").groupBy("category_a", "category_b").agg(F.count("*").alias("common")))
    for side in "ab":
        pairs = pairs.join(tops.toDF(f"category_{side}", f"top_{side}", f"products_{side}"), f"category_{side}")
    for side, other in ("ab", "ba"):
        has_top = listed.select(F.col("category").alias(f"category_{other}"), F.col("id").alias(f"top_{side}"),
                                F.lit(1).alias(f"has_{side}"))
        pairs = pairs.join(has_top, [f"category_{other}", f"top_{side}"], "left")
    shared = (F.col("common") + F.coalesce("has_a", F.lit(0))
              + F.when(F.col("top_a") != F.col("top_b"), F.coalesce("has_b", F.lit(0))).otherwise(0))
    return pairs.withColumn("shared", shared).filter("shared >= 2").select(
        "category_a", "category_b", "shared", "products_a", "products_b")
