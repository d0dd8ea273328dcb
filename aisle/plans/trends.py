"""How listings, prices and sales move over time.

Products and categories are observed again and again, and what matters is how
one observation differs from those before it.  A category or product may hold
a large share of all observations, so sequences are cut into chunks
(``aisle.operators.sequences``) or reduced to one row a week before they are
put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aisle.operators.files import write_table
from aisle.operators.listings import listing_items
from aisle.operators.loading import scan_product_folder
from aisle.operators.sequences import earlier_greatest, running_within_key, runs_of_places
from aisle.plans.listings import utc_date
from aisle.session import work_path
from aisle.sources import tables as T


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_items(T.listing_captures(spark, data_dir), dedupe=False)


def _written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared work folder once, for jobs that read it several times."""
    path = work_path(frame.sparkSession, name)
    write_table(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def week_of(moment: Column) -> Column:
    """The date of the Monday on or before ``moment`` (UTC)."""
    return F.trunc(utc_date(moment), "week")


def first_page_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each product entered and left its category's first listing page.

    A stay is a longest run of successive usable captures of the page that all
    list the product.  ``left_at`` is the time of the first capture without it.
    Captures that failed or had no items don't count.
    """
    seen = _written(_items(spark, data_dir).filter((F.col("page") == 1) & F.col("source_category_id").isNotNull())
                    .groupBy("source_category_id", "fetched_at", "capture_id", "id")
                    .agg(F.min("item_pos").cast("int").alias("pos")), "first_page")
    pages = seen.select("source_category_id", "fetched_at", "capture_id").distinct()
    numbered = running_within_key(pages, "source_category_id", ["fetched_at", "capture_id"], F.lit(1))
    places = seen.filter("id is not null").join(
        numbered.select("source_category_id", "capture_id", F.col("running").alias("place"), "following"),
        ["source_category_id", "capture_id"])
    stays = runs_of_places(
        places, ["source_category_id", "id"], "place",
        [F.min("fetched_at").alias("entered_at"), F.max(F.struct("place", "fetched_at", "following")).alias("end"),
         F.min("pos").alias("best_pos")],
        [F.min("entered_at").alias("entered_at"), F.max("end").alias("end"), F.min("best_pos").alias("best_pos")])
    return stays.select(
        "source_category_id", "id", F.col("run").alias("stay"), "entered_at",
        F.col("end.fetched_at").alias("last_seen_at"), F.col("end.following").alias("left_at"),
        (F.col("last_place") - F.col("first_place") + 1).alias("captures"), "best_pos")


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A weekly chained price index per category, 100 in its first week.

    Each week's step is the geometric mean of the price changes of all products
    that had a price the week before.  A product without a new observation
    keeps its price, which adds nothing to the logarithm of that mean; so only
    observed weeks are read, and the weeks between are filled in per category.
    """
    observed = _items(spark, data_dir).filter(
        F.col("source_category_id").isNotNull() & F.col("id").isNotNull() & (F.col("price") > 0))
    last = F.max(F.struct("fetched_at", "capture_id", "item_pos", "price")).alias("last")
    weekly = _written(observed.groupBy("source_category_id", "id", week_of(F.col("fetched_at")).alias("week")).agg(last)
                      .select("source_category_id", "id", "week", F.col("last.price").cast("double").alias("price")),
                      "weekly_prices")
    previous = F.lag("price").over(Window.partitionBy("source_category_id", "id").orderBy("week"))
    steps = (weekly.withColumn("previous", previous).groupBy("source_category_id", "week")
             .agg(F.count_if(F.col("previous").isNull()).alias("entered"),
                  F.coalesce(F.sum(F.ln(F.col("price") / F.col("previous"))), F.lit(0.0)).alias("change")))
    end = weekly.agg(F.max("week")).first()[0]
    weeks = (steps.groupBy("source_category_id").agg(F.min("week").alias("start"))
             .select("source_category_id", F.explode(F.sequence(
                 "start", F.lit(end).cast("date"), F.expr("interval 7 days"))).alias("week")))
    so_far = Window.partitionBy("source_category_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    counted = (weeks.join(steps, ["source_category_id", "week"], "left")
               .withColumn("products", F.sum(F.coalesce("entered", F.lit(0))).over(so_far)))
    before = F.col("products") - F.coalesce("entered", F.lit(0))
    step = F.when(before > 0, F.coalesce("change", F.lit(0.0)) / before).otherwise(0.0)
    return counted.withColumn("step", step).select(
        "source_category_id", "week", "products", (100 * F.exp(F.sum("step").over(so_far))).alias("index_value"))


def category_revenue_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and revenue per week and category, from the growth of sold counts.

    Only what exceeds a product's greatest earlier count was sold since, so a
    count that drops and recovers sells nothing, and a product listed in
    several categories counts once.
    """
    sold = _items(spark, data_dir).filter(
        F.col("id").isNotNull() & (F.col("price") > 0) & (F.col("quantity_sold") > 0)).select(
        "id", "fetched_at", "capture_id", "item_pos", "quantity_sold", F.col("price").cast("double").alias("price"),
        F.col("category_id").try_cast("bigint").alias("category_id"))
    grown = earlier_greatest(sold, "id", ["fetched_at", "capture_id", "item_pos"], "quantity_sold")
    units = F.col("quantity_sold").cast("bigint") - F.col("earlier")
    per_product = (grown.withColumn("units", units).filter("units > 0")
                   .groupBy(week_of(F.col("fetched_at")).alias("week"), "category_id", "id")
                   .agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("price")).alias("revenue")))
    return per_product.groupBy("week", "category_id").agg(
        F.count("*").alias("products"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))


def staged_price_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each staged product's price was still current when its file was written.

    Observations and staged rows of a product are put in one order of time, and
    each staged row takes the last observation before it, so no pair is formed.
    At the same moment the staged row comes first.
    """
    files = T.product_files(spark, data_dir)
    staged = (scan_product_folder(files).filter(F.col("id").isNotNull())
              .join(files.select("file_name", "modified_at"), "file_name")
              .select("id", F.col("modified_at").alias("moment"), "file_name", F.col("item_pos").cast("int"), "price"))
    observed = _items(spark, data_dir).filter(F.col("id").isNotNull() & F.col("price").isNotNull()).select(
        "id", F.col("fetched_at").alias("moment"), F.struct("fetched_at", "capture_id", "item_pos", "price").alias("seen"))
    both = staged.unionByName(observed, allowMissingColumns=True).withColumn("is_seen", F.col("seen").isNotNull())
    rows = earlier_greatest(both, "id", ["moment", "is_seen"], "seen").filter(~F.col("is_seen"))
    return rows.select("file_name", "item_pos", "id", "price", F.col("earlier.price").alias("observed_price"),
                       F.col("earlier.fetched_at").alias("observed_at"),
                       (F.col("price") == F.col("earlier.price")).alias("up_to_date"))


def crawl_sessions(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    """The crawl runs behind the captures, cut where nothing was fetched for over ``pause_minutes``.

    A pause of exactly that length doesn't end a session.  Captures are first
    merged into sessions within each day.  What is left is
    one row for each session and day; pieces that midnight cut in two are joined.
    """
    columns = ["capture_id", "fetched_at", "ingested_at", "status"]
    captures = (T.category_captures(spark, data_dir).select(F.lit("category").alias("stage"), *columns)
                .union(T.listing_captures(spark, data_dir).select(F.lit("listing"), *columns))
                .dropDuplicates(["stage", "capture_id"]))
    failed = F.col("status").isNull() | (F.col("status") != 200)
    pieces = (captures.groupBy("stage", utc_date(F.col("fetched_at")).alias("day"), F.session_window("fetched_at", f"{pause_minutes} minutes"))
              .agg(F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at"),
                   F.max("ingested_at").alias("stored_at"), F.count("*").alias("captures"), F.count_if(failed).alias("failed")))
    in_stage = Window.partitionBy("stage").orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_stage))
    starts = F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True)).cast("bigint")
    numbered = pieces.withColumn("starts", starts).withColumn(
        "session", F.sum("starts").over(in_stage.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("stage", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.max("stored_at").alias("stored_at"),
        F.sum("captures").alias("captures"), F.sum("failed").alias("failed"))
