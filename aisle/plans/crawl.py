"""Crawl jobs: home-page links, the category tree, leaf selection and listings.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the captured input
tables as Parquet (see ``aisle.sources.tables``).  Jobs that write outputs
put them in a new folder below the shared work area named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.functions import json_values as J
from aisle.functions.urls import children_url, listing_url
from aisle.operators import files, links, taxonomy
from aisle.operators.commits import commit, committed
from aisle.operators.responses import OK, analyze_children, analyze_listings, explode_items
from aisle.operators.selection import (chosen_category_captures, first_per_key,
                                       keyed_category_captures, keyed_listing_captures)
from aisle.schemas import PRODUCT_COLUMNS
from aisle.session import configure, run_folder, work_path
from aisle.sources import tables as T

DEFAULT_LEAF_LIMIT = 10

# Reference result of select_capture_per_key in DuckDB SQL over the input tables.
SELECT_CAPTURE_PER_KEY_SQL = """
WITH keyed AS (
    SELECT 'category' AS kind,
           TRY_CAST(regexp_extract(url, '[?&]parent_id=([^&#]*)', 1) AS BIGINT) AS key_id,
           CAST(NULL AS INTEGER) AS page, capture_id, status, fetched_at
    FROM category_captures
    UNION ALL
    SELECT 'listing',
           TRY_CAST(regexp_extract(url, '[?&]category=([^&#]*)', 1) AS BIGINT),
           TRY_CAST(regexp_extract(url, '[?&]page=([^&#]*)', 1) AS INTEGER),
           capture_id, status, fetched_at
    FROM listing_captures
), captures AS (
    SELECT DISTINCT kind, key_id, page, capture_id, status, fetched_at
    FROM keyed
    WHERE key_id IS NOT NULL AND (kind = 'category' OR page IS NOT NULL)
)
SELECT kind, key_id, page,
       min(capture_id) AS capture_id,
       first(status ORDER BY capture_id) AS status,
       first(fetched_at ORDER BY capture_id) AS fetched_at,
       CAST(count(*) AS INTEGER) AS captures,
       CAST(count(*) FILTER (WHERE status IS NULL OR status <> 200) AS INTEGER) AS failed
FROM captures
GROUP BY kind, key_id, page
"""

REFETCH_FAILED_CAPTURES_SQL = """
WITH keyed AS (
    SELECT 'category' AS kind,
           TRY_CAST(regexp_extract(url, '[?&]parent_id=([^&#]*)', 1) AS BIGINT) AS key_id,
           CAST(NULL AS INTEGER) AS page, capture_id, status, body
    FROM category_captures
    UNION ALL
    SELECT 'listing',
           TRY_CAST(regexp_extract(url, '[?&]category=([^&#]*)', 1) AS BIGINT),
           TRY_CAST(regexp_extract(url, '[?&]page=([^&#]*)', 1) AS INTEGER),
           capture_id, status, body
    FROM listing_captures
), captures AS (
    SELECT DISTINCT kind, key_id, page, capture_id, status, body
    FROM keyed
    WHERE key_id IS NOT NULL AND (kind = 'category' OR page IS NOT NULL)
), per_key AS (
    SELECT kind, key_id, page,
           min(capture_id) AS failed_capture_id,
           first(status ORDER BY capture_id) AS first_status,
           min(capture_id) FILTER (WHERE status = 200 AND CASE WHEN json_valid(body)
                                   THEN json_type(body) END = 'OBJECT') AS later_ok_capture_id
    FROM captures
    GROUP BY kind, key_id, page
)
SELECT kind, key_id, page, failed_capture_id, later_ok_capture_id
FROM per_key
WHERE first_status IS NULL OR first_status <> 200
"""

# ---------------------------------------------------------------- home pages

def extract_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every <a href> of every home page with the category id it names."""
    return links.extract_links(T.home_pages(spark, data_dir))


def root_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category ids linked from any home page: the crawl's roots."""
    return links.root_ids(T.home_pages(spark, data_dir))


def home_page_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home page: status, links, category links, distinct categories."""
    return links.page_link_report(T.home_pages(spark, data_dir))


# ---------------------------------------------------------------- children

def parse_category_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed child rows of the chosen, fully usable children response per parent."""
    chosen = analyze_children(chosen_category_captures(T.category_captures(spark, data_dir)))
    return (chosen.filter(F.col("outcome") == OK)
            .select("parent_key", "capture_id", F.posexplode("children").alias("pos", "c"))
            .select("parent_key", "pos", "capture_id", "c.id", "c.name", "c.parent_id",
                    "c.is_leaf", "c.url_path"))


def _keyed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both capture tables keyed by request: kind, key_id, page (narrow)."""
    cols = ["capture_id", "status", "fetched_at"]
    cat = (keyed_category_captures(T.category_captures(spark, data_dir))
           .select(F.lit("category").alias("kind"), F.col("parent_key").alias("key_id"),
                   F.lit(None).cast("int").alias("page"), *cols)
           .filter(F.col("key_id").isNotNull()))
    lst = (keyed_listing_captures(T.listing_captures(spark, data_dir))
           .select(F.lit("listing").alias("kind"), F.col("source_category_id").alias("key_id"),
                   "page", *cols)
           .filter(F.col("key_id").isNotNull() & F.col("page").isNotNull()))
    return cat.unionByName(lst)


def select_capture_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested key: the capture that counts and how often it was captured.

    Two pre-aggregated shuffles of narrow rows: first per (key, capture_id),
    which removes copies and spreads a hot key over many tasks, then per key.
    """
    keys = ["kind", "key_id", "page"]
    failed = F.col("status").isNull() | (F.col("status") != 200)
    per_capture = (_keyed_requests(spark, data_dir)
                   .groupBy(*keys, "capture_id")
                   .agg(F.first("status").alias("status"), F.first("fetched_at").alias("fetched_at")))
    per_key = per_capture.groupBy(*keys).agg(
        F.min(F.struct("capture_id", "status", "fetched_at")).alias("c"),
        F.count(F.lit(1)).cast("int").alias("captures"),
        F.count_if(failed).cast("int").alias("failed"))
    return per_key.select(*keys, "c.capture_id", "c.status", "c.fetched_at", "captures", "failed")


def refetch_failed_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose chosen capture failed, with the first later usable capture."""
    keys = ["kind", "key_id", "page"]
    cat = (keyed_category_captures(T.category_captures(spark, data_dir))
           .select(F.lit("category").alias("kind"), F.col("parent_key").alias("key_id"),
                   F.lit(None).cast("int").alias("page"), "capture_id", "status", "body")
           .filter(F.col("key_id").isNotNull()))
    lst = (keyed_listing_captures(T.listing_captures(spark, data_dir))
           .select(F.lit("listing").alias("kind"), F.col("source_category_id").alias("key_id"),
                   "page", "capture_id", "status", "body")
           .filter(F.col("key_id").isNotNull() & F.col("page").isNotNull()))
    parsed = J.with_parsed(cat.unionByName(lst), "body", "_doc", when=F.col("status") == 200)
    usable = F.col("_doc").isNotNull() & J.object_fields(F.col("_doc"), ["data"]).isNotNull()
    flagged = J.pin_columns(parsed.withColumn("_usable", usable).drop("body", "_doc"),
                            ["_usable"])
    per_key = flagged.groupBy(*keys).agg(
        F.min(F.struct("capture_id", "status")).alias("first"),
        F.min(F.when(F.col("_usable"), F.col("capture_id"))).alias("later_ok_capture_id"))
    failed = F.col("first.status").isNull() | (F.col("first.status") != 200)
    return per_key.filter(failed).select(
        *keys, F.col("first.capture_id").alias("failed_capture_id"), "later_ok_capture_id")


# ---------------------------------------------------------------- finished runs

def _record_run(spark: SparkSession, parent: str | None, job: str, output: str) -> None:
    """Note in ``parent`` that a run of ``job`` finished; runs without a parent folder aren't followed."""
    if parent is not None:
        commit(spark, os.path.join(parent, f"_{job}"), f"{time.time_ns():020d}", output, {})


def _recorded_runs(spark: SparkSession, parent: str, job: str) -> list[str]:
    """Outputs of the finished runs of ``job`` in ``parent``, oldest first."""
    return [path for _, path in sorted(committed(spark, os.path.join(parent, f"_{job}")).items())]


# ---------------------------------------------------------------- taxonomy

def taxonomy_nodes(spark: SparkSession, data_dir: str, on_break: str = "fail") -> DataFrame:
    """The category forest built from the captures (not written)."""
    configure(spark)
    return taxonomy.build_taxonomy(spark, T.home_pages(spark, data_dir),
                                   T.category_captures(spark, data_dir), on_break=on_break)


def crawl_rejects(nodes: DataFrame, category_captures: DataFrame) -> DataFrame:
    """Children responses the crawl wanted but could not use, with reasons."""
    wanted = (nodes.filter(~taxonomy.is_leaf_row() & F.col("id").isNotNull())
              .select(F.col("id").alias("parent_key")).distinct())
    chosen = analyze_children(chosen_category_captures(category_captures))
    joined = wanted.join(chosen, "parent_key", "left")
    return (joined.filter(F.col("outcome").isNull() | ~F.col("outcome").isin(OK))
            .select(F.lit("category").alias("stage"), "capture_id",
                    F.col("parent_key").alias("key_id"),
                    F.coalesce(F.col("outcome"), F.lit("no_response")).alias("reason"),
                    "status", F.substring("body", 1, 200).alias("snippet")))


def build_taxonomy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the forest and write it as a new taxonomy snapshot, with rejects and counts.

    Each run writes a new folder (below ``out_dir`` when given); the newest
    snapshot supersedes older ones without deleting them, and
    ``current_taxonomy`` reads it.  Returns the snapshot as written: ord, id,
    name, parent_id, level, is_leaf, url_path.
    """
    parent, out_dir = out_dir, run_folder(spark, "build_taxonomy", out_dir)
    nodes = taxonomy_nodes(spark, data_dir)
    snapshot = os.path.join(out_dir, "taxonomy")
    files.write_taxonomy_snapshot(nodes, snapshot)
    written = files.read_taxonomy_snapshot_dir(spark, snapshot)
    files.write_table(crawl_rejects(written, T.category_captures(spark, data_dir)),
                      os.path.join(out_dir, "rejects"))
    counts = taxonomy.run_counts(written).first()
    files.write_counts(spark, os.path.join(out_dir, "counts"), counts.asDict())
    _record_run(spark, parent, "build_taxonomy", snapshot)
    return written


def current_taxonomy(spark: SparkSession, out_dir: str) -> DataFrame:
    """The snapshot of the last finished ``build_taxonomy`` run below ``out_dir``."""
    return files.read_taxonomy_snapshot_dir(spark, _recorded_runs(spark, out_dir, "build_taxonomy")[-1])


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes and leaves of the forest, duplicates included."""
    return taxonomy.run_counts(taxonomy_nodes(spark, data_dir))


def first_n_leaves(spark: SparkSession, data_dir: str, n: int | None = DEFAULT_LEAF_LIMIT) -> DataFrame:
    """The first ``n`` leaves in crawl order (the default size of a product crawl)."""
    return taxonomy.first_n_leaves(taxonomy_nodes(spark, data_dir), n)


def linked_non_root_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked root ids that a children response also lists below a parent."""
    roots = root_category_ids(spark, data_dir)
    children = parse_category_children(spark, data_dir).select("id", "parent_key").distinct()
    return (roots.join(children, "id")
            .groupBy("id").agg(F.array_sort(F.collect_list("parent_key")).alias("parents")))


def missing_capture_requests(spark: SparkSession, data_dir: str,
                             base_url: str = "https://shop.example") -> DataFrame:
    """Request URLs for nodes and leaves whose responses were never captured."""
    nodes = taxonomy_nodes(spark, data_dir).filter(F.col("id").isNotNull())
    inner = nodes.filter(~taxonomy.is_leaf_row()).select("id").distinct()
    leaves = nodes.filter(taxonomy.is_leaf_row()).select("id").distinct()
    cat_keys = (keyed_category_captures(T.category_captures(spark, data_dir))
                .select(F.col("parent_key").alias("id")))
    page1 = (keyed_listing_captures(T.listing_captures(spark, data_dir))
             .filter(F.col("page") == 1).select(F.col("source_category_id").alias("id")))
    want_children = inner.join(cat_keys, "id", "left_anti").select(
        F.lit("category").alias("kind"), F.col("id").alias("key_id"),
        children_url(F.col("id"), base_url).alias("url"))
    want_listing = leaves.join(page1, "id", "left_anti").select(
        F.lit("listing").alias("kind"), F.col("id").alias("key_id"),
        listing_url(F.col("id"), 1, base_url=base_url).alias("url"))
    return want_children.unionByName(want_listing)


# ---------------------------------------------------------------- leaf listings

def leaf_listing_responses(nodes: DataFrame, listing_captures: DataFrame) -> DataFrame:
    """Per distinct leaf id: its chosen page-1 listing capture, analysed.

    Leaves without a capture are kept with NULL capture columns.  The choice
    reads urls and ids only and is written down, one small row per leaf;
    knowing its size, Spark fetches the chosen bodies without shuffling others.
    """
    spark = nodes.sparkSession
    page1 = (keyed_listing_captures(listing_captures)
             .filter((F.col("page") == 1) & F.col("source_category_id").isNotNull()).drop("page"))
    first = page1.groupBy(F.col("source_category_id").alias("leaf_id")).agg(
        F.min(F.struct("capture_id")).alias("_first"))
    path = work_path(spark, "leaf_listings")
    (taxonomy.leaf_ids(nodes).withColumnRenamed("id", "leaf_id").join(first, "leaf_id", "left")
     .select("leaf_id", F.col("_first.capture_id").alias("_first")).write.parquet(path))
    leaves = spark.read.schema("leaf_id bigint, _first bigint").parquet(path)
    chosen = page1.join(leaves, (F.col("source_category_id") == F.col("leaf_id"))
                        & F.col("capture_id").eqNullSafe(F.col("_first")), "left_semi")
    # A capture may be stored more than once.
    analyzed = analyze_listings(first_per_key(chosen, ["source_category_id"], [F.col("capture_id")]))
    return leaves.select("leaf_id").join(analyzed, F.col("leaf_id") == F.col("source_category_id"), "left")


def select_leaf_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leaf: its page-1 capture, the outcome, and the item count when usable."""
    responses = leaf_listing_responses(taxonomy_nodes(spark, data_dir),
                                       T.listing_captures(spark, data_dir))
    return responses.select(
        "leaf_id", "capture_id",
        F.coalesce(F.col("outcome"), F.lit("no_response")).alias("outcome"),
        F.when(F.col("outcome") == OK, F.col("n_items")).cast("int").alias("items"))


def staged_from_responses(responses: DataFrame) -> DataFrame:
    """Staged product rows from analysed leaf responses, by requested category."""
    items = explode_items(responses.withColumn("source_category_id", F.col("leaf_id")),
                          ["source_category_id"])
    return items.select("source_category_id", F.col("item_pos").cast("int"), *PRODUCT_COLUMNS)


def staged_leaf_products(nodes: DataFrame, listing_captures: DataFrame) -> DataFrame:
    """Staged product rows of every leaf's page-1 listing, by requested category."""
    return staged_from_responses(leaf_listing_responses(nodes, listing_captures))


def listing_rejects(responses: DataFrame) -> DataFrame:
    """Leaf listings the crawl skipped, with the reason and a body snippet."""
    return (responses.filter(F.col("outcome").isNull() | (F.col("outcome") != OK))
            .select(F.lit("listing").alias("stage"), "capture_id",
                    F.col("leaf_id").alias("key_id"),
                    F.coalesce(F.col("outcome"), F.lit("no_response")).alias("reason"),
                    "status", "snippet"))


def crawl_leaf_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten page 1 of every leaf's listing into staged product rows.

    Writes this run's staged rows partitioned by requested category into a
    new run folder (categories without rows get no partition); logs skipped
    listings and the leaf count.  Returns the staged rows.  Where runs share
    ``out_dir``, ``current_leaf_products`` reads the newest rows per category.
    """
    parent, out_dir = out_dir, run_folder(spark, "crawl_leaf_products", out_dir)
    nodes = taxonomy_nodes(spark, data_dir)
    # One analysed response per leaf, reused by the staged rows and the log.
    responses = leaf_listing_responses(nodes, T.listing_captures(spark, data_dir)).checkpoint()
    staged = staged_from_responses(responses)
    staged_dir = os.path.join(out_dir, "staged")
    (staged.repartition("source_category_id").write.mode("errorifexists")
     .option("ignoreNullFields", "false").partitionBy("source_category_id").json(staged_dir))
    files.write_table(listing_rejects(responses), os.path.join(out_dir, "rejects"))
    n_leaves = taxonomy.run_counts(nodes).first()["n_leaves"]
    files.write_counts(spark, os.path.join(out_dir, "counts"), {"n_leaves": n_leaves})
    _record_run(spark, parent, "crawl_leaf_products", staged_dir)
    return read_staged(spark, staged_dir)


def read_staged(spark: SparkSession, staged_dir: str) -> DataFrame:
    """The staged product rows that one run wrote."""
    schema = ("item_pos int, id bigint, sku string, name string, price decimal(38,6), "
              "original_price decimal(38,6), discount_rate decimal(38,6), "
              "rating_average decimal(38,6), review_count int, quantity_sold int, "
              "thumbnail_url string, url_path string, category_id string, "
              "source_category_id bigint")
    return (spark.read.schema(schema).json(staged_dir)
            .select("source_category_id", "item_pos", *PRODUCT_COLUMNS))


def current_leaf_products(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per category, the staged rows of the last finished run below ``out_dir`` that had any."""
    runs = [read_staged(spark, path).withColumn("_run", F.lit(number))
            for number, path in enumerate(_recorded_runs(spark, out_dir, "crawl_leaf_products"))]
    rows = reduce(DataFrame.unionByName, runs)
    newest = rows.groupBy("source_category_id").agg(F.max("_run").alias("_run"))
    return rows.join(newest, ["source_category_id", "_run"], "left_semi").drop("_run")
