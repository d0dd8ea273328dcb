"""Schemas of the input tables and of the two target tables."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(38, 6)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, type_, True) for name, type_ in fields])


HOME_PAGES = _schema(("page_id", LongType()), ("url", StringType()),
                     ("fetched_at", TimestampType()), ("status", IntegerType()),
                     ("html", StringType()))

CAPTURES = _schema(("capture_id", LongType()), ("url", StringType()),
                   ("fetched_at", TimestampType()), ("ingested_at", TimestampType()),
                   ("status", IntegerType()), ("body", StringType()))

PRODUCT_FILES = _schema(("file_name", StringType()), ("modified_at", TimestampType()),
                        ("content", StringType()))

TAXONOMY_SNAPSHOTS = _schema(("snapshot_id", LongType()), ("written_at", TimestampType()),
                             ("content", StringType()))

CATEGORY_FEEDS = _schema(("feed_id", LongType()), ("received_at", TimestampType()),
                         ("body", StringType()))

# The category table: one row per category_id, roots at level 1.
DIM_CATEGORY = _schema(("category_id", LongType()), ("name", StringType()),
                       ("level", IntegerType()), ("parent_id", LongType()),
                       ("url_path", StringType()), ("is_leaf", BooleanType()))

# The product table: one row per id; sku, name and price are required.
PRODUCTS = _schema(("id", LongType()), ("sku", StringType()), ("name", StringType()),
                   ("price", MONEY), ("original_price", MONEY), ("discount_rate", MONEY),
                   ("rating_average", MONEY), ("review_count", IntegerType()),
                   ("quantity_sold", IntegerType()), ("thumbnail_url", StringType()),
                   ("url_path", StringType()), ("category_id", LongType()))

# Staged product fields as written per category (category_id still text).
STAGED_PRODUCT_FIELDS = [
    ("id", "bigint"), ("sku", "string"), ("name", "string"), ("price", "decimal(38,6)"),
    ("original_price", "decimal(38,6)"), ("discount_rate", "decimal(38,6)"),
    ("rating_average", "decimal(38,6)"), ("review_count", "int"), ("quantity_sold", "int"),
    ("thumbnail_url", "string"), ("url_path", "string"), ("category_id", "string"),
]
PRODUCT_COLUMNS = [name for name, _ in STAGED_PRODUCT_FIELDS]

# Taxonomy node fields, in the order the crawl writes them.
TAXONOMY_NODE_FIELDS = [("id", "bigint"), ("name", "string"), ("parent_id", "bigint"),
                        ("level", "int"), ("is_leaf", "boolean"), ("url_path", "string")]

INPUT_SCHEMAS = {
    "home_pages": HOME_PAGES,
    "category_captures": CAPTURES,
    "listing_captures": CAPTURES,
    "product_files": PRODUCT_FILES,
    "taxonomy_snapshots": TAXONOMY_SNAPSHOTS,
    "category_feeds": CATEGORY_FEEDS,
    "stored_categories": DIM_CATEGORY,
    "stored_products": PRODUCTS,
}
