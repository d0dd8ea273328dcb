"""Classify captured API responses and unnest their lists.

Two endpoints are captured:

* the children endpoint, ``{"data": [child, ...]}``, one response per parent
  category (``parent_key`` from the URL parameter ``parent_id``);
* the listing endpoint, ``{"data": [item, ...]}`` or
  ``{"block": {"data": [item, ...]}}``, one response per category and page.

Every function here is a narrow projection (no shuffle): the body is parsed
once per row into a variant, classified, and reduced to typed columns.
Outcome codes, first match wins:

  no_response   status is NULL (network failure)
  http_status   status other than 200
  bad_json      body is not one JSON value
  not_object    body is JSON but not an object
  not_list      the list is not a list
  empty         (listings) the chosen list is empty
  bad_item      an element cannot be used
  ok            usable
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.functions import json_values as J
from aisle.functions.urls import bigint_param, int_param

SNIPPET_CHARS = 200

CHILD_KEYS = ["id", "name", "parent_id", "is_leaf", "url_path"]
ITEM_KEYS = ["id", "sku", "name", "price", "original_price", "discount_rate",
             "rating_average", "review_count", "quantity_sold", "thumbnail_url",
             "url_path", "primary_category_path"]

OK = "ok"


def snippet(body: Column) -> Column:
    """The first characters of a body, for reject logs."""
    return F.substring(body, 1, SNIPPET_CHARS)


def _status_outcome(doc: Column, top: Column) -> Column:
    return (F.when(F.col("status").isNull(), F.lit("no_response"))
            .when(F.col("status") != 200, F.lit("http_status"))
            .when(doc.isNull(), F.lit("bad_json"))
            .when(top.isNull(), F.lit("not_object")))


def _parsed(captures: DataFrame) -> DataFrame:
    return J.with_parsed(captures, "body", "_doc", when=F.col("status") == 200)


# --------------------------------------------------------------------------
# children responses


def _child_row(e: Column) -> Column:
    """Typed child node from a variant element (absent leaf flag is false)."""
    f = J.object_fields(e, CHILD_KEYS)
    leaf = F.when(f["is_leaf"].isNull(), F.lit(False)).otherwise(
        F.try_variant_get(f["is_leaf"], "$", "boolean"))
    return F.struct(
        J.as_integral(f["id"]).alias("id"),
        J.as_string(f["name"]).alias("name"),
        J.as_integral(f["parent_id"]).alias("parent_id"),
        leaf.alias("is_leaf"),
        J.as_string(f["url_path"]).alias("url_path"),
        # The crawl itself stops on an element that is not an object or lacks
        # the id or name key ...
        (f.isNull() | f["id"].isNull() | f["name"].isNull()).alias("breaks_crawl"),
        # ... while a clean row also needs a 64-bit id, a number or its digits, and a non-null name.
        (f.isNull() | ~(J.is_integer(f["id"]) | J.is_digits(f["id"])) | J.as_integral(f["id"]).isNull() | f["name"].isNull()
         | J.is_json_null(f["name"])).alias("unusable"),
    )


def analyze_children(captures: DataFrame) -> DataFrame:
    """One row per capture row with ``parent_key``, ``outcome`` and typed ``children``.

    ``children`` is ARRAY<STRUCT<id, name, parent_id, is_leaf, url_path,
    breaks_crawl, unusable>> in response order, NULL when the response has no
    usable list.  An absent ``data`` key means no children.  ``breaks_crawl``
    is true when the crawl would stop on this response: its ``data`` is not a
    list or an element lacks an id or name.
    """
    df = _parsed(captures)
    df = df.withColumn("_top", J.object_fields(F.col("_doc"), ["data"]))
    df = df.withColumn("_arr", J.as_array(F.col("_top.data")))
    top, data, arr = F.col("_top"), F.col("_top.data"), F.col("_arr")
    df = df.withColumn("_children", F.when(data.isNull() & top.isNotNull(), F.array()).otherwise(
        F.transform(arr, _child_row)))
    children = F.col("_children")
    outcome = (_status_outcome(F.col("_doc"), top)
               .when(data.isNotNull() & arr.isNull(), F.lit("not_list"))
               .when(F.exists(children, lambda c: c["unusable"]), F.lit("bad_item"))
               .otherwise(F.lit(OK)))
    breaks = (F.col("status") == 200) & top.isNotNull() & (
        (data.isNotNull() & arr.isNull()) | F.exists(children, lambda c: c["breaks_crawl"]))
    return (df
            .withColumn("parent_key", bigint_param(F.col("url"), "parent_id"))
            .withColumn("outcome", outcome)
            .withColumn("breaks_crawl", F.coalesce(breaks, F.lit(False)))
            .withColumn("children", F.when(F.col("outcome").isin(OK, "bad_item"), children))
            .drop("_doc", "_top", "_arr", "_children")
            .transform(lambda d: J.pin_columns(d, ["outcome", "breaks_crawl", "children"])))


# --------------------------------------------------------------------------
# listing responses


def _with_item_list(df: DataFrame) -> DataFrame:
    """Add ``_top`` (NULL unless the body is an object) and ``_items``.

    ``data`` wins when it is a list, even an empty one; otherwise
    ``block.data`` when that is a list; otherwise there is no list (NULL).
    """
    df = df.withColumn("_top", J.object_fields(F.col("_doc"), ["data", "block"]))
    data_list = J.as_array(F.col("_top.data"))
    block_list = J.as_array(J.get(F.col("_top.block"), "$.data"))
    items = F.coalesce(data_list, block_list)
    return df.withColumn("_items", F.when(F.col("_top").isNotNull(), items))


def item_problem(item: Column) -> Column:
    """Why one listing item cannot be flattened, or NULL.

    ``not_object``: the item is not an object.  ``bad_quantity_sold``: its
    quantity_sold is truthy but not an object (a non-empty string, a non-zero
    number, true, a non-empty list).  ``bad_category_path``: a present
    primary_category_path that is null or not a string.
    """
    f = J.object_fields(item, ["quantity_sold", "primary_category_path"])
    q = f["quantity_sold"]
    p = f["primary_category_path"]
    q_bad = q.isNotNull() & ~J.is_object(q) & J.is_truthy(q)
    p_bad = p.isNotNull() & (J.kind(p) != "STRING")
    return (F.when(f.isNull(), F.lit("not_object"))
            .when(q_bad, F.lit("bad_quantity_sold"))
            .when(p_bad, F.lit("bad_category_path")))


def analyze_listings(captures: DataFrame) -> DataFrame:
    """One row per capture row with the listing's outcome and its raw item list.

    Adds ``source_category_id``, ``page``, ``outcome``, ``n_items`` (length of
    the chosen list, NULL when there is none), ``first_bad_pos`` and
    ``bad_reason`` (the first item that poisons the listing), ``snippet`` and
    ``items_v`` (ARRAY<VARIANT>; NULL unless the listing is usable or
    poisoned).  A listing with one unusable item is dropped whole.
    """
    df = _with_item_list(_parsed(captures))
    items = F.col("_items")
    df = df.withColumn("_problems", F.filter(
        F.transform(items, lambda x, i: F.struct(i.alias("pos"), item_problem(x).alias("reason"))),
        lambda s: s["reason"].isNotNull()))
    first_bad = F.get(F.col("_problems"), 0)
    outcome = (_status_outcome(F.col("_doc"), F.col("_top"))
               .when(items.isNull(), F.lit("not_list"))
               .when(F.size(items) == 0, F.lit("empty"))
               .when(first_bad.isNotNull(), F.lit("bad_item"))
               .otherwise(F.lit(OK)))
    return (df
            .withColumn("source_category_id", bigint_param(F.col("url"), "category"))
            .withColumn("page", int_param(F.col("url"), "page"))
            .withColumn("outcome", outcome)
            .withColumn("n_items", F.when(items.isNotNull(), F.size(items)))
            .withColumn("first_bad_pos", first_bad["pos"])
            .withColumn("bad_reason", first_bad["reason"])
            .withColumn("snippet", snippet(F.col("body")))
            .withColumn("items_v", F.when(F.col("outcome").isin(OK, "bad_item"), items))
            .drop("_doc", "_top", "_items", "_problems")
            .transform(lambda d: J.pin_columns(
                d, ["outcome", "n_items", "first_bad_pos", "bad_reason", "items_v"])))


def quantity_sold(q: Column) -> Column:
    """Sold count: ``quantity_sold.value``; 0 when quantity_sold is absent or
    falsy or has no ``value`` key; NULL when ``value`` is a JSON null."""
    obj = J.object_fields(q, ["value"])
    return (F.when(q.isNull() | obj.isNull() | obj["value"].isNull(), F.lit(0))
            .otherwise(J.as_integral(obj["value"], "int")))


def category_from_path(p: Column) -> Column:
    """Text after the last '/' of primary_category_path; '' when absent."""
    return F.when(p.isNull(), F.lit("")).otherwise(
        F.substring_index(F.try_variant_get(p, "$", "string"), "/", -1))


def typed_item_columns(item: Column) -> list[Column]:
    """The twelve staged product columns of one listing item variant."""
    f = J.object_fields(item, ITEM_KEYS)
    return [
        J.as_integral(f["id"]).alias("id"),
        J.as_string(f["sku"]).alias("sku"),
        J.as_string(f["name"]).alias("name"),
        J.as_decimal(f["price"]).alias("price"),
        J.as_decimal(f["original_price"]).alias("original_price"),
        J.as_decimal(f["discount_rate"]).alias("discount_rate"),
        J.as_decimal(f["rating_average"]).alias("rating_average"),
        J.as_integral(f["review_count"], "int").alias("review_count"),
        quantity_sold(f["quantity_sold"]).alias("quantity_sold"),
        J.as_string(f["thumbnail_url"]).alias("thumbnail_url"),
        J.as_string(f["url_path"]).alias("url_path"),
        category_from_path(f["primary_category_path"]).alias("category_id"),
    ]


def explode_items(listings: DataFrame, keep: list[str]) -> DataFrame:
    """One row per item of every usable listing (outcome ``ok``).

    ``keep`` names the listing columns carried onto each item row; the item
    columns are ``item_pos`` and the twelve staged product columns.
    """
    exploded = (listings.filter(F.col("outcome") == OK)
                .select(*keep, F.posexplode("items_v").alias("item_pos", "_item")))
    return exploded.select(*keep, "item_pos", *typed_item_columns(F.col("_item")))
