"""Keys carried in capture URLs and the request URLs built from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BASE_URL = "https://shop.example"
# Endpoint paths of the shop API: children of a category, and a listing page.
CHILDREN_PATH = "/api/v2/categories?include=children&parent_id="
LISTING_PATH = "/api/personalish/v1/blocks/listings?limit={limit}&category={category}&page={page}"
PAGE_SIZE = 40


def query_param(url: Column, name: str) -> Column:
    """The value of one query-string parameter, or NULL."""
    return F.try_parse_url(url, F.lit("QUERY"), F.lit(name))


def bigint_param(url: Column, name: str) -> Column:
    """A query parameter as BIGINT; NULL when missing or not an integer."""
    return query_param(url, name).try_cast("bigint")


def int_param(url: Column, name: str) -> Column:
    return query_param(url, name).try_cast("int")


def category_id_from_href(href: Column) -> Column:
    """Digits after the first '/c' that is followed by a digit, as BIGINT.

    Case-sensitive and unanchored; leading zeros vanish; no match or more than
    64 bits gives NULL.
    """
    return F.regexp_extract(href, r"/c([0-9]+)", 1).try_cast("bigint")


def children_url(category_id: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    return F.concat(F.lit(base_url + CHILDREN_PATH), category_id.cast("string"))


def listing_url(category_id: Column, page: int = 1, limit: int = PAGE_SIZE,
                base_url: str = DEFAULT_BASE_URL) -> Column:
    head, tail = LISTING_PATH.format(limit=limit, category="\0", page=page).split("\0")
    return F.concat(F.lit(base_url + head), category_id.cast("string"), F.lit(tail))
