"""Home-page links and the root categories they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.functions.html_links import hrefs
from aisle.functions.urls import category_id_from_href


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per <a href> of every page: (page_id, pos, href, category_id).

    ``pos`` is the link's 0-based place in its page; the status is not
    checked and a NULL page yields no rows.
    """
    exploded = pages.select("page_id", F.posexplode(hrefs(F.col("html"))).alias("pos", "href"))
    return exploded.select("page_id", "pos", "href",
                           category_id_from_href(F.col("href")).alias("category_id"))


def root_ids(pages: DataFrame) -> DataFrame:
    """Distinct category ids linked from the pages, whatever their depth."""
    return (extract_links(pages).select(F.col("category_id").alias("id"))
            .filter(F.col("id").isNotNull()).distinct())


def page_link_report(pages: DataFrame) -> DataFrame:
    """Per page: status, links, category links and distinct categories."""
    links = (extract_links(pages).groupBy("page_id")
             .agg(F.count("*").alias("links"),
                  F.count("category_id").alias("category_links"),
                  F.countDistinct("category_id").alias("distinct_categories")))
    return (pages.select("page_id", "status").join(links, "page_id", "left")
            .select("page_id", "status",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
                      for c in ("links", "category_links", "distinct_categories")]))
