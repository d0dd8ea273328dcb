"""Listing captures as typed item rows and per-capture outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.operators.responses import analyze_listings, explode_items

CAPTURE_COLUMNS = ["capture_id", "source_category_id", "page", "fetched_at", "ingested_at",
                   "status"]
OUTCOME_COLUMNS = CAPTURE_COLUMNS + ["outcome", "n_items", "first_bad_pos", "bad_reason",
                                     "snippet"]


def listing_outcomes(captures: DataFrame) -> DataFrame:
    """One row per distinct capture_id with its outcome (no item data).

    Only narrow columns cross the de-duplicating shuffle; the body has
    already been reduced to its outcome and snippet.  Rows of one capture
    are copies, so a whole-row distinct (a hash aggregate) removes them.
    """
    return analyze_listings(captures).select(*OUTCOME_COLUMNS).distinct()


def listing_items(captures: DataFrame, dedupe: bool = True,
                  keep: list[str] | None = None) -> DataFrame:
    """One row per item of every usable listing capture.

    Columns: ``keep`` (default: capture_id, source_category_id, page,
    fetched_at, ingested_at), ``item_pos`` and the twelve staged product
    columns.  Repeated rows of one capture are copies; with ``dedupe`` they
    count once (a shuffle of the typed items, not of the raw bodies).
    Aggregations that are insensitive to exact copies can pass
    ``dedupe=False`` and save that shuffle.
    """
    keep = keep or ["capture_id", "source_category_id", "page", "fetched_at", "ingested_at"]
    items = explode_items(analyze_listings(captures), keep)
    if dedupe:
        # Rows of one capture are copies, so whole-row distinct (a hash
        # aggregate) removes exactly the repeated items.
        items = items.distinct()
    return items


def latest_per(items: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the item row last by (fetched_at, capture_id, item_pos).

    ``max(struct(order..., row))`` is a plain aggregate, so every map task
    reduces its rows per key before the shuffle.
    """
    order = ["fetched_at", "capture_id", "item_pos"]
    rest = [c for c in items.columns if c not in keys and c not in order]
    agg = items.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_last"))
    return agg.select(*keys, *[F.col("_last." + c).alias(c) for c in order + rest])
