"""Item-level aggregates compared with brute-force Python over the flattened items."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from aisle.operators.listings import listing_items
from aisle.plans import products, upserts
from aisle.sources import tables as T

FIELDS = ["id", "sku", "name", "price", "original_price", "discount_rate", "rating_average",
          "review_count", "quantity_sold", "thumbnail_url", "url_path", "category_id"]


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def items(spark, data):
    return listing_items(T.listing_captures(spark, data)).collect()


def _order(r):
    return (r["fetched_at"], r["capture_id"], r["item_pos"])


def crawl_param(url, name):
    from urllib.parse import parse_qs, urlsplit
    v = parse_qs(urlsplit(url).query).get(name)
    try:
        return int(v[0]) if v else None
    except ValueError:
        return None


def test_velocity_and_first_days(spark, data, items):
    obs = {}
    for r in items:
        if r["id"] is not None and r["quantity_sold"] is not None:
            obs.setdefault(r["id"], []).append(r)
    want = {}
    for pid, rows in obs.items():
        a, b = min(rows, key=_order), max(rows, key=_order)
        if a["fetched_at"] != b["fetched_at"]:
            days = (b["fetched_at"] - a["fetched_at"]) / dt.timedelta(days=1)
            want[pid] = (b["quantity_sold"] - a["quantity_sold"]) / days
    got = {r["id"]: r["per_day"] for r in products.sales_velocity(spark, data).collect()}
    assert set(got) == set(want) and all(abs(got[k] - want[k]) < 1e-6 for k in want)
    first = {}
    for r in items:
        if r["id"] is not None:
            first[r["id"]] = min(first.get(r["id"], r["fetched_at"]), r["fetched_at"])
    per_day = {}
    for ts in first.values():
        per_day[ts.date()] = per_day.get(ts.date(), 0) + 1
    assert {r["day"]: r["new_products"] for r in products.new_products_per_day(spark, data).collect()} == per_day


def test_drift_many_categories_and_discounts(spark, data, items):
    drift = {}
    for r in items:
        if r["id"] is not None and r["category_id"] != (
                None if r["source_category_id"] is None else str(r["source_category_id"])):
            key = (r["id"], r["source_category_id"], r["category_id"])
            drift[key] = drift.get(key, 0) + 1
    assert {tuple(r[:3]): r[3] for r in products.category_drift(spark, data).collect()} == drift
    cats = {}
    for r in items:
        if r["id"] is not None and r["source_category_id"] is not None:
            cats.setdefault(r["id"], set()).add(r["source_category_id"])
    want = {pid: sorted(c) for pid, c in cats.items() if len(c) >= 2}
    assert {r["id"]: list(r["categories"]) for r in
            products.products_in_many_categories(spark, data).collect()} == want
    bad = set()
    for r in items:
        if None not in (r["price"], r["original_price"], r["discount_rate"]) and r["original_price"] > 0:
            exp = int((Decimal(100) * (1 - r["price"] / r["original_price"])).quantize(
                Decimal(1), rounding=ROUND_HALF_UP))
            if abs(r["discount_rate"] - exp) > 1:
                bad.add((r["capture_id"], r["item_pos"], exp))
    assert {(r["capture_id"], r["item_pos"], r["expected"])
            for r in products.discount_consistency(spark, data).collect()} == bad


def test_stored_product_comparisons(spark, data, items):
    stored = {r["id"]: r for r in T.stored_products(spark, data).collect()}
    ref = T.listing_captures(spark, data).agg(F.max("fetched_at")).first()[0]
    last_seen = {}
    for r in items:
        if r["id"] is not None:
            last_seen[r["id"]] = max(last_seen.get(r["id"], r["fetched_at"]), r["fetched_at"])
    stale = {pid: last_seen.get(pid) for pid in stored
             if last_seen.get(pid) is None or last_seen[pid] < ref - dt.timedelta(days=30)}
    assert {r["id"]: r["last_seen_at"] for r in products.stale_stored_products(spark, data).collect()} == stale
    latest = {}
    for r in items:
        if r["id"] is not None and r["price"] is not None:
            if r["id"] not in latest or _order(r) > _order(latest[r["id"]]):
                latest[r["id"]] = r
    changed = {pid for pid, s in stored.items() if pid in latest and latest[pid]["price"] != s["price"]}
    got = {r["id"]: r for r in products.price_change_vs_stored(spark, data).collect()}
    assert set(got) == changed
    for pid in changed:
        sp, lp = stored[pid]["price"], latest[pid]["price"]
        if sp != 0:
            assert abs(got[pid]["change_ratio"] - float((lp - sp) / sp)) < 1e-9


def _valid(r):
    return None not in (r["id"], r["sku"], r["name"], r["price"])


def _as_row(r):
    row = {f: r[f] for f in FIELDS}
    try:
        row["category_id"] = int(row["category_id"]) if row["category_id"] not in (None, "") else None
    except ValueError:
        row["category_id"] = None
    return tuple(row[f] for f in FIELDS)


def test_upsert_and_incremental_loads(spark, data, items):
    stored = {r["id"]: tuple(r) for r in T.stored_products(spark, data).collect()}
    latest = {}
    for r in items:
        if _valid(r) and (r["id"] not in latest or _order(r) > _order(latest[r["id"]])):
            latest[r["id"]] = r
    want = dict(stored)
    want.update({pid: _as_row(r) for pid, r in latest.items()})
    got = {r["id"]: tuple(r)[:12] for r in upserts.merge_products_upsert(spark, data).collect()}
    assert got == want
    caps = listing_items(T.listing_captures(spark, data),
                         keep=["capture_id", "ingested_at"]).collect()
    first = {}
    for r in caps:
        key = (r["ingested_at"], r["capture_id"], r["item_pos"])
        if _valid(r) and (r["id"] not in first or key < first[r["id"]][0]):
            first[r["id"]] = (key, r)
    inc = dict(stored)
    inc.update({pid: _as_row(r) for pid, (_, r) in first.items() if pid not in stored})
    assert {r["id"]: tuple(r) for r in upserts.incremental_products_load(spark, data).collect()} == inc
