import os
import statistics

import pytest
from pyspark.sql import functions as F

from aisle.operators.listings import listing_items
from aisle.operators.sequences import running_within_key
from aisle.plans import products
from aisle.sources import tables as T


def _latest_rows(spark, data):
    """Per (category, product) the last observation, computed in plain Python."""
    rows = listing_items(T.listing_captures(spark, data)).filter(F.col("id").isNotNull()).collect()
    last = {}
    for r in rows:
        key = (r["source_category_id"], r["id"])
        order = (r["fetched_at"], r["capture_id"], r["item_pos"])
        if key not in last or order > last[key][0]:
            last[key] = (order, r)
    return rows, {k: v[1] for k, v in last.items()}


def test_price_stats_and_top_sellers_match_plain_python(spark, data_root):
    data = os.path.join(data_root, "odd")
    rows, last = _latest_rows(spark, data)
    known = {}
    for r in sorted((r for r in rows if r["price"] is not None),
                    key=lambda r: (r["fetched_at"], r["capture_id"], r["item_pos"])):
        known[r["source_category_id"], r["id"]] = float(r["price"])
    prices = {}
    for (cat, _), price in known.items():
        prices.setdefault(cat, []).append(price)
    got = {r["source_category_id"]: r for r in products.category_price_stats(spark, data).collect()}
    assert set(got) == set(prices)
    for cat, values in prices.items():
        assert got[cat]["n"] == len(values)
        assert abs(got[cat]["median_price"] - statistics.median(values)) < 1e-6
        assert abs(got[cat]["avg_price"] - statistics.fmean(values)) < 1e-3
    top = {}
    for (cat, pid), r in last.items():
        if r["quantity_sold"] is not None:
            top.setdefault(cat, []).append((-r["quantity_sold"], pid))
    want = sorted((cat, i + 1, pid) for cat, v in top.items() for i, (_, pid) in enumerate(sorted(v)[:10]))
    got_top = sorted((r["source_category_id"], r["rank"], r["id"])
                     for r in products.top_sellers_per_leaf(spark, data).collect())
    assert got_top == want


def test_price_history_matches_a_sequential_scan(spark, data_root):
    data = os.path.join(data_root, "odd")
    rows, _ = _latest_rows(spark, data)
    seq = {}
    for r in rows:
        if r["price"] is not None:
            seq.setdefault(r["id"], []).append(((r["fetched_at"], r["capture_id"], r["item_pos"]), r["price"]))
    want = set()
    for pid, obs in seq.items():
        prev = None
        for i, (order, price) in enumerate(sorted(obs)):
            if i == 0 or price != prev:
                want.add((pid, order[1], order[2], price, prev if i else None))
            prev = price
    got = {(r["id"], r["capture_id"], r["item_pos"], r["price"], r["previous_price"])
           for r in products.product_price_history(spark, data).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scd2_versions_equal_a_scan_in_time_order(spark, data_root, folder):
    data, versions = os.path.join(data_root, folder), {}
    rows = listing_items(T.listing_captures(spark, data)).filter("id IS NOT NULL").collect()
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["capture_id"], r["item_pos"])):
        own, values = versions.setdefault(r["id"], []), (r["sku"], r["name"], r["price"])
        if not own or own[-1][0] != values:
            own.append((values, r["fetched_at"]))
    want = {(i, n, *values, start, *((own[n][1], False) if n < len(own) else (None, True)))
            for i, own in versions.items() for n, (values, start) in enumerate(own, 1)}
    found = products.product_scd2_history(spark, data).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_running_sums_cross_chunks(spark):
    """Chunks of ten values each, with one key that has most rows."""
    rows = [(1, i, i % 3) for i in range(0, 95, 2)] + [(2, 7, 5)]
    found = running_within_key(spark.createDataFrame(rows, "k long, at long, n long"), "k", ["at"], F.col("n"),
                               F.floor(F.col("at") / 10)).collect()
    wanted = [(k, at, n, sum(m for j, b, m in rows if j == k and b <= at),
               min((b for j, b, _ in rows if j == k and b > at), default=None)) for k, at, n in rows]
    assert sorted(map(tuple, found)) == sorted(wanted)
