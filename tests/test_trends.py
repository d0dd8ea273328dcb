"""Stays, price index and revenue compared with one pass over the sorted observations."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aisle.operators.listings import listing_items
from aisle.operators.sequences import runs_of_places
from aisle.plans import trends
from aisle.sources import tables as T


def observed(spark, data):
    rows = listing_items(T.listing_captures(spark, data)).collect()
    return sorted(rows, key=lambda r: (r["fetched_at"], r["capture_id"], r["item_pos"]))


def monday(moment):
    return (moment - dt.timedelta(days=moment.weekday())).date()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stays_equal_a_scan_of_the_captures(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    pages = defaultdict(dict)
    for r in observed(spark, data):
        if r["page"] == 1 and r["source_category_id"] is not None:
            ids = pages[r["source_category_id"]].setdefault((r["fetched_at"], r["capture_id"]), {})
            if r["id"] is not None:
                ids[r["id"]] = min(r["item_pos"], ids.get(r["id"], r["item_pos"]))
    want = set()
    for category, captures in pages.items():
        open_stays, numbers = {}, defaultdict(int)
        for (moment, _), ids in captures.items():
            for gone in set(open_stays) - set(ids):
                entered, last, count, best = open_stays.pop(gone)
                want.add((category, gone, numbers[gone], entered, last, moment, count, best))
            for product, pos in ids.items():
                if product not in open_stays:
                    numbers[product] += 1
                entered, _, count, best = open_stays.get(product, (moment, None, 0, pos))
                open_stays[product] = entered, moment, count + 1, min(best, pos)
        for product, (entered, last, count, best) in open_stays.items():
            want.add((category, product, numbers[product], entered, last, None, count, best))
    rows = trends.first_page_stays(spark, data).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_runs_across_chunks(spark):
    places = [1, 2, 3, 4, 5, 8, 9, 10, 11, 13]
    rows = spark.createDataFrame([("a", p) for p in places] + [("b", 4)], "key string, place long")
    found = runs_of_places(rows, ["key"], "place", [F.count("*").alias("n")], [F.sum("n").alias("n")], chunk_places=3)
    assert {(r["key"], r["run"], r["first_place"], r["last_place"], r["n"]) for r in found.collect()} == {
        ("a", 1, 1, 5, 5), ("a", 2, 8, 11, 4), ("a", 3, 13, 13, 1), ("b", 1, 4, 4, 1)}


def index_by_carrying_forward(rows):
    weekly, last = defaultdict(dict), None
    for r in rows:
        if r["source_category_id"] is not None and r["id"] is not None and (r["price"] or 0) > 0:
            week = monday(r["fetched_at"])
            weekly[r["source_category_id"]].setdefault(week, {})[r["id"]] = float(r["price"])
            last = max(last or week, week)
    result = {}
    for category, weeks in weekly.items():
        week, value, prices = min(weeks), 100.0, {}
        while week <= last:
            now = prices | weeks.get(week, {})
            if prices:
                value *= math.exp(sum(math.log(now[p] / prices[p]) for p in prices) / len(prices))
            result[category, week] = len(now), value
            week, prices = week + dt.timedelta(days=7), now
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_equals_prices_carried_forward(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    want = index_by_carrying_forward(observed(spark, data))
    got = {(r[0], r[1]): (r[2], r[3]) for r in trends.category_price_index(spark, data).collect()}
    assert set(got) == set(want)
    assert all(got[k][0] == n and math.isclose(got[k][1], value, rel_tol=1e-9) for k, (n, value) in want.items())


def listing(day, items):
    body = ",".join(f'{{"id":{i},"price":{price},"quantity_sold":{{"value":{sold}}},'
                    f'"primary_category_path":"1/{category}"}}' for i, price, sold, category in items)
    return day, '{"data":[' + body + "]}"


def write_listings(spark, folder, captures, category=7):
    """Listing captures of one category, made up for the test, by day of March 2026."""
    rows = [(i, f"https://shop.example/listings?category={category}&page=1", dt.datetime(2026, 3, day, 8),
             dt.datetime(2026, 3, day, 9), 200, body) for i, (day, body) in enumerate(captures, 1)]
    spark.createDataFrame(rows, T.INPUT_SCHEMAS["listing_captures"]).write.parquet(f"{folder}/listing_captures.parquet")
    return str(folder)


def test_index_laws(spark, tmp_path):
    weeks = [(2, [(1, 10, 1, 7)]), (9, [(1, 20, 1, 7), (2, 900, 1, 7)]), (23, [(2, 450, 1, 7)])]
    values = []
    for name, factor in (("plain", 1), ("scaled", 3)):
        folder = tmp_path / name
        data = write_listings(spark, folder, [listing(day, [(i, p * factor, s, c) for i, p, s, c in items]) for day, items in weeks])
        values.append([r["index_value"] for r in trends.category_price_index(spark, data).orderBy("week").collect()])
    # Product 2 is new in the second week; in the fourth, one of two prices halves.
    for found in values:
        assert all(math.isclose(a, b) for a, b in zip(found, [100, 200, 200, 200 * math.sqrt(0.5)], strict=True))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_equals_a_running_maximum(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    most, want = {}, defaultdict(lambda: [set(), 0, 0.0])
    for r in observed(spark, data):
        if r["id"] is None or not (r["price"] or 0) > 0 or not (r["quantity_sold"] or 0) > 0:
            continue
        units = r["quantity_sold"] - most.get(r["id"], r["quantity_sold"])
        most[r["id"]] = max(r["quantity_sold"], most.get(r["id"], 0))
        if units > 0:
            category = int(r["category_id"]) if r["category_id"].strip().isdigit() else None
            row = want[monday(r["fetched_at"]), category]
            row[0].add(r["id"])
            row[1] += units
            row[2] += units * float(r["price"])
    got = {(r[0], r[1]): r for r in trends.category_revenue_weekly(spark, data).collect()}
    assert set(got) == set(want)
    for key, (ids, units, revenue) in want.items():
        assert got[key][2:4] == (len(ids), units) and math.isclose(got[key][4], revenue, rel_tol=1e-9)


def test_count_that_drops_and_recovers_sells_nothing(spark, tmp_path):
    sold = [(2, 50), (3, 10), (4, 50), (5, 53)]
    data = write_listings(spark, tmp_path, [listing(day, [(1, 2, n, 7)]) for day, n in sold])
    assert [tuple(r) for r in trends.category_revenue_weekly(spark, data).collect()] == [(dt.date(2026, 3, 2), 7, 1, 3, 6.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_equal_a_scan_in_time_order(spark, data_root, folder):
    data, want = os.path.join(data_root, folder), set()
    for stage, read in (("category", T.category_captures), ("listing", T.listing_captures)):
        captures = {r["capture_id"]: r for r in read(spark, data).collect()}
        sessions = []
        for r in sorted(captures.values(), key=lambda r: r["fetched_at"]):
            if not sessions or r["fetched_at"] - sessions[-1][-1]["fetched_at"] > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(r)
        want |= {(stage, i, own[0]["fetched_at"], own[-1]["fetched_at"], max(r["ingested_at"] for r in own), len(own),
                  sum(r["status"] != 200 for r in own)) for i, own in enumerate(sessions, 1)}
    assert {tuple(r) for r in trends.crawl_sessions(spark, data).collect()} == want


def test_session_borders(spark, tmp_path):
    """A session runs past midnight; a pause of exactly 30 minutes doesn't end it, a longer one does."""
    start = dt.datetime(2026, 3, 1, 23, 45)
    moments = [start + dt.timedelta(minutes=m) for m in (0, 30, 60)] + [start + dt.timedelta(minutes=90, microseconds=1)]
    rows = [(i, "u", moment, moment, 200, "") for i, moment in enumerate(moments)]
    captures = spark.createDataFrame(rows, T.INPUT_SCHEMAS["listing_captures"])
    captures.write.parquet(f"{tmp_path}/listing_captures.parquet")
    captures.limit(0).write.parquet(f"{tmp_path}/category_captures.parquet")
    found = trends.crawl_sessions(spark, str(tmp_path)).orderBy("session").collect()
    assert [(r["started_at"], r["captures"]) for r in found] == [(moments[0], 3), (moments[3], 1)]
