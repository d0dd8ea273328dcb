"""Monthly crawl runs against a plain-Python replay, and captures restored from the archive."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from aisle.operators.links import root_ids
from aisle.plans import archive, replay
from aisle.schemas import CAPTURES
from aisle.sources import tables as T


def leaves_by_hand(roots, responses):
    """Ids flagged as leaves in the tree below ``roots``."""
    chosen = {}
    for r in sorted(responses, key=lambda r: (r["fetched_at"], r["capture_id"])):
        chosen[r["parent_key"]] = r["children"] if r["outcome"] == "ok" else []
    leaves, seen, open_ids = set(), set(), list(roots)
    while open_ids:
        node = open_ids.pop()
        if node not in seen:
            seen.add(node)
            for child in chosen.get(node) or []:
                (leaves.add if child["is_leaf"] else open_ids.append)(child["id"])
    return leaves


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_runs_equal_a_replay_by_hand(spark, data_root, tmp_path, folder):
    data = os.path.join(data_root, folder)
    got = {tuple(r) for r in replay.replay_crawl_runs(spark, data, str(tmp_path)).collect()}
    children = replay.children_responses(T.category_captures(spark, data)).collect()
    items = replay.monthly_leaf_items(T.listing_captures(spark, data)).collect()
    stored = [r[0] for t in (T.category_captures, T.listing_captures) for r in t(spark, data).select("ingested_at").collect()]
    files = {}
    for month in replay.months_between(min(stored).date(), max(stored).date()):
        end = dt.datetime.combine((month + dt.timedelta(days=32)).replace(day=1), dt.time())
        pages = T.home_pages(spark, data).filter(F.col("fetched_at") < F.lit(end))
        leaves = leaves_by_hand([r[0] for r in root_ids(pages).collect()], [r for r in children if r["ingested_at"] < end])
        own = [r for r in items if r["run_month"] == month and r["source_category_id"] in leaves]
        files |= {category: [] for category in {r["source_category_id"] for r in own}}
        for r in own:
            files[r["source_category_id"]].append(r)
    want = {(r["source_category_id"], r["item_pos"], r["run_month"], r["capture_id"], r["source_category_id"] in leaves,
             r["id"], r["sku"], r["name"], r["price"], r["quantity_sold"], r["category_id"])
            for rows in files.values() for r in rows}
    assert got == want and want


def capture(i, month, url, body, status=200):
    moment = dt.datetime(2026, month, 10)
    return i, f"https://shop.example/{url}", moment, moment + dt.timedelta(hours=i), status, body


def test_files_of_other_categories_stay(spark, tmp_path):
    """Category 6 loses its items in April, and its place in the tree in May."""
    tree = '{"data":[{"id":5,"name":"five","is_leaf":true},{"id":6,"name":"six","is_leaf":true}]}'
    item = '{"data":[{"id":%d,"sku":"s","name":"n","price":1}]}'
    spark.createDataFrame([(1, "https://shop.example/", dt.datetime(2026, 3, 1), 200, '<a href="/x/c1">x</a>')],
                          T.INPUT_SCHEMAS["home_pages"]).write.parquet(f"{tmp_path}/home_pages.parquet")
    spark.createDataFrame([capture(1, 3, "api?parent_id=1", tree),
                           capture(2, 5, "api?parent_id=1", '{"data":[{"id":5,"name":"five","is_leaf":true}]}')],
                          CAPTURES).write.parquet(f"{tmp_path}/category_captures.parquet")
    pages = [(3, 5, item % 50), (3, 6, item % 60), (4, 5, item % 51), (4, 6, '{"data":[]}'), (5, 6, item % 62)]
    spark.createDataFrame([capture(i, month, f"listings?category={category}&page=1", body)
                           for i, (month, category, body) in enumerate(pages)],
                          CAPTURES).write.parquet(f"{tmp_path}/listing_captures.parquet")
    state = f"{tmp_path}/state"
    found = replay.replay_crawl_runs(spark, str(tmp_path), state)
    rows = sorted((r["source_category_id"], r["run_month"].month, r["id"], r["still_leaf"]) for r in found.collect())
    assert rows == [(5, 4, 51, True), (6, 3, 60, False)]


def test_repeated_run_changes_nothing(spark, tmp_path):
    nodes = spark.createDataFrame([([1], 1, "ROOT_1", None, 1, False, None), ([1, 0], 5, "five", 1, 2, True, None)],
                                  "ord array<long>, id long, name string, parent_id long, level int, is_leaf boolean, url_path string")
    row = spark.createDataFrame([(5, 0), (6, 0)], "source_category_id long, item_pos int")
    state = lambda: (sorted(map(str, replay.current_snapshot(spark, str(tmp_path)).collect())),
                     sorted(map(str, replay.current_products(spark, str(tmp_path)).collect())))
    replay.record_run(nodes, row, str(tmp_path))
    replay.record_run(nodes.limit(1), row.limit(1), str(tmp_path))
    before = state()
    assert len(before[0]) == 1 and len(before[1]) == 2
    replay.record_run(nodes.limit(1), row.limit(1), str(tmp_path))
    assert state() == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_gives_every_capture_back(spark, data_root, tmp_path, folder):
    data = os.path.join(data_root, folder)
    got = {tuple(r) for r in archive.archive_captures(spark, data, str(tmp_path)).collect()}
    out, = os.listdir(tmp_path)
    want = set()
    for stage, read in (("category", T.category_captures), ("listing", T.listing_captures)):
        raw = {r["capture_id"]: tuple(r) for r in read(spark, data).collect()}
        restored = archive.restore_captures(spark, f"{tmp_path}/{out}/{stage}").drop("body_capture_id").collect()
        assert len(restored) == len(raw) and {tuple(r) for r in restored} == set(raw.values())
        first = {}
        for capture_id in sorted(raw):
            first.setdefault(raw[capture_id][-1], capture_id)
        assert spark.read.parquet(f"{tmp_path}/{out}/{stage}/bodies").count() == len(first.keys() - {None})
        for capture_id, (*_, body) in raw.items():
            content = None if body is None else body.encode()
            want.add((stage, capture_id, *((None,) * 3 if body is None else (
                hashlib.sha256(content).hexdigest(), len(content), first[body]))))
    assert got == want
