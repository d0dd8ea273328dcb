import json
import os
from aisle.plans import crawl
from aisle.schemas import CAPTURES, PRODUCT_FILES
from aisle.session import work_path

from conftest import BASE, capture_rows, home_rows

NODE_SCHEMA = ("ord array<bigint>, id bigint, name string, parent_id bigint, level int, "
               "is_leaf boolean")


def _folder(spark, files_):
    return spark.createDataFrame([(name, BASE, content) for name, content in files_], PRODUCT_FILES)


def _product(pid, **kw):
    fields = {"id": pid, "sku": f"s{pid}", "name": f"n{pid}", "price": 10, "category_id": "7"}
    fields.update(kw)
    return json.dumps(fields)


def _shop(spark, names, listings):
    """A made-up shop with one root (1) and leaves (11, 12), written as input tables."""
    folder = work_path(spark, "tests")
    children = [{"id": i, "name": name, "parent_id": 1, "is_leaf": True} for i, name in names.items()]
    home_rows(spark, ['<a href="/x/c1">x</a>']).write.parquet(f"{folder}/home_pages.parquet")
    capture_rows(spark, [(1, 1, 200, json.dumps({"data": children}))]).write.parquet(
        f"{folder}/category_captures.parquet")
    capture_rows(spark, listings, kind="listing").write.parquet(f"{folder}/listing_captures.parquet")
    return folder


def test_readers_follow_the_newest_finished_run(spark):
    out = work_path(spark, "tests")
    body = lambda *ids: json.dumps({"data": [{"id": i, "name": "n"} for i in ids]})
    first = _shop(spark, {11: "a", 12: "b"}, [
        (7, 11, 200, body(3)), (5, 11, 200, body(1, 2)), (5, 11, 200, body(1, 2)), (6, 12, 200, body(9)),
        (1, 11, 200, body(4), 1, 2)])
    second = _shop(spark, {11: "a", 12: "c"}, [(8, 11, 500, "busy"), (9, 12, 200, body(8))])
    for folder in (first, second):
        crawl.build_taxonomy(spark, folder, out)
        crawl.crawl_leaf_products(spark, folder, out)
    assert {r["id"]: r["name"] for r in crawl.current_taxonomy(spark, out).collect() if r["id"] != 1} == {
        11: "a", 12: "c"}
    rows = crawl.current_leaf_products(spark, out).collect()
    assert sorted((r["source_category_id"], r["item_pos"], r["id"]) for r in rows) == [
        (11, 0, 1), (11, 1, 2), (12, 0, 8)]


def test_bodies_are_not_shuffled_before_the_choice(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    nodes = spark.createDataFrame([([1], 1, None, 1, True)], "ord array<bigint>, id bigint, parent_id bigint, "
                                  "level int, is_leaf boolean")
    captures = spark.read.schema(CAPTURES).parquet(os.path.join(data, "listing_captures.parquet"))
    plan = crawl.leaf_listing_responses(nodes, captures)._jdf.queryExecution().sparkPlan().toString()
    semi = plan.index("LeftSemi")
    assert "BroadcastHashJoin" in plan[plan.rindex("\n", 0, semi):semi]
