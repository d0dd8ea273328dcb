"""The published catalog and recovered categories compared with plain Python over all rows."""

import json
import os
import re
from collections import defaultdict

import pytest
from conftest import capture_rows

from aisle.operators.responses import OK, analyze_listings
from aisle.plans import catalog
from aisle.plans.crawl import taxonomy_nodes
from aisle.plans.upserts import merge_products_upsert
from aisle.sources import tables as T


def path_upwards(categories, start):
    path, complete, now = [], False, start
    while now in categories and now not in path:
        path.insert(0, now)
        complete = categories[now][1] is None
        now = categories[now][1]
    return path, [categories[c][0] for c in path], complete


def test_paths_end_at_gaps_and_cycles(spark):
    categories = {1: ("a", None), 2: ("b", 1), 3: ("c", 2), 4: ("d", 99), 5: ("e", 4), 6: ("f", 7), 7: ("g", 6), 8: ("h", 8)}
    table = spark.createDataFrame([(i, *own) for i, own in categories.items()], "category_id long, name string, parent_id long")
    found = {r["category_id"]: tuple(r)[1:] for r in catalog.paths_to_the_top(table).collect()}
    assert found == {i: path_upwards(categories, i) for i in categories}
    assert catalog.paths_to_the_top(table.limit(0)).count() == 0


def recovered(listed, known):
    """``listed``: pairs of product id and path text."""
    places, below = defaultdict(lambda: defaultdict(set)), set()
    for product, text in listed:
        parts = [part for part in text.split("/") if part]
        if all(re.fullmatch("[0-9]+", part) and int(part) < 2 ** 63 for part in parts):
            path = [int(part) for part in parts[1:]]
            for i, category in enumerate(path):
                places[category][i + 1, path[i - 1] if i else None].add(product)
            below.update(path[:-1])
    want = set()
    for category, own in places.items():
        if category not in known:
            level, parent = min(own, key=lambda place: (-len(own[place]), place[0], place[1] or 0))
            want.add((category, parent, level, category not in below, len(set().union(*own.values()))))
    return want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_categories(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    known = {r["id"] for r in taxonomy_nodes(spark, data).collect()}
    bodies = analyze_listings(T.listing_captures(spark, data)).filter(f"outcome = '{OK}'").select("body").collect()
    listed = set()
    for row in bodies:
        body = json.loads(row["body"])
        items = body["data"] if isinstance(body.get("data"), list) else body["block"]["data"]
        listed |= {(item["id"], item["primary_category_path"]) for item in items
                   if type(item.get("id")) is int and "primary_category_path" in item}
    rows = catalog.recover_lost_categories(spark, data).collect()
    assert {tuple(r) for r in rows} == recovered(listed, known) and len(rows) == len({r["id"] for r in rows})


def test_paths_of_products(spark):
    texts = ["1/2/8/", "/1//2/9", "1/2/x", "1/2/99999999999999999999", "1", "", "1/2/8\n", "1/2/8"]
    body = json.dumps({"data": [{"id": i, "primary_category_path": text} for i, text in enumerate(texts)]})
    found = catalog.product_category_paths(capture_rows(spark, [(1, 5, 200, body), (2, 5, 200, body)], "listing")).collect()
    assert sorted(map(tuple, found)) == [(0, [2, 8]), (1, [2, 9]), (7, [2, 8])]
