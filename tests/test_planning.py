"""Branch changes, re-crawl schedule and overlaps compared with plain Python over all rows."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from aisle.operators.listings import listing_items
from aisle.plans import branches, planning
from aisle.plans.crawl import taxonomy_nodes
from aisle.sources import tables as T


def forest(rows):
    """Places and the ids below each id, from (level, id) in file order."""
    places, below, line = set(), defaultdict(set), []
    for level, node in rows:
        line = [(upper, own) for upper, own in line if upper < level]
        places.add((line[-1][1] if line else None, node))
        line.append((level, node))
        for _, upper in line:
            below[upper].add(node)
    return places, below


def expected_changes(old_rows, new_rows):
    (old, old_below), (new, new_below) = forest(old_rows), forest(new_rows)
    stays = {node for _, node in old & new}
    want = set()
    for above, node in old ^ new:
        top = above is None or (above in old_below and above in new_below)
        if (above, node) in new:
            change = ("added" if top else None) if node not in old_below else "copied" if node in stays else "moved"
            size = len(new_below[node])
        else:
            change = ("removed" if top else None) if node not in new_below else "withdrawn" if node in stays else None
            size = len(old_below[node])
        if change:
            want.add((above, node, change, size))
    return want


def test_each_kind_of_branch_change(spark):
    old = [(1, 1), (2, 2), (3, 3), (3, 4), (2, 5), (3, 6), (1, 7), (2, 8), (4, 9), (2, 6)]
    new = [(1, 1), (2, 5), (3, 2), (4, 3), (4, 4), (3, 6), (2, 10), (3, 11), (1, 7), (2, 5), (3, 6)]

    def lines(rows):
        return branches.lines_from_levels(spark.createDataFrame(
            [(pos, *row) for pos, row in enumerate(rows)], "pos int, level int, id long"))

    found = {tuple(r) for r in branches.branch_changes(lines(old), lines(new)).collect()}
    assert found == expected_changes(old, new) == {
        (5, 2, "moved", 3), (1, 10, "added", 2), (7, 5, "copied", 5), (7, 8, "removed", 2), (7, 6, "withdrawn", 1)}
    assert branches.branch_changes(lines(old), lines(old)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schedule_against_a_scan(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    pages, now = defaultdict(dict), max(r[0] for r in T.listing_captures(spark, data).select("fetched_at").collect())
    for r in listing_items(T.listing_captures(spark, data)).collect():
        if r["source_category_id"] is not None and r["page"] is not None:
            pages[r["source_category_id"], r["page"]].setdefault((r["fetched_at"], r["capture_id"]), set()).add((r["id"], r["price"]))
    want = {}
    for page, captures in pages.items():
        moments = sorted(captures)
        changes = sum(captures[a] != captures[b] for a, b in zip(moments, moments[1:]))
        first, last = moments[0][0], moments[-1][0]
        day = 86400
        want[page] = changes, (changes + 1) / ((last - first).total_seconds() / day + 1) * ((now - last).total_seconds() / day)
    rows = planning.recrawl_schedule(spark, data).collect()
    assert len(rows) == len(want)
    for r in rows:
        changes, expected = want[r["source_category_id"], r["page"]]
        assert r["changes"] == changes and r["expected_changes"] == pytest.approx(expected, rel=1e-12)
    ranked = sorted(rows, key=lambda r: (-r["expected_changes"], r["source_category_id"], r["page"]))
    assert [r["selected"] for r in ranked] == [i < len(rows) // 10 for i in range(len(rows))]


@pytest.mark.parametrize("count", [0, 1, 7, 400, 1000])
def test_first_rows_with_ties(spark, count):
    rows = spark.range(1000).selectExpr("id % 3 AS value", "id")
    marked = planning.mark_first(rows, ["value", "id"], count, "chosen").collect()
    assert {(r["value"], r["id"]) for r in marked if r["chosen"]} == set(sorted((i % 3, i) for i in range(1000))[:count])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlap_against_all_pairs(spark, data_root, folder):
    data, listed = os.path.join(data_root, folder), defaultdict(set)
    for r in listing_items(T.listing_captures(spark, data)).collect():
        if r["source_category_id"] is not None and r["id"] is not None:
            listed[r["id"]].add(r["source_category_id"])
    sizes = Counter(category for own in listed.values() for category in own)
    shared = Counter(pair for own in listed.values() for pair in combinations(sorted(own), 2))
    rows = planning.category_overlap(spark, data).collect()
    assert {tuple(r) for r in rows} == {(a, b, n, sizes[a], sizes[b]) for (a, b), n in shared.items() if n >= 2}
    assert len(rows) == len({(r["category_a"], r["category_b"]) for r in rows})
