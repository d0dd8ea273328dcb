import random

import pytest
from pyspark.sql import functions as F

from aisle.operators import taxonomy

from conftest import capture_rows, home_rows
from golden import CATEGORY_CAPTURES, HOME_PAGE, TAXONOMY


def _build(spark, pages, captures, **kw):
    return taxonomy.build_taxonomy(spark, home_rows(spark, pages), capture_rows(spark, captures), **kw)


def _rows(nodes):
    return [(list(r["ord"]), r["id"], r["name"], r["parent_id"], r["level"], r["is_leaf"])
            for r in nodes.orderBy("ord").collect()]


def test_golden_shop_in_crawl_order(spark):
    nodes = _build(spark, [HOME_PAGE], CATEGORY_CAPTURES)
    assert _rows(nodes) == TAXONOMY
    counts = taxonomy.run_counts(nodes).first()
    assert (counts["n_nodes"], counts["n_leaves"]) == (9, 4)


def test_lowest_capture_wins_and_failures_lose_only_their_subtree(spark):
    captures = [(7, 1, 200, '{"data":[{"id":10,"name":"new name"}]}'),
                (6, 1, 200, '{"data":[{"id":10,"name":"old name","is_leaf":true}]}'),
                (8, 2, None, None), (9, 3, 200, '{}')]
    nodes = _build(spark, ['<a href="/a/c1">a</a><a href="/b/c2">b</a><a href="/c/c3">c</a>'], captures)
    assert _rows(nodes) == [([1], 1, "ROOT_1", None, 1, False), ([1, 0], 10, "old name", None, 2, True),
                            ([2], 2, "ROOT_2", None, 1, False), ([3], 3, "ROOT_3", None, 1, False)]


def test_cycle_is_emitted_but_not_expanded(spark):
    captures = [(1, 1, 200, '{"data":[{"id":2,"name":"two"}]}'),
                (2, 2, 200, '{"data":[{"id":1,"name":"one again","is_leaf":false}]}')]
    nodes = _build(spark, ['<a href="/c1">x</a>'], captures)
    assert [r[1] for r in _rows(nodes)] == [1, 2, 1]


def test_unreadable_reached_response_fails_the_crawl(spark):
    captures = [(1, 1, 200, '{"data":null}')]
    with pytest.raises(taxonomy.CrawlError):
        _build(spark, ['<a href="/c1">x</a>'], captures)
    nodes = _build(spark, ['<a href="/c1">x</a>'], captures, on_break="skip")
    assert [r[1] for r in _rows(nodes)] == [1]
    # Not reached: a leaf's own response is never used.
    captures = [(1, 1, 200, '{"data":[{"id":2,"name":"leaf","is_leaf":true}]}'),
                (2, 2, 200, '{"data":[{"name":"no id"}]}')]
    assert len(_rows(_build(spark, ['<a href="/c1">x</a>'], captures))) == 2


def _model(roots, children):
    """Depth-first model walk (children: parent -> [(id, is_leaf)])."""
    out = []

    def walk(node, ord_, path, level):
        for pos, (child, leaf) in enumerate(children.get(node, [])):
            out.append((ord_ + [pos], child, level))
            if not leaf and child not in path:
                walk(child, ord_ + [pos], path + [child], level + 1)

    for r in sorted(set(roots)):
        out.append(([r], r, 1))
        walk(r, [r], [r], 2)
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_walk_matches_a_depth_first_model_on_random_graphs(spark, seed):
    rnd = random.Random(seed)
    ids = list(range(1, 25))
    children = {p: [(rnd.choice(ids), rnd.random() < 0.4) for _ in range(rnd.randint(0, 3))]
                for p in ids if rnd.random() < 0.7}
    roots = rnd.sample(ids, 3)
    captures = []
    for i, (p, kids) in enumerate(sorted(children.items())):
        body = ",".join(f'{{"id":{c},"name":"n{c}","is_leaf":{str(leaf).lower()}}}' for c, leaf in kids)
        captures.append((i + 1, p, 200, '{"data":[' + body + ']}'))
    page = "".join(f'<a href="/x/c{r}">r</a>' for r in roots)
    got = sorted((list(r["ord"]), r["id"], r["level"])
                 for r in _build(spark, [page], captures).collect())
    assert got == _model(roots, children)


def test_clean_children_need_integer_ids(spark):
    """A string of digits is one too."""
    from aisle.operators.responses import analyze_children
    captures = [(1, 1, 200, '{"data":[{"id":"12","name":"digit string"}]}'),
                (2, 2, 200, '{"data":[{"id":12.5,"name":"fraction"}]}'),
                (3, 3, 200, '{"data":[{"id":12,"name":null}]}'),
                (4, 4, 200, '{"data":[{"id":12,"name":"fine"}]}'),
                (5, 5, 200, '{}'),
                (6, 6, 200, '{"data":[{"id":"12a","name":"not a number"}]}'),
                (7, 7, 200, '{"data":[{"id":"92233720368547758070","name":"over 64 bits"}]}')]
    out = analyze_children(capture_rows(spark, captures)).orderBy("capture_id").collect()
    assert [r["outcome"] for r in out] == ["ok", "bad_item", "bad_item", "ok", "ok", "bad_item", "bad_item"]
    assert out[0]["children"][0]["id"] == 12


def test_rename_history_collects_every_name(spark, tmp_path):
    import datetime as dt

    from aisle.plans.categories import category_rename_history
    from aisle.schemas import HOME_PAGES, TAXONOMY_SNAPSHOTS

    captures = [(1, 5, 200, '{"data":[{"id":50,"name":"Old"}]}', 1),
                (1, 5, 200, '{"data":[{"id":50,"name":"Old"}]}', 1),
                (2, 5, 200, '{"data":[{"id":50,"name":"New"}]}', 30),
                (3, 5, 500, '{"data":[{"id":50,"name":"Never used"}]}', 40)]
    folder = str(tmp_path)
    capture_rows(spark, captures).write.parquet(f"{folder}/category_captures.parquet")
    spark.createDataFrame([], HOME_PAGES).write.parquet(f"{folder}/home_pages.parquet")
    snap = '[{"id": 5, "name": "ROOT_5"}, {"id": 50, "name": "Old"}]'
    spark.createDataFrame([(1, dt.datetime(2026, 2, 1), snap)], TAXONOMY_SNAPSHOTS) \
        .write.parquet(f"{folder}/taxonomy_snapshots.parquet")
    got = {(r["id"], r["name"]): r["observations"] for r in category_rename_history(spark, folder).collect()}
    assert got == {(50, "Old"): 2, (50, "New"): 1}
