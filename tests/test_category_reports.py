"""Category reports compared with brute-force Python over the test tables."""

import json
import os
import re
import unicodedata

import pytest

from aisle.plans import categories, crawl, products
from aisle.sources import tables as T

from test_models import _Hrefs, _crawl_model, _load, _param


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def nodes(spark, data):
    pages = [r["html"] for r in T.home_pages(spark, data).collect()]
    return _crawl_model(pages, T.category_captures(spark, data).collect())


def _child_id(value):
    """A JSON integer or a string of digits within 64 bits, else None."""
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        value = int(value)
    return value if type(value) is int and -2**63 <= value < 2**63 else None


def _children(spark, data):
    """Clean child rows of the chosen response per parent: {parent: [(id, name, leaf)]}."""
    chosen = {}
    for r in sorted(T.category_captures(spark, data).collect(), key=lambda r: r["capture_id"]):
        key = _param(r["url"], "parent_id")
        if key is not None and key not in chosen:
            chosen[key] = r
    out = {}
    for key, r in chosen.items():
        ok, doc = _load(r["body"])
        if r["status"] != 200 or not ok or not isinstance(doc, dict):
            continue
        data_ = doc.get("data", [])
        if not isinstance(data_, list) or any(
                not isinstance(e, dict) or _child_id(e.get("id")) is None or e.get("name") is None
                for e in data_):
            continue
        out[key] = [(_child_id(e["id"]), e["name"], e.get("is_leaf", False)) for e in data_]
    return out


def test_paths_and_subtree_sizes(spark, data, nodes):
    by_ord = {n[0]: n for n in nodes}
    want_paths = {}
    for o, n in by_ord.items():
        steps = [by_ord[o[:k]] for k in range(1, len(o) + 1)]
        want_paths[o] = ([s[1] for s in steps], " > ".join(s[2] for s in steps), len(steps))
    got = {tuple(r["ord"]): (list(r["path_ids"]), r["path_names"], r["depth"])
           for r in categories.category_paths(spark, data).collect()}
    assert got == want_paths
    want_sizes = {o: (sum(1 for p in by_ord if len(p) > len(o) and p[:len(o)] == o),
                      sum(1 for p, n in by_ord.items() if len(p) > len(o) and p[:len(o)] == o and n[4]))
                  for o in by_ord}
    got = {tuple(r["ord"]): (r["descendants"], r["leaves_below"])
           for r in categories.category_subtree_sizes(spark, data).collect()}
    assert got == want_sizes


def test_product_counts_roll_up_the_subtree(spark, data, nodes):
    items = [r for r in products._items(spark, data, dedupe=False).collect() if r["id"] is not None]
    listed = {}
    for r in items:
        listed.setdefault(r["source_category_id"], set()).add(r["id"])
    want = {}
    for o, nid, *_ in nodes:
        below = {n[1] for n in nodes if n[0][:len(o)] == o}
        prods = set().union(*[listed.get(c, set()) for c in below])
        own = listed.get(nid, set())
        cur = want.get(nid, (set(), own))
        want[nid] = (cur[0] | prods, own)
    want = {k: (len(v[0]), len(v[1])) for k, v in want.items()}
    got = {r["id"]: (r["products"], r["own_products"])
           for r in products.category_product_counts(spark, data).collect()}
    assert got == want


def test_children_reports(spark, data, nodes):
    kids = _children(spark, data)
    parents_of = {}
    for p, rows in kids.items():
        for cid, _, _ in rows:
            parents_of.setdefault(cid, set()).add(p)
    shared = {cid: sorted(ps) for cid, ps in parents_of.items() if len(ps) >= 2}
    assert {r["id"]: list(r["parents"]) for r in categories.shared_category_nodes(spark, data).collect()} == shared
    roots = {n[1] for n in nodes if len(n[0]) == 1}
    linked = {cid: sorted(ps) for cid, ps in parents_of.items() if cid in roots}
    assert {r["id"]: list(r["parents"])
            for r in crawl.linked_non_root_categories(spark, data).collect()} == linked
    flagged = {}
    for rows in kids.values():
        for cid, _, leaf in rows:
            flagged[cid] = flagged.get(cid, False) or leaf is True
    conflicts = set()
    for cid, leaf in flagged.items():
        n = len(kids[cid]) if cid in kids else None
        if leaf and n:
            conflicts.add((cid, "leaf_with_children", n))
        if not leaf and n == 0:
            conflicts.add((cid, "childless_non_leaf", n))
    assert {tuple(r) for r in categories.category_leaf_flag_conflicts(spark, data).collect()} == conflicts


def _text(v):
    if v is None:
        return None
    return str(v).lower() if isinstance(v, bool) else str(v)


def test_changes_against_the_stored_table(spark, data, nodes):
    first = {}
    for n in sorted(nodes):
        first.setdefault(n[1], n)
    rows = {r["id"]: r for r in crawl.taxonomy_nodes(spark, data).collect()
            if r["id"] is not None and tuple(r["ord"]) == first[r["id"]][0]}
    stored = {r["category_id"]: r for r in T.stored_categories(spark, data).collect()}
    want = set()
    for i in set(rows) | set(stored):
        if i not in stored:
            want.add((i, "added", None, None))
        elif i not in rows:
            want.add((i, "removed", None, None))
        else:
            for change, key in (("renamed", "name"), ("moved", "parent_id"), ("releveled", "level"),
                                ("reflagged", "is_leaf")):
                a, b = stored[i][key], rows[i][key]
                if a != b:
                    want.add((i, change, _text(a), _text(b)))
    got = {tuple(r) for r in categories.category_changes_vs_stored(spark, data).collect()}
    assert got == want


def test_home_page_report(spark, data):
    want = set()
    for r in T.home_pages(spark, data).collect():
        hrefs = []
        if r["html"] is not None:
            p = _Hrefs()
            p.feed(r["html"])
            hrefs = p.hrefs
        ids = [int(m.group(1)) for m in (re.search(r"/c([0-9]+)", h) for h in hrefs) if m]
        want.add((r["page_id"], r["status"], len(hrefs), len(ids), len(set(ids))))
    assert {tuple(r) for r in crawl.home_page_link_report(spark, data).collect()} == want


def test_duplicate_names_among_siblings(spark, data):
    first = {}
    for r in sorted(crawl.taxonomy_nodes(spark, data).collect(), key=lambda r: list(r["ord"])):
        if r["id"] is not None:
            first.setdefault(r["id"], r)
    groups = {}
    for r in first.values():
        if r["parent_id"] is not None and r["name"] is not None:
            norm = re.sub(r"\s+", " ", unicodedata.normalize(
                "NFC", unicodedata.normalize("NFC", r["name"]).casefold())).strip()
            groups.setdefault((r["parent_id"], norm), set()).add(r["id"])
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r["parent_id"], r["norm_name"]): list(r["ids"])
           for r in categories.duplicate_category_names(spark, data).collect()}
    assert got == want


def test_closure_and_cycles_on_captured_edges(spark, data):
    from test_graph import _bfs_closure
    edges = {(p, cid) for p, rows in _children(spark, data).items() for cid, _, _ in rows}
    want = _bfs_closure(edges)
    got = {(r["ancestor"], r["descendant"]): r["distance"]
           for r in categories.category_closure(spark, data).collect()}
    assert got == want
    cycles = {a: d for (a, b), d in want.items() if a == b}
    assert {r["id"]: r["cycle_length"] for r in categories.detect_category_cycles(spark, data).collect()} == cycles


def test_missing_requests(spark, data, nodes):
    cat_keys = {_param(r["url"], "parent_id") for r in T.category_captures(spark, data).collect()}
    page1 = {_param(r["url"], "category") for r in T.listing_captures(spark, data).collect()
             if _param(r["url"], "page") == 1}
    want = set()
    for n in nodes:
        if n[1] is None:
            continue
        if not n[4] and n[1] not in cat_keys:
            want.add(("category", n[1]))
        if n[4] and n[1] not in page1:
            want.add(("listing", n[1]))
    got = {(r["kind"], r["key_id"]) for r in crawl.missing_capture_requests(spark, data).collect()}
    assert got == want


def test_renames_between_successive_captures(spark, data):
    caps = {}
    for r in T.category_captures(spark, data).collect():
        key = _param(r["url"], "parent_id")
        ok, doc = _load(r["body"])
        if key is None or r["status"] != 200 or not ok or not isinstance(doc, dict):
            continue
        rows = doc.get("data", [])
        if not isinstance(rows, list) or any(not isinstance(e, dict) or type(e.get("id")) is not int
                                             or e.get("name") is None for e in rows):
            continue
        first = {}
        for e in rows:
            first.setdefault(e["id"], e["name"])
        caps.setdefault(key, {})[r["capture_id"]] = (r["fetched_at"], first)
    want = set()
    for key, by_id in caps.items():
        seq = sorted(by_id.items(), key=lambda kv: (kv[1][0], kv[0]))
        for (_, (_, prev)), (cid, (_, cur)) in zip(seq, seq[1:]):
            for i in set(prev) & set(cur):
                if prev[i] != cur[i]:
                    want.add((key, i, cid, prev[i], cur[i]))
    got = {tuple(r) for r in categories.category_renames_in_captures(spark, data).collect()}
    assert got == want
