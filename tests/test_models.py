"""Whole-table jobs compared with direct Python implementations of their rules."""

import json
import os
import re
from decimal import Decimal, InvalidOperation
from html.parser import HTMLParser
from urllib.parse import parse_qs, urlsplit

import pytest

from aisle.plans import crawl
from aisle.sources import tables as T


def _param(url, name, cast=int):
    values = parse_qs(urlsplit(url).query).get(name)
    try:
        return cast(values[0]) if values else None
    except ValueError:
        return None


def _load(body):
    try:
        return True, json.loads(body)
    except (TypeError, ValueError):
        return False, None


def _truthy_non_object(q):
    return bool(q) and not isinstance(q, dict)


def _bigint(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, float):
        return int(Decimal(str(v)).quantize(Decimal(1), rounding="ROUND_HALF_UP"))
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        n = int(v)
        return n if -2**63 <= n < 2**63 else None
    return None


def _money(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    try:
        return Decimal(str(v).strip()).quantize(Decimal("0.000001"))
    except InvalidOperation:
        return None


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def _flatten_model(rows):
    out = set()
    seen = set()
    for r in rows:
        if r["capture_id"] in seen:
            continue
        seen.add(r["capture_id"])
        if r["status"] != 200:
            continue
        ok, doc = _load(r["body"])
        if not ok or not isinstance(doc, dict):
            continue
        items = doc.get("data")
        if not isinstance(items, list):
            block = doc.get("block")
            items = block.get("data") if isinstance(block, dict) else None
        if not isinstance(items, list):
            continue
        bad = any(not isinstance(it, dict) or _truthy_non_object(it.get("quantity_sold"))
                  or ("primary_category_path" in it and not isinstance(it["primary_category_path"], str))
                  for it in items)
        if bad:
            continue
        for pos, it in enumerate(items):
            q = it.get("quantity_sold") or {}
            qs = q.get("value", 0)
            path = it.get("primary_category_path", "")
            out.add((r["capture_id"], _param(r["url"], "category"), _param(r["url"], "page"),
                     pos, _bigint(it.get("id")), _text(it.get("sku")), _text(it.get("name")),
                     _money(it.get("price")), None if qs is None else _bigint(qs),
                     path.split("/")[-1]))
    return out


class _Hrefs(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            d = {k: ("" if v is None else v) for k, v in attrs}
            if "href" in d:
                self.hrefs.append(d["href"])


def _crawl_model(pages, captures):
    roots = set()
    for html in pages:
        if html is None:
            continue
        p = _Hrefs()
        p.feed(html)
        for h in p.hrefs:
            m = re.search(r"/c([0-9]+)", h)
            if m and int(m.group(1)) < 2**63:
                roots.add(int(m.group(1)))
    chosen = {}
    for r in sorted(captures, key=lambda r: r["capture_id"]):
        key = _param(r["url"], "parent_id")
        if key is not None and key not in chosen:
            chosen[key] = r
    out = []

    def walk(node, ord_, path, level):
        r = chosen.get(node)
        if r is None or r["status"] != 200:
            return
        ok, doc = _load(r["body"])
        if not ok or not isinstance(doc, dict):
            return
        for pos, item in enumerate(doc.get("data", [])):
            child, leaf = _bigint(item["id"]), item.get("is_leaf", False)
            out.append((tuple(ord_ + [pos]), child, item["name"], level, leaf is True))
            if not leaf and child not in path:
                walk(child, ord_ + [pos], path + [child], level + 1)

    for root in sorted(roots):
        out.append(((root,), root, f"ROOT_{root}", 1, False))
        walk(root, [root], [root], 2)
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_taxonomy_matches_a_recursive_crawl(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    pages = [r["html"] for r in T.home_pages(spark, data).collect()]
    want = _crawl_model(pages, T.category_captures(spark, data).collect())
    got = sorted((tuple(r["ord"]), r["id"], r["name"], r["level"], r["is_leaf"] is True)
                 for r in crawl.taxonomy_nodes(spark, data).collect())
    assert got == want


def _listing_outcome(r):
    if r is None or r["status"] is None:
        return "no_response", None
    if r["status"] != 200:
        return "http_status", None
    ok, doc = _load(r["body"])
    if not ok:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    items = doc.get("data")
    if not isinstance(items, list):
        block = doc.get("block")
        items = block.get("data") if isinstance(block, dict) else None
    if not isinstance(items, list):
        return "not_list", None
    if not items:
        return "empty", 0
    if any(not isinstance(it, dict) or _truthy_non_object(it.get("quantity_sold"))
           or ("primary_category_path" in it and not isinstance(it["primary_category_path"], str))
           for it in items):
        return "bad_item", len(items)
    return "ok", len(items)


def _child_id(value):
    """A JSON integer or a string of digits within 64 bits, else None."""
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        value = int(value)
    return value if type(value) is int and -2**63 <= value < 2**63 else None


def _category_outcome(r):
    if r["status"] is None:
        return "no_response"
    if r["status"] != 200:
        return "http_status"
    ok, doc = _load(r["body"])
    if not ok:
        return "bad_json"
    if not isinstance(doc, dict):
        return "not_object"
    if "data" in doc and not isinstance(doc["data"], list):
        return "not_list"
    for it in doc.get("data", []):
        if (not isinstance(it, dict) or _child_id(it.get("id")) is None or it.get("name") is None):
            return "bad_item"
    return "ok"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leaf_listing_selection_follows_the_rules(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    pages = [r["html"] for r in T.home_pages(spark, data).collect()]
    nodes = _crawl_model(pages, T.category_captures(spark, data).collect())
    leaves = {n[1] for n in nodes if n[4] and n[1] is not None}
    chosen = {}
    for r in sorted(T.listing_captures(spark, data).collect(), key=lambda r: r["capture_id"]):
        cat, page = _param(r["url"], "category"), _param(r["url"], "page")
        if page == 1 and cat in leaves and cat not in chosen:
            chosen[cat] = r
    want = set()
    for leaf in leaves:
        r = chosen.get(leaf)
        outcome, n = _listing_outcome(r)
        want.add((leaf, r["capture_id"] if r else None, outcome, n if outcome == "ok" else None))
    got = {tuple(r) for r in crawl.select_leaf_listings(spark, data).collect()}
    assert got == want
