from aisle.operators.links import extract_links, root_ids

from conftest import home_rows
from golden import HOME_PAGE


def test_links_of_the_golden_home_page(spark):
    links = extract_links(home_rows(spark, [HOME_PAGE])).orderBy("pos").collect()
    assert [(r["pos"], r["href"], r["category_id"]) for r in links] == [
        (0, "/books/c20", 20), (1, "/toys/c3?from=nav", 3), (2, "/books/c020", 20),
        (3, "/pens/c31/x/c99", 31), (4, "/cart", None), (5, "/C7", None)]


def test_root_ids_are_distinct(spark):
    assert sorted(r["id"] for r in root_ids(home_rows(spark, [HOME_PAGE])).collect()) == [3, 20, 31]


def test_entities_case_and_odd_markup(spark):
    page = ('<A Href="/x&#x2F;c5">a</A><a href="/y/c18446744073709551616">big</a>'
            '<a href="/campaign/c2026-sale">s</a><a href>empty</a><style>a{}</style>'
            '<a href="/a/c1" href="/b/c2">dup</a>')
    rows = extract_links(home_rows(spark, [page, None])).orderBy("page_id", "pos").collect()
    assert [(r["href"], r["category_id"]) for r in rows] == [
        ("/x/c5", 5), ("/y/c18446744073709551616", None), ("/campaign/c2026-sale", 2026),
        ("", None), ("/b/c2", 2)]
