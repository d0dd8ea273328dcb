from aisle.operators.listings import listing_items, listing_outcomes

from conftest import capture_rows


def _item(extra):
    return '{"id":1,"sku":"s","name":"n","price":5' + extra + '}'


def test_quantity_sold_rules(spark):
    cases = {'': 0, ',"quantity_sold":null': 0, ',"quantity_sold":{}': 0, ',"quantity_sold":0': 0,
             ',"quantity_sold":false': 0, ',"quantity_sold":""': 0, ',"quantity_sold":[]': 0,
             ',"quantity_sold":{"text":"x"}': 0, ',"quantity_sold":{"value":null}': None,
             ',"quantity_sold":{"value":9}': 9}
    rows = [(i + 1, 5, 200, '{"data":[' + _item(extra) + ']}') for i, extra in enumerate(cases)]
    items = listing_items(capture_rows(spark, rows, "listing")).orderBy("capture_id").collect()
    assert [r["quantity_sold"] for r in items] == list(cases.values())


def test_poisoned_listings_are_dropped_whole(spark):
    bad = {',"quantity_sold":5': "bad_quantity_sold", ',"quantity_sold":"5"': "bad_quantity_sold",
           ',"quantity_sold":[5]': "bad_quantity_sold", ',"primary_category_path":null': "bad_category_path",
           ',"primary_category_path":12': "bad_category_path"}
    rows = [(i + 1, 5, 200, '{"data":[' + _item('') + ',' + _item(extra) + ']}')
            for i, extra in enumerate(bad)]
    rows.append((99, 5, 200, '{"data":[' + _item('') + ',"just text"]}'))
    out = listing_outcomes(capture_rows(spark, rows, "listing")).orderBy("capture_id").collect()
    assert [(r["outcome"], r["first_bad_pos"], r["bad_reason"]) for r in out] == (
        [("bad_item", 1, reason) for reason in bad.values()] + [("bad_item", 1, "not_object")])
    assert listing_items(capture_rows(spark, rows, "listing")).count() == 0


def test_listing_shapes(spark):
    bodies = ['[]', 'null', '{}', '{"block":{"data":null}}', '{"block":null}',
              '{"data":{},"block":{"data":[' + _item('') + ']}}', 'not json', '{"data":[]} x']
    rows = [(i + 1, 5, 200, b) for i, b in enumerate(bodies)] + [(50, 5, 503, '{"data":[]}'),
                                                                 (51, 5, None, None)]
    out = listing_outcomes(capture_rows(spark, rows, "listing")).orderBy("capture_id").collect()
    assert [r["outcome"] for r in out] == ["not_object", "not_object", "not_list", "not_list", "not_list",
                                           "ok", "bad_json", "bad_json", "http_status", "no_response"]


def test_copies_of_a_capture_count_once_and_paths_give_category(spark):
    body = '{"data":[' + _item(',"primary_category_path":"1/2/"') + ',' + _item(',"primary_category_path":"1/7"') + ']}'
    rows = [(1, 5, 200, body), (1, 5, 200, body)]
    items = listing_items(capture_rows(spark, rows, "listing")).orderBy("item_pos").collect()
    assert [r["category_id"] for r in items] == ["", "7"]
