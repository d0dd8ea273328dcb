"""Inputs at the edge of what the rules allow."""

import datetime as dt

from conftest import capture_rows
from pyspark.sql import functions as F

from aisle.functions import json_values as J
from aisle.operators import graph
from aisle.operators.responses import analyze_children
from aisle.plans import products
from aisle.plans.categories import taxonomy_snapshot_diff
from aisle.session import work_path


def test_text_after_a_json_value_makes_it_invalid(spark):
    texts = ['{"data":[]}', '{"data":[]}] junk', '1, 2', '1', '', None, '[1]]', ' "x" ']
    rows = J.with_parsed(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "v").select(
        "t", F.col("v").isNotNull().alias("ok")).collect()
    assert [row.t for row in rows if row.ok] == ['{"data":[]}', "1", ' "x" ']


def test_child_id_beyond_64_bits_is_unusable(spark):
    body = '{"data":[{"id":%d,"name":"n"}]}'
    rows = analyze_children(capture_rows(spark, [(1, 5, 200, body % 2**70), (2, 5, 200, body % 2**40)]))
    assert {row.capture_id: row.outcome for row in rows.collect()} == {1: "bad_item", 2: "ok"}


def test_long_chains_have_depths(spark):
    rows = spark.createDataFrame([(i, i - 1 if i else None) for i in range(12)] + [(50, 51), (51, 50)],
                                 "id long, parent_id long")
    depths = {row.id: row.depth for row in graph.chain_depths(spark, rows).collect()}
    assert depths == {**{i: i + 1 for i in range(12)}, 50: None, 51: None}


def test_discounts_are_rounded_once_and_never_overflow(spark, monkeypatch):
    money = "decimal(38,6)"
    items = spark.createDataFrame(
        [(1, "10100001", "20000000", 51), (2, "1000000000", "1", 0), (3, "50", "100", 50), (4, "99.5", "100", 2)],
        "id long, price string, original_price string, discount_rate int").select(
        F.col("id").alias("capture_id"), F.lit(0).alias("item_pos"), "id", F.col("price").cast(money).alias("price"),
        F.col("original_price").cast(money).alias("original_price"), "discount_rate")
    monkeypatch.setattr(products, "_items", lambda *_: items)
    found = {row.id: row.expected for row in products.discount_consistency(spark, "").collect()}
    assert found == {1: 49, 2: None}


def test_an_empty_snapshot_removes_every_node(spark):
    folder, at = work_path(spark, "tests"), dt.datetime(2026, 3, 1)
    node = '[{"id":%d,"name":"n","parent_id":null,"level":1}]'
    rows = [(1, at, node % 5), (2, at + dt.timedelta(1), "[]"), (3, at + dt.timedelta(2), "[{"),
            (4, at + dt.timedelta(3), node % 6)]
    spark.createDataFrame(rows, "snapshot_id long, written_at timestamp, content string").write.parquet(
        f"{folder}/taxonomy_snapshots.parquet")
    found = {(r.snapshot_id, r.previous_snapshot_id, r.id, r.change)
             for r in taxonomy_snapshot_diff(spark, folder).collect()}
    assert found == {(2, 1, 5, "removed"), (4, 2, 6, "added")}


def test_only_edges_between_cycles_stay_in_the_core(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (6, 1), (7, 7), (3, 7), (8, 9)]
    core = graph.cyclic_core(spark.createDataFrame(edges, "parent long, child long"))
    assert sorted(map(tuple, core.collect())) == [(1, 2), (2, 3), (3, 1), (3, 7), (7, 7)]
