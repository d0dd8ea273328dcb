import math
import os
import re
import unicodedata

from pyspark.sql import functions as F

from aisle.operators.listings import listing_items
from aisle.plans import estimates, matching
from aisle.sources import tables as T


def test_distinct_estimates_within_bounds(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    exact = {r[0]: r[1] for r in listing_items(T.listing_captures(spark, data), dedupe=False)
             .filter(F.col("source_category_id").isNotNull())
             .groupBy("source_category_id").agg(F.countDistinct("id")).collect()}
    got = {r[0]: r[1] for r in estimates.approx_distinct_products_per_category(spark, data).collect()}
    assert set(got) == set(exact)
    for cat, n in exact.items():
        assert (got[cat] == n) if n < 100 else abs(got[cat] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    got = estimates.approx_price_quantiles(spark, data).collect()
    items = listing_items(T.listing_captures(spark, data), dedupe=False).filter("id is not null and price is not null")
    rows = items.collect()
    last = {}
    for r in rows:
        key = (r["source_category_id"], r["id"])
        order = (r["fetched_at"], r["capture_id"], r["item_pos"])
        if key not in last or order > last[key][0]:
            last[key] = (order, r["price"])
    prices = {}
    for (cat, _), (_, price) in last.items():
        if price is not None:
            prices.setdefault(cat, []).append(price)
    for r in got:
        values = sorted(prices[r["source_category_id"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def _tokens(name):
    return set(re.split(r"\s+", unicodedata.normalize("NFC", name).casefold().strip())) - {""}


def test_near_duplicates_find_every_close_pair(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    names = {r["id"]: _tokens(r["name"]) for r in T.stored_products(spark, data).collect()}
    ids = sorted(names)
    want = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            union = names[a] | names[b]
            if union:
                sim = len(names[a] & names[b]) / len(union)
                if sim >= 0.9:
                    want[(a, b)] = sim
    got = {(r["id_a"], r["id_b"]): r["similarity"]
           for r in matching.near_duplicate_products(spark, data).collect()}
    assert set(want) <= set(got)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    assert all(s >= 0.7 for s in got.values())


def test_name_classifier_quality(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    rows = matching.predict_leaf_category(spark, data).collect()
    held = [r for r in rows if r["held_out"] and r["label"] is not None]
    assert len(held) >= 1000
    assert sum(r["label"] == r["predicted_category"] for r in held) >= 0.6 * len(held)


def test_votes_of_names(spark):
    """Small names made up for the test: each feature votes by its share and rarity."""
    rows = [("red shoe", 1), ("red shoe", 1), ("red hat", 2), ("", 3)]
    train = spark.createDataFrame(rows, "name string, label long").withColumn("features", matching.name_features(F.col("name")))
    votes = {(r["feature"], r["category"]): r["vote"] for r in matching.feature_votes(train).collect()}
    assert math.isclose(votes[" red", 1], 2 / 3 * math.log(4 / 3)) and math.isclose(votes[" red", 2], math.log(4 / 3) / 3)
    assert math.isclose(votes[" hat", 2], math.log(4)) and (" hat", 1) not in votes
    assert math.isclose(votes["", 3], math.log(4))


def test_tasks_of_names_grow_with_the_catalog(spark):
    """Names made up for the test, all with one word in common; no task gets many more features than its share."""
    names = spark.range(40_000).select(F.col("id").alias("label"), F.array(F.lit(" shoe"), *[
        F.concat(F.lit(f"{i} "), F.col("id").cast("string")) for i in range(29)]).alias("features"))
    sizes = [r["count"] for r in matching.feature_votes(names).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 6 and max(sizes) <= matching.TASK_FEATURES * 1.1
