"""Shows what each quality filter takes away, alone and in every order.

Filters overlap: what one removes, a later one can't.  Every document gets a
mask with one bit per filter that it fails, and the documents are counted by
mask.  These counts add up, so all orders of the filters follow from them
without reading a text again.

One filter removes texts that stand at a smaller id already.  A counting Bloom
filter goes ahead of it: each text adds one to a few cells of a table, counts
of all tasks are added up, and a text with a cell of its own has no copy.  Only
the others are compared in full.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm.text import read_table, stored, text_or_empty

CELLS_PER_TEXT = 3
# Sixteen cells a document, up to 128 MB of bits.  A fuller table clears fewer texts; results stay the same.
ROOM, MOST_CELLS = 16, 1 << 30
# Bits in one bitmap of bitmap_construct_agg.
BITMAP_BITS = 1 << 15


def words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def text_filters(text: Column) -> dict[str, Column]:
    """For each filter on single texts, whether a text fails it."""
    found = words(text)
    return {
        "A": F.size(found) < 50,
        "B": 100 * F.size(F.array_distinct(found)) < 65 * F.size(found),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def text_cells(key: Column, cells: int) -> list[Column]:
    """The cells that a text with the hash ``key`` counts in."""
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(cells)) for i in range(CELLS_PER_TEXT)]


def shared_cells(keys: DataFrame, cells: int) -> np.ndarray:
    """One bit for each cell, set where the counts of all ``key``s add up to two or more."""
    counts = (keys.select(F.explode(F.array(*text_cells(F.col("key"), cells))).alias("cell"))
              .groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1"))
    bitmaps = (counts.groupBy(F.floor(F.col("cell") / BITMAP_BITS).alias("place"))
               .agg(F.bitmap_construct_agg(F.col("cell") % BITMAP_BITS).alias("bits")))
    table = np.zeros((-(-cells // BITMAP_BITS), BITMAP_BITS // 8), np.uint8)
    for place, bits in bitmaps.toLocalIterator():
        table[place] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def possible_repeat(key: Column, table: np.ndarray, cells: int, spark: SparkSession) -> Column:
    """Whether all cells of a text are shared; if not, no other text equals it."""
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def all_shared(*places: pd.Series) -> pd.Series:
        bits = [shared.value[place.to_numpy() >> 3] >> (place.to_numpy() & 7).astype(np.uint8) & 1 for place in places]
        return pd.Series(np.logical_and.reduce(bits))

    return all_shared(*text_cells(key, cells))


def with_repeats(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with ``repeats``: whether a smaller ``doc_id`` has the same text.

    ``rows`` has ``doc_id`` and ``key``, a hash of the text, of each row of ``docs``.
    """
    spark = docs.sparkSession
    cells = max(1, min(MOST_CELLS, ROOM * rows.count()))
    table = shared_cells(rows, cells)
    text = text_or_empty(F.col("text"))
    possible = docs.select("doc_id", text.alias("text")).filter(possible_repeat(F.xxhash64("text"), table, cells, spark))
    first = (possible.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id", F.xxhash64("text").alias("key"), F.lit(True).alias("first")))
    marked = rows.withColumn("possible", possible_repeat(F.col("key"), table, cells, spark))
    repeats = F.col("possible") & F.col("first").isNull() & F.col("doc_id").isNotNull()
    return marked.join(first, ["doc_id", "key"], "left").withColumn("repeats", repeats).drop("possible", "first")


def mask_counts(docs: DataFrame, labels: DataFrame, part: str) -> tuple[DataFrame, str]:
    """Documents by ``part`` and ``mask``, with how many are good and toxic; and the filters' letters by bit."""
    filters = text_filters(F.col("text"))
    mask = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())), F.lit(0))
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        text_or_empty(F.col("text")).alias("text"))
    rows = stored(texts.select("doc_id", "part", F.xxhash64("text").alias("key"), mask.alias("mask")))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    flagged = with_repeats(rows, docs).withColumn(
        "mask", F.col("mask") + F.when(F.col("repeats"), 1 << len(filters)).otherwise(0))
    counts = flagged.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("good", "toxic")])
    return counts, "".join(filters) + "E"


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """What every step of every order of the filters keeps and removes, from the counts by mask.

    A step depends on its filter and on the set of those before it, not on
    their order, so the counts are summed once for each such pair.
    """
    places = F.sequence(F.lit(0), F.lit(len(letters) - 1))
    sets = F.sequence(F.lit(0), F.lit((1 << len(letters)) - 1))
    steps = (counts.select("*", F.explode(places).alias("place")).withColumn("own", F.expr("shiftleft(1, place)"))
             .select("*", F.explode(F.filter(sets, lambda s: s.bitwiseAND(F.col("own")) == 0)).alias("before")))
    fails = F.col("mask").bitwiseAND(F.col("own")) != 0
    gone = F.col("mask").bitwiseAND(F.col("before")) != 0
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0))
    share = F.expr(f"n * ({factorial(len(letters))} div bit_count(mask))")
    summed = steps.groupBy("part", "place", "before").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"), F.sum(F.when(fails, share).otherwise(0)).alias("shapley"))
    orders = [("".join(letters[i] for i in order), step + 1, place, sum(1 << i for i in order[:step]))
              for order in permutations(range(len(letters))) for step, place in enumerate(order)]
    named = counts.sparkSession.createDataFrame(orders, "filter_order string, step int, place int, before int")
    return summed.join(F.broadcast(named), ["place", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row for each ``part``, order of the filters and step.

    ``removed`` documents fail the step's filter and none before it,
    ``redundant`` ones fail an earlier one too, ``unique_fails`` fail no other
    filter at all.  ``good_lost`` and ``toxic_lost`` are the removed ones with
    such a label; ``shapley`` is what the filter removes in all orders together.

    Null texts are empty, null parts are the empty string.  Rows without an id
    repeat nothing, and repeated rows don't repeat each other.  A document with
    several labels counts as good, or toxic, if one says so; labels without an
    id aren't used.  Without documents there are no rows.  Other columns are
    not read.
    """
    return audit_orders(*mask_counts(docs, labels, part))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, by source."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
