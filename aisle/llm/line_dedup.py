"""Removes boilerplate lines that many sites share.

A HyperLogLog sketch per line hash estimates on how many distinct sites the
line stands; sketches merge in the aggregation, so a line on every page of the
corpus costs no more than a rare one.  Lines whose estimate is too close to
the threshold to decide are counted exactly.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm.text import marked_items, read_table, stored

MIN_SITES = 10
SKETCH_BITS = 12


def line_key(line: Column) -> Column:
    """A hash of a line without the white space around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\f\x0b")))


def text_lines(text: Column) -> Column:
    return F.split(text, "\n")


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The ``item``s that stand on at least ``min_sites`` distinct ``site``s."""
    error = 4 * 1.04 / sqrt(1 << SKETCH_BITS)
    estimates = stored((lines.groupBy("item").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
                 .select("item", F.hll_sketch_estimate("sketch").alias("sites"))
                 .filter(F.col("sites") >= min_sites * (1 - error) - 1)))
    clear = estimates.filter(F.col("sites") > min_sites * (1 + error) + 1).select("item")
    near = estimates.filter(F.col("sites") <= min_sites * (1 + error) + 1)
    counted = (lines.join(near.select("item"), "item", "left_semi").groupBy("item")
               .agg(F.count_distinct("site").alias("sites")).filter(F.col("sites") >= min_sites))
    return clear.union(counted.select("item"))


def texts_of_their_own(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """The ``_text`` keys of texts that say something of their own between shared lines.

    ``lines`` has the ``keys`` of the lines of each ``_text`` in order, and
    ``shared`` those that are widespread (``_marked``).  Boilerplate is told
    from copied articles by what stands next to a shared line: beside the end of
    a licence each site has text of its own, while inside an article most copies
    go on with another shared line, and only the changed one doesn't.
    """
    known = (lines.groupBy("_text").agg(F.first("keys").alias("keys"), F.count("*").alias("n")).join(shared, "_text")
             .withColumn("same", F.transform("keys", lambda key: F.array_contains("_marked", key))))
    places = F.sequence(F.lit(0), F.size("keys") - 1)
    same = lambda place: F.get("same", place)
    beside = lambda step: F.transform(F.filter(places, same), lambda i: F.struct(
        F.get("keys", i).alias("key"), F.lit(step).alias("step"), F.coalesce(same(i + step), F.lit(True)).alias("same")))
    sides = known.select("n", F.explode(F.concat(beside(1), beside(-1))).alias("side")).select("n", "side.*")
    open_sides = (sides.groupBy("key", "step").agg(F.sum(F.when(F.col("same"), -F.col("n")).otherwise(F.col("n"))).alias("own"))
                  .filter("own > 0").select("key", "step"))
    # Own lines are placed by the shared line before them, or, at the top of a text, by the one after.
    after = F.transform(F.filter(places, lambda i: ~same(i) & F.coalesce(same(i - 1), F.lit(False))),
                        lambda i: F.struct(F.get("keys", i - 1).alias("key"), F.lit(1).alias("step")))
    first = F.get("keys", (F.array_position("same", True) - 1).cast("int"))
    top = F.when(~same(F.lit(0)), F.array(F.struct(first.alias("key"), F.lit(-1).alias("step"))))
    gaps = known.select("_text", F.explode(F.concat(after, F.coalesce(top, F.array().cast("array<struct<key:bigint,step:int>>"))))
                        .alias("gap")).select("_text", "gap.*")
    return gaps.join(open_sides, ["key", "step"], "left_semi").select("_text").distinct()


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                        max_share: float = 1.0, copies_only: bool = False) -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` or more sites.

    Adds ``n_lines`` (lines that aren't blank) and ``n_removed``.  A document
    that would lose more than ``max_share`` of its characters stays as it is:
    it is a copy as a whole, which is left to document de-duplication.  With
    ``copies_only`` a text of its own among much boilerplate is cleaned too.  Rows
    without a site count for none; null texts stay null, with no lines; blank
    lines stay.  Columns of ``docs`` with the added names are replaced.
    """
    blank = lambda line: F.btrim(line, F.lit(" \t\r\f\x0b")) == ""
    rest = [name for name in docs.columns if name not in ("n_lines", "n_removed")]
    keyed = docs.select(*rest, F.xxhash64("text").alias("_text"))
    keys = F.transform(F.filter(text_lines(F.col("text")), lambda line: ~blank(line)), line_key)
    lines = keyed.select(F.col(site).cast("string").alias("site"), "_text",
                         F.explode(F.array_distinct(keys)).alias("item"))
    shared = marked_items(lines, widespread_lines(lines, min_sites))
    marked = F.coalesce("_marked", F.array().cast("array<bigint>"))
    cleaned = F.when(F.col("_marked").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
        text_lines(F.col("text")), lambda line: blank(line) | ~F.array_contains(marked, line_key(line))), "\n"))
    copied = F.length("_cleaned") < (1 - max_share) * F.length("text")
    if copies_only:
        shared = stored(shared)
        own = texts_of_their_own(keyed.select("_text", keys.alias("keys")), shared).withColumn("_own", F.lit(True))
        shared = shared.join(own, "_text", "left")
        copied = copied & F.col("_own").isNull()
    joined = keyed.join(shared.hint("shuffle_hash"), "_text", "left").withColumn("_cleaned", cleaned)
    count = lambda text: F.coalesce(F.size(F.filter(text_lines(text), lambda line: ~blank(line))), F.lit(0))
    kept = joined.withColumn("_cleaned", F.when(copied, F.col("text")).otherwise(F.col("_cleaned")))
    counted = kept.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(count(F.col("text"))))
    counted = counted.withColumn("n_removed", F.when(F.col("_marked").isNull(), 0).otherwise(
        F.col("n_lines") - count(F.col("_cleaned"))))
    return counted.select(*[F.col("_cleaned").alias("text") if name == "text" else F.col(name) for name in rest],
                          "n_lines", "n_removed")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_shared_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
