"""The category forest: roots from home-page links, expanded level by level.

Crawl order becomes data: ``ord`` is ``[root_id, pos, pos, ...]`` with the
0-based positions of each node in its parent's children response, so sorting
by ``ord`` (arrays compare element by element, a prefix first) gives the
depth-first order in which the crawl emits its nodes: roots by id, each
followed by its subtree, siblings in response order.

The walk is an iterative equi-join.  Each level joins the frontier (nodes to
expand) with the parsed children of the chosen capture of each parent, then
checkpoints the new level so lineage stays one level deep.  A node is emitted
once per path.  Each row carries its ancestor ids, and a child that repeats
one of them is emitted but not expanded, which ends cycles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aisle.operators.links import root_ids
from aisle.operators.responses import analyze_children
from aisle.operators.selection import chosen_category_captures
from aisle.session import checkpoint_dir

NODE_COLUMNS = ["ord", "id", "name", "parent_id", "level", "is_leaf", "url_path"]


class CrawlError(RuntimeError):
    """The crawl reached a response it cannot use (the whole run fails)."""


def root_nodes(roots: DataFrame) -> DataFrame:
    """Level-1 nodes named ``ROOT_<id>`` with no parent or path, not leaves."""
    return roots.select(
        F.array(F.col("id")).alias("ord"),
        F.col("id"),
        F.concat(F.lit("ROOT_"), F.col("id").cast("string")).alias("name"),
        F.lit(None).cast("bigint").alias("parent_id"),
        F.lit(1).alias("level"),
        F.lit(False).alias("is_leaf"),
        F.lit(None).cast("string").alias("url_path"),
    )


def children_edges(category_captures: DataFrame) -> DataFrame:
    """One row per child in the chosen response of each parent.

    Columns: parent_key, pos, id, name, parent_id, is_leaf, url_path and
    ``breaks_crawl``.  A response the crawl cannot read past (its list is not
    a list, or an element lacks an id or name) becomes one marker row with
    ``breaks_crawl`` true; failed responses yield nothing.
    """
    chosen = analyze_children(chosen_category_captures(category_captures))
    edges = response_edges(chosen.filter(~F.col("breaks_crawl") & F.col("children").isNotNull()))
    markers = chosen.filter(F.col("breaks_crawl")).select(
        "parent_key", F.lit(-1).alias("pos"), F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("parent_id"),
        F.lit(None).cast("boolean").alias("is_leaf"), F.lit(None).cast("string").alias("url_path"),
        F.lit(True).alias("breaks_crawl"))
    return edges.unionByName(markers)


def response_edges(responses: DataFrame) -> DataFrame:
    """One row per child in analysed responses, each with its ``parent_key`` and ``children``."""
    return responses.select("parent_key", F.posexplode("children").alias("pos", "c")).select(
        "parent_key", "pos", "c.id", "c.name", "c.parent_id", "c.is_leaf", "c.url_path",
        F.lit(False).alias("breaks_crawl"))


def expand(spark: SparkSession, roots: DataFrame, edges: DataFrame,
           on_break: str = "fail") -> DataFrame:
    """Walk from ``roots`` (node rows) through ``edges`` until no node expands.

    A node is expanded unless its ``is_leaf`` is true or it repeats an
    ancestor.  ``on_break='fail'`` raises ``CrawlError`` when a reached
    response breaks the crawl; ``'skip'`` treats it as having no children.
    Ancestor arrays end cycles, so the walk ends at whatever depth the tree has.
    """
    checkpoint_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.repartition(n_parts, "parent_key").checkpoint()
    level = (roots.withColumn("_path", F.array(F.col("id")))
             .withColumn("_expand", F.lit(True))
             .checkpoint())
    levels = [level]
    while True:
        frontier = level.filter(F.col("_expand")).select("ord", "id", "level", "_path").alias("f")
        f, e = (lambda c: F.col("f." + c)), (lambda c: F.col("e." + c))
        step = frontier.join(edges.alias("e"), f("id") == e("parent_key")).select(
            F.concat(f("ord"), F.array(e("pos").cast("bigint"))).alias("ord"),
            e("id"), e("name"), e("parent_id"), (f("level") + 1).alias("level"),
            e("is_leaf"), e("url_path"),
            F.concat(f("_path"), F.array(e("id"))).alias("_path"),
            (~F.coalesce(e("is_leaf"), F.lit(False))
             & ~F.coalesce(F.array_contains(f("_path"), e("id")), F.lit(False))).alias("_expand"),
            e("breaks_crawl"),
        ).checkpoint()
        stats = step.agg(F.count_if(F.col("breaks_crawl")).alias("broken"),
                         F.count_if(F.col("_expand") & ~F.col("breaks_crawl")).alias("open"),
                         F.count(F.lit(1)).alias("rows")).first()
        if stats["broken"] and on_break == "fail":
            raise CrawlError(f"{stats['broken']} reached children response(s) cannot be read")
        level = step.filter(~F.col("breaks_crawl")).drop("breaks_crawl")
        if stats["rows"] - stats["broken"] > 0:
            levels.append(level)
        if stats["open"] == 0:
            break
    out = levels[0]
    for more in levels[1:]:
        out = out.unionByName(more)
    return out.select(*NODE_COLUMNS)


def build_taxonomy(spark: SparkSession, home_pages: DataFrame, category_captures: DataFrame,
                   on_break: str = "fail") -> DataFrame:
    """The category forest in crawl order (bag of node rows with ``ord``)."""
    roots = root_nodes(root_ids(home_pages))
    return expand(spark, roots, children_edges(category_captures), on_break)


def run_counts(nodes: DataFrame) -> DataFrame:
    """Nodes and leaves, repeated nodes counted each time."""
    return nodes.agg(F.count(F.lit(1)).alias("n_nodes"),
                     F.count_if(is_leaf_row()).alias("n_leaves"))


def is_leaf_row() -> Column:
    """Only an explicit true flag makes a leaf; NULL and false do not."""
    return F.coalesce(F.col("is_leaf"), F.lit(False))


def first_n_leaves(nodes: DataFrame, n: int | None = 10) -> DataFrame:
    """The first ``n`` leaf rows in crawl order with their 1-based rank.

    A node listed twice takes two slots; ``None`` keeps all, 0 none.  With a
    limit Spark keeps the top rows per partition before merging them
    (``TakeOrderedAndProject``); without one the leaves are range-sorted and
    numbered partition by partition.
    """
    if n is not None and n < 0:
        raise ValueError("the leaf limit cannot be negative")
    leaves = nodes.filter(is_leaf_row()).select("ord", "id", "name")
    if n is not None:
        top = leaves.orderBy("ord").limit(n)
        # At most n rows reach this window.
        return top.select(F.row_number().over(Window.orderBy("ord")).cast("int").alias("rank"),
                          "ord", "id", "name")
    ranked = leaves.orderBy("ord").rdd.zipWithIndex().map(
        lambda pair: (pair[1] + 1, *pair[0]))
    return ranked.toDF("rank int, ord array<bigint>, id bigint, name string")


def leaf_ids(nodes: DataFrame) -> DataFrame:
    """Distinct ids of leaf rows."""
    return nodes.filter(is_leaf_row()).select("id").distinct()


def first_node_per_id(nodes: DataFrame) -> DataFrame:
    """Per id, the node row with the smallest ``ord`` (first in crawl order)."""
    first = nodes.groupBy("id").agg(F.min(F.struct(*NODE_COLUMNS)).alias("n"))
    return first.select("n.*")
