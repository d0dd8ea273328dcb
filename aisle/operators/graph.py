"""Graph algorithms over category edges as iterative DataFrame joins.

Each round joins the newest frontier with the edge list; settled rows are
appended to a table in the shared work folder, so the plan stays one round
deep however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.session import checkpoint_dir, work_path


def transitive_closure(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """All (ancestor, descendant, distance) pairs reachable over ``edges``.

    ``edges`` has (parent, child).  Breadth-first: round k adds the pairs whose
    shortest path has k edges, so each pair keeps its shortest distance.  A
    node on a cycle is paired with itself.
    """
    path = work_path(spark, "closure")
    e = edges.select("parent", "child").distinct().checkpoint()
    e.select(F.col("parent").alias("ancestor"), F.col("child").alias("descendant"),
             F.lit(1).alias("distance")).write.parquet(path)
    frontier = spark.read.parquet(path)
    while True:
        known = spark.read.parquet(path)
        step = (frontier.alias("f").join(e.alias("e"), F.col("f.descendant") == F.col("e.parent"))
                .select(F.col("f.ancestor").alias("ancestor"),
                        F.col("e.child").alias("descendant"),
                        (F.col("f.distance") + 1).alias("distance"))
                .dropDuplicates(["ancestor", "descendant"]))
        new = step.join(known.select("ancestor", "descendant"), ["ancestor", "descendant"],
                        "left_anti").checkpoint()
        if new.isEmpty():
            break
        new.write.mode("append").parquet(path)
        frontier = new
    return spark.read.parquet(path)


def cyclic_core(edges: DataFrame) -> DataFrame:
    """The ``edges`` left after removing, again and again, those that start or end at a loose end.

    No removed edge lies on a cycle, so a forest leaves nothing.
    """
    core = edges.select("parent", "child").distinct().checkpoint()
    before, left = -1, core.count()
    while left != before:
        starts, ends = core.select("parent").distinct(), core.select("child").distinct()
        core = (core.join(ends.withColumnRenamed("child", "parent"), "parent", "left_semi")
                .join(starts.withColumnRenamed("parent", "child"), "child", "left_semi")
                .select("parent", "child").checkpoint())
        before, left = left, core.count()
    return core


def chain_depths(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Depth of each (id, parent_id) row by following parent links.

    1 for a row without parent, else 1 + the parent's depth.  Rows whose chain
    reaches a missing parent or loops stay NULL.  Resolved level by level:
    round k settles the rows at depth k.
    """
    checkpoint_dir(spark)
    base = rows.select("id", "parent_id").checkpoint()
    path = work_path(spark, "chain_depths")
    base.filter(F.col("parent_id").isNull()).select("id", F.lit(1).alias("depth")).write.parquet(path)
    frontier = spark.read.parquet(path)
    while True:
        resolved = spark.read.parquet(path)
        nxt = (base.alias("b").join(frontier.alias("f"), F.col("b.parent_id") == F.col("f.id"))
               .select(F.col("b.id").alias("id"), (F.col("f.depth") + 1).alias("depth"))
               .join(resolved.select("id"), "id", "left_anti")
               .dropDuplicates(["id"])
               .checkpoint())
        if nxt.isEmpty():
            break
        nxt.write.mode("append").parquet(path)
        frontier = nxt
    return base.join(spark.read.parquet(path), "id", "left")


def ord_prefixes(nodes: DataFrame, proper: bool = False) -> DataFrame:
    """(ord, k, prefix) for every prefix of each row's ord (k = prefix length).

    At most depth rows per node; ``proper`` leaves out the row's own ord.
    """
    upper = F.size("ord") - (1 if proper else 0)
    return (nodes.filter(upper >= 1)
            .select("ord", F.explode(F.sequence(F.lit(1), upper)).alias("k"))
            .select("ord", "k", F.slice("ord", 1, F.col("k")).alias("prefix")))
