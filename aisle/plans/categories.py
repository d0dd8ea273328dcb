"""Category jobs: paths, subtree sizes, closure, cycles and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aisle.functions.text import normalized
from aisle.operators import graph
from aisle.operators.responses import OK, analyze_children
from aisle.operators.selection import chosen_category_captures
from aisle.operators.taxonomy import first_node_per_id, is_leaf_row
from aisle.plans.crawl import parse_category_children, taxonomy_nodes
from aisle.plans.loading import readable_snapshots, snapshot_nodes
from aisle.session import checkpoint_dir
from aisle.sources import tables as T


# ---------------------------------------------------------------- forest rows

def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node with the ids and names of its path from the root."""
    nodes = taxonomy_nodes(spark, data_dir).select("ord", "id", "name")
    steps = graph.ord_prefixes(nodes).join(
        nodes.select(F.col("ord").alias("prefix"), F.col("id").alias("step_id"),
                     F.col("name").alias("step_name")), "prefix")
    paths = steps.groupBy("ord").agg(
        F.array_sort(F.collect_list(F.struct("k", "step_id", "step_name"))).alias("_p"))
    return (nodes.join(paths, "ord")
            .select("ord", "id",
                    F.transform("_p", lambda s: s["step_id"]).alias("path_ids"),
                    F.array_join(F.transform("_p", lambda s: s["step_name"]), " > ")
                    .alias("path_names"),
                    F.size("_p").alias("depth")))


# Reference results in DuckDB SQL over the input tables.
DANGLING_CATEGORY_PARENTS_SQL = """
SELECT category_id, parent_id
FROM stored_categories s
WHERE parent_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_categories p WHERE p.category_id = s.parent_id)
"""

STORED_LEVEL_MISMATCH_SQL = """
WITH RECURSIVE chain(category_id, depth) AS (
    SELECT category_id, 1 FROM stored_categories WHERE parent_id IS NULL
    UNION ALL
    SELECT s.category_id, chain.depth + 1
    FROM stored_categories s JOIN chain ON s.parent_id = chain.category_id
)
SELECT s.category_id, s.level, CAST(d.depth AS INTEGER) AS chain_depth,
       CASE WHEN d.depth IS NULL THEN 'broken' ELSE 'mismatch' END AS issue
FROM stored_categories s
LEFT JOIN (SELECT category_id, min(depth) AS depth FROM chain GROUP BY category_id) d
       USING (category_id)
WHERE d.depth IS NULL OR d.depth <> s.level
"""


def category_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node row: how many rows and leaf rows lie below it."""
    nodes = taxonomy_nodes(spark, data_dir).select("ord", "id", "is_leaf")
    below = (graph.ord_prefixes(nodes, proper=True)
             .join(nodes.select("ord", is_leaf_row().alias("_leaf")), "ord")
             .groupBy(F.col("prefix").alias("ord"))
             .agg(F.count(F.lit(1)).alias("descendants"),
                  F.count_if(F.col("_leaf")).alias("leaves_below")))
    return (nodes.join(below, "ord", "left")
            .select("ord", "id", F.coalesce("descendants", F.lit(0)).alias("descendants"),
                    F.coalesce("leaves_below", F.lit(0)).alias("leaves_below")))


# ---------------------------------------------------------------- captured graph

def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return (parse_category_children(spark, data_dir)
            .filter(F.col("id").isNotNull())
            .select(F.col("parent_key").alias("parent"), F.col("id").alias("child")).distinct())


def category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ancestor-descendant pairs of the captured graph with shortest distances."""
    closure = graph.transitive_closure(spark, _edges(spark, data_dir))
    return closure.select("ancestor", "descendant", F.col("distance").cast("int"))


def detect_category_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that are their own ancestors, with the shortest cycle length."""
    checkpoint_dir(spark)
    closure = graph.transitive_closure(spark, graph.cyclic_core(_edges(spark, data_dir)))
    return (closure.filter(F.col("ancestor") == F.col("descendant"))
            .select(F.col("ancestor").alias("id"), F.col("distance").cast("int").alias("cycle_length")))


def shared_category_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories listed as a child of more than one parent."""
    pairs = parse_category_children(spark, data_dir).select("id", "parent_key").distinct()
    return (pairs.groupBy("id").agg(F.array_sort(F.collect_list("parent_key")).alias("parents"))
            .withColumn("n_parents", F.size("parents")).filter(F.col("n_parents") >= 2))


def category_leaf_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories whose leaf flag disagrees with their own captured children."""
    children = parse_category_children(spark, data_dir)
    flagged = children.groupBy("id").agg(
        F.max(F.coalesce("is_leaf", F.lit(False))).alias("flagged_leaf"))
    chosen = analyze_children(chosen_category_captures(T.category_captures(spark, data_dir)))
    counts = (chosen.filter(F.col("outcome") == OK)
              .select(F.col("parent_key").alias("id"), F.size("children").cast("int").alias("children")))
    both = flagged.join(counts, "id", "left")
    conflict = (F.when(F.col("flagged_leaf") & (F.col("children") > 0), F.lit("leaf_with_children"))
                .when(~F.col("flagged_leaf") & (F.col("children") == 0), F.lit("childless_non_leaf")))
    return (both.withColumn("conflict", conflict).filter(F.col("conflict").isNotNull())
            .select("id", "conflict", "children"))


def category_renames_in_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children whose name changed between successive usable captures of a parent."""
    analyzed = analyze_children(T.category_captures(spark, data_dir))
    caps = (analyzed.filter((F.col("outcome") == OK) & F.col("parent_key").isNotNull())
            .select("parent_key", "capture_id", "fetched_at", "children")
            .dropDuplicates(["capture_id"]))
    w = Window.partitionBy("parent_key").orderBy("fetched_at", "capture_id")
    pairs = caps.select("parent_key", "capture_id",
                        F.lag("capture_id").over(w).alias("prev_capture_id"))
    kids = (caps.select("capture_id", F.posexplode("children").alias("pos", "c"))
            .select("capture_id", "pos", "c.id", "c.name"))
    first_kids = (kids.groupBy("capture_id", "id")
                  .agg(F.min(F.struct("pos", "name")).alias("k"))
                  .select("capture_id", "id", F.col("k.name").alias("name")))
    cur = first_kids.alias("cur")
    prev = first_kids.alias("prev")
    joined = (pairs.filter(F.col("prev_capture_id").isNotNull()).alias("p")
              .join(cur, F.col("cur.capture_id") == F.col("p.capture_id"))
              .join(prev, (F.col("prev.capture_id") == F.col("p.prev_capture_id"))
                    & (F.col("prev.id") == F.col("cur.id"))))
    return (joined.filter(~F.col("cur.name").eqNullSafe(F.col("prev.name")))
            .select(F.col("p.parent_key").alias("parent_key"), F.col("cur.id").alias("id"),
                    F.col("p.capture_id").alias("capture_id"),
                    F.col("prev.name").alias("old_name"), F.col("cur.name").alias("new_name")))


# ---------------------------------------------------------------- stored table

def dangling_category_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored categories whose parent is not a stored category."""
    stored = T.stored_categories(spark, data_dir)
    ids = stored.select(F.col("category_id").alias("parent_id")).distinct()
    return (stored.filter(F.col("parent_id").isNotNull())
            .join(ids, "parent_id", "left_anti").select("category_id", "parent_id"))


def stored_level_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored levels that disagree with the depth found by following parents."""
    stored = T.stored_categories(spark, data_dir)
    depths = graph.chain_depths(
        spark, stored.select(F.col("category_id").alias("id"), "parent_id"))
    joined = stored.join(depths.select(F.col("id").alias("category_id"), "depth"), "category_id", "left")
    issue = (F.when(F.col("depth").isNull(), F.lit("broken"))
             .when(F.col("depth") != F.col("level"), F.lit("mismatch")))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("category_id", "level", F.col("depth").cast("int").alias("chain_depth"), "issue"))


def category_changes_vs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added, removed, renamed, moved, releveled and reflagged categories."""
    new = (first_node_per_id(taxonomy_nodes(spark, data_dir).filter(F.col("id").isNotNull()))
           .select(F.col("id"), F.col("name").alias("n_name"), F.col("parent_id").alias("n_parent"),
                   F.col("level").alias("n_level"), F.col("is_leaf").alias("n_leaf"),
                   F.lit(True).alias("_new")))
    old = T.stored_categories(spark, data_dir).select(
        F.col("category_id").alias("id"), F.col("name").alias("o_name"),
        F.col("parent_id").alias("o_parent"), F.col("level").alias("o_level"),
        F.col("is_leaf").alias("o_leaf"), F.lit(True).alias("_old"))
    both = new.join(old, "id", "full_outer")
    none = F.lit(None).cast("string")
    checks = [("renamed", "o_name", "n_name"), ("moved", "o_parent", "n_parent"),
              ("releveled", "o_level", "n_level"), ("reflagged", "o_leaf", "n_leaf")]
    changes = [F.when(F.col("_new") & F.col("_old").isNull(),
                      F.struct(F.lit("added").alias("change"), none.alias("old_value"),
                               none.alias("new_value"))),
               F.when(F.col("_old") & F.col("_new").isNull(),
                      F.struct(F.lit("removed").alias("change"), none.alias("old_value"),
                               none.alias("new_value")))]
    for name, o, n in checks:
        changes.append(F.when(F.col("_new") & F.col("_old") & ~F.col(o).eqNullSafe(F.col(n)),
                              F.struct(F.lit(name).alias("change"),
                                       F.col(o).cast("string").alias("old_value"),
                                       F.col(n).cast("string").alias("new_value"))))
    return (both.select("id", F.explode(F.filter(F.array(*changes), lambda c: c.isNotNull())).alias("c"))
            .select("id", "c.change", "c.old_value", "c.new_value"))


def taxonomy_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each readable taxonomy snapshot differs from the previous readable one."""
    rows = snapshot_nodes(T.taxonomy_snapshots(spark, data_dir)).filter(F.col("id").isNotNull())
    first = (rows.groupBy("snapshot_id", "id")
             .agg(F.min(F.struct("pos", "name", "parent_id", "written_at")).alias("n"))
             .select("snapshot_id", "id", "n.name", "n.parent_id"))
    # One row per readable snapshot; the ordering window spans snapshot files only.
    readable = readable_snapshots(T.taxonomy_snapshots(spark, data_dir))
    order = Window.orderBy("written_at", "snapshot_id")
    chain = readable.select("snapshot_id",
                            F.lag("snapshot_id").over(order).alias("previous_snapshot_id")) \
        .filter(F.col("previous_snapshot_id").isNotNull())
    cur = first.alias("c")
    prev = first.alias("p")
    pairs = chain.alias("s")
    # Ids only in the previous snapshot were removed.
    removed = (pairs.join(prev, F.col("p.snapshot_id") == F.col("s.previous_snapshot_id"))
               .join(cur, (F.col("c.snapshot_id") == F.col("s.snapshot_id"))
                     & (F.col("c.id") == F.col("p.id")), "left_anti")
               .select(F.col("s.snapshot_id").alias("snapshot_id"),
                       F.col("s.previous_snapshot_id").alias("previous_snapshot_id"),
                       F.col("p.id").alias("id"), F.lit("removed").alias("change")))
    current = (pairs.join(cur, F.col("c.snapshot_id") == F.col("s.snapshot_id"))
               .join(prev, (F.col("p.snapshot_id") == F.col("s.previous_snapshot_id"))
                     & (F.col("p.id") == F.col("c.id")), "left"))
    change = [F.when(F.col("p.id").isNull(), F.lit("added")),
              F.when(F.col("p.id").isNotNull() & ~F.col("c.name").eqNullSafe(F.col("p.name")),
                     F.lit("renamed")),
              F.when(F.col("p.id").isNotNull() & ~F.col("c.parent_id").eqNullSafe(F.col("p.parent_id")),
                     F.lit("moved"))]
    others = (current.select(F.col("s.snapshot_id").alias("snapshot_id"),
                             F.col("s.previous_snapshot_id").alias("previous_snapshot_id"),
                             F.col("c.id").alias("id"),
                             F.explode(F.filter(F.array(*change), lambda c: c.isNotNull()))
                             .alias("change")))
    return others.unionByName(removed)


def duplicate_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Siblings whose names match apart from case, Unicode form and spaces."""
    first = first_node_per_id(taxonomy_nodes(spark, data_dir).filter(F.col("id").isNotNull()))
    named = (first.filter(F.col("parent_id").isNotNull())
             .select("id", "parent_id", normalized(F.col("name")).alias("norm_name")))
    return (named.groupBy("parent_id", "norm_name")
            .agg(F.array_sort(F.collect_set("id")).alias("ids"))
            .withColumn("n", F.size("ids")).filter(F.col("n") >= 2))



def category_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name each category has carried, with when it was first and last seen.

    Names come from usable children captures (all of them, not only the one
    chosen per parent; seen at fetch time) and from readable taxonomy
    snapshots (seen at write time); names are compared byte for byte.  One
    row per (id, name) with the number of observations, for reports on
    renamed categories.
    """
    analyzed = analyze_children(T.category_captures(spark, data_dir))
    captured = (analyzed.filter(F.col("outcome") == OK)
                .select("capture_id", "fetched_at", F.explode("children").alias("c"))
                .distinct()
                .select(F.col("c.id").alias("id"), F.col("c.name").alias("name"),
                        F.col("fetched_at").alias("seen_at")))
    snapshots = (snapshot_nodes(T.taxonomy_snapshots(spark, data_dir))
                 .filter(~F.coalesce((F.coalesce("level", F.lit(1)) == 1)
                                     & (F.col("name") == F.concat(F.lit("ROOT_"), F.col("id").cast("string"))),
                                     F.lit(False)))
                 .select("id", "name", F.col("written_at").alias("seen_at")))
    names = captured.unionByName(snapshots).filter(F.col("id").isNotNull() & F.col("name").isNotNull())
    return (names.groupBy("id", "name")
            .agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("observations")))
