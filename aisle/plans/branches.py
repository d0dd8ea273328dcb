"""What happened to whole branches of the taxonomy between two forests."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.plans.crawl import taxonomy_nodes
from aisle.plans.loading import read_taxonomy_snapshot
from aisle.session import checkpoint_dir


def lines_from_levels(nodes: DataFrame) -> DataFrame:
    """``line`` and ``id`` of file rows ``pos, level, id``: positions from the topmost row to the row itself.

    The row above another is the nearest earlier one with a smaller level, so
    the rows of a file are read once in order; only the current line is held.
    """

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        line: list[tuple[int, int]] = []
        for batch in batches:
            lines = []
            for pos, level in zip(batch["pos"], batch["level"]):
                while line and line[-1][0] >= level:
                    line.pop()
                line.append((level, pos))
                lines.append([place for _, place in line])
            yield pd.DataFrame({"line": lines, "id": batch["id"]})

    ordered = nodes.select("pos", "level", "id").repartition(1).sortWithinPartitions("pos")
    return ordered.mapInPandas(follow, "line array<bigint>, id bigint")


def places_and_sizes(forest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct places ``above, id`` of a forest, and for each id the distinct ids from it downwards.

    ``forest`` has a ``line`` for each row that starts with the line of the row above.
    """
    checkpoint_dir(forest.sparkSession)
    upper = forest.select(F.col("line").alias("upper"), F.col("id").alias("upper_id"))
    starts = F.transform(F.sequence(F.lit(1), F.size("line")), lambda n: F.slice("line", 1, n))
    pairs = forest.select("line", "id", F.explode(starts).alias("upper")).join(upper, "upper").checkpoint()
    above = F.max(F.when(F.size("upper") == F.size("line") - 1, F.col("upper_id")))
    places = pairs.groupBy("line", "id").agg(above.alias("above")).select("above", "id").distinct()
    sizes = (pairs.select(F.col("upper_id"), "id").distinct().groupBy(F.col("upper_id").alias("id"))
             .agg(F.count("*").alias("nodes")))
    return places, sizes


def branch_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each place of a branch that only one of two forests has: ``above, id, change, nodes``.

    Branches are added or removed (reported at their top only), moved to
    another place, copied to a further one, or withdrawn from one of several.
    """
    old_places, old_sizes = places_and_sizes(old)
    new_places, new_sizes = places_and_sizes(new)
    places = (old_places.withColumn("in_new", F.lit(False)).union(new_places.withColumn("in_new", F.lit(True)))
              .groupBy("above", "id").agg(F.bool_or(~F.col("in_new")).alias("in_old"), F.bool_or("in_new").alias("in_new"))
              .checkpoint())
    ids = places.groupBy("id").agg(F.bool_or("in_old").alias("id_in_old"), F.bool_or("in_new").alias("id_in_new"),
                                   F.bool_or(F.col("in_old") & F.col("in_new")).alias("stays"))
    shared = ids.filter("id_in_old AND id_in_new").select(F.col("id").alias("above"), F.lit(True).alias("above_shared"))
    sizes = (old_sizes.withColumn("in_new", F.lit(False)).union(new_sizes.withColumn("in_new", F.lit(True))))
    is_top = F.col("above").isNull() | F.col("above_shared").isNotNull()
    change = (F.when(F.col("in_new") & ~F.col("id_in_old"), F.when(is_top, "added"))
              .when(~F.col("in_new") & ~F.col("id_in_new"), F.when(is_top, "removed"))
              .when(F.col("stays"), F.when(F.col("in_new"), "copied").otherwise("withdrawn"))
              .when(F.col("in_new"), "moved"))
    return (places.filter("in_old != in_new").join(ids, "id").join(shared, "above", "left")
            .withColumn("change", change).filter(F.col("change").isNotNull())
            .join(sizes, ["id", "in_new"]).select("above", "id", "change", "nodes"))


def taxonomy_subtree_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches added, removed, moved or copied since the latest stored taxonomy snapshot."""
    stored = read_taxonomy_snapshot(spark, data_dir).filter("id IS NOT NULL AND level IS NOT NULL")
    built = taxonomy_nodes(spark, data_dir).filter(F.col("id").isNotNull())
    return branch_changes(lines_from_levels(stored), built.select(F.col("ord").alias("line"), "id"))
