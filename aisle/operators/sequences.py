"""Ordered sequences per key, split so that one hot key does not sit in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle.session import checkpoint_dir

DAY_US = 86_400_000_000


def _day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(DAY_US))


def changes_within_key(df: DataFrame, key: str, order: list[str], values: list[str],
                       chunk: Column | None = None) -> DataFrame:
    """Rows that start a new run of ``values`` within each ``key``.

    A row starts a run when it is the key's first row by ``order`` or when
    any of ``values`` differs (NULL equals NULL) from the previous row.  The
    output keeps the row's columns plus ``prev_<value>`` from the previous
    row (NULL for the first).

    Each key's sequence is cut into chunks (by default the UTC day of the
    first order column).  Neighbours are compared inside a chunk with a
    window over (key, chunk); the first row of a chunk is compared with the
    last row of the key's previous chunk, taken from a one-row-per-chunk
    summary.  A key observed in a large share of all rows is thereby spread
    over as many tasks as it has chunks.
    """
    chunk = chunk if chunk is not None else _day(F.col(order[0]))
    # Both the rows and their chunk summary are read below; materialise the
    # (narrow) input once instead of recomputing it for each branch.
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    data = (df.withColumn("_chunk", chunk)
            .withColumn("_first_in_chunk", F.row_number().over(in_chunk) == 1)
            .withColumn("_last_in_chunk", F.lead(F.lit(1)).over(in_chunk).isNull())
            .select("*", *[F.lag(v).over(in_chunk).alias("prev_" + v) for v in values]))

    across = Window.partitionBy(key).orderBy("_chunk")
    carry = (data.filter(F.col("_last_in_chunk"))
             .select(key, "_chunk", F.struct(*values).alias("_last"))
             .select(key, "_chunk", F.lag("_last").over(across).alias("_carry")))

    joined = data.join(carry, [key, "_chunk"], "left")
    for v in values:
        joined = joined.withColumn(
            "prev_" + v,
            F.when(F.col("_first_in_chunk"), F.col("_carry." + v)).otherwise(F.col("prev_" + v)))
    has_prev = ~(F.col("_first_in_chunk") & F.col("_carry").isNull())
    differs = reduce(lambda a, b: a | b,
                     [~F.col(v).eqNullSafe(F.col("prev_" + v)) for v in values])
    return (joined.filter(~has_prev | differs)
            .withColumn("_is_first", ~has_prev)
            .select(*df.columns, *["prev_" + v for v in values]))


def running_within_key(df: DataFrame, key: str, order: list[str], amount: Column,
                       chunk: Column | None = None) -> DataFrame:
    """``df`` with ``running`` and ``following`` for each row of a ``key``'s sequence.

    ``running`` sums ``amount`` up to and including the row; ``following`` is
    the next row's first order column (NULL for the last).  Both are found
    inside chunks, as in ``changes_within_key``, and completed from a
    one-row-per-chunk summary.  ``chunk`` must rise with the first order column.
    """
    chunk = chunk if chunk is not None else _day(F.col(order[0]))
    checkpoint_dir(df.sparkSession)
    data = df.withColumn("_chunk", F.coalesce(chunk, F.lit(-(1 << 62)))).checkpoint()
    across = Window.partitionBy(key).orderBy("_chunk")
    summary = (data.groupBy(key, "_chunk").agg(F.sum(amount).alias("_sum"), F.min(order[0]).alias("_start"))
               .select(key, "_chunk", (F.sum("_sum").over(across) - F.col("_sum")).alias("_before"),
                       F.lead("_start").over(across).alias("_next")))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    inside = data.select("*", F.sum(amount).over(so_far).alias("_inside"),
                         F.lead(order[0]).over(in_chunk).alias("_lead"))
    return inside.join(summary, [key, "_chunk"]).select(
        *df.columns, (F.col("_before") + F.col("_inside")).alias("running"),
        F.coalesce("_lead", "_next").alias("following"))


def earlier_greatest(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """``df`` with ``earlier``: the greatest ``value`` among the earlier rows of the same ``key``.

    NULL for a key's first row.  As above, a window runs inside each day of the
    first order column, and a one-row-per-day summary brings in the days before.
    """
    checkpoint_dir(df.sparkSession)
    data = df.withColumn("_chunk", _day(F.col(order[0]))).checkpoint()
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = (data.groupBy(key, "_chunk").agg(F.max(value).alias("_most"))
               .select(key, "_chunk", F.max("_most").over(before).alias("_carry")))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (data.withColumn("_inside", F.max(value).over(in_chunk)).join(summary, [key, "_chunk"])
            .select(*df.columns, F.greatest("_inside", "_carry").alias("earlier")))


def runs_of_places(df: DataFrame, keys: list[str], place: str, aggregates: list[Column], merged: list[Column],
                   chunk_places: int = 1000) -> DataFrame:
    """One row for each longest run of successive whole numbers ``place`` within ``keys``.

    ``df`` has one row for each key and place.  Runs are found inside chunks of
    ``chunk_places`` places first and reduced by ``aggregates``; the pieces, far
    fewer than the rows, are then joined where one ends right before the next
    begins, and reduced by ``merged``.  Adds ``first_place``, ``last_place``
    and ``run``, the run's number within the keys from 1.
    """
    chunk = F.floor(F.col(place) / chunk_places)
    number = F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(place))
    pieces = (df.withColumn("_chunk", chunk).withColumn("_piece", F.col(place) - number)
              .groupBy(*keys, "_chunk", "_piece")
              .agg(F.min(place).alias("_first"), F.max(place).alias("_last"), *aggregates))
    in_key = Window.partitionBy(*keys).orderBy("_first")
    starts = F.coalesce(F.lag("_last").over(in_key) + 1 != F.col("_first"), F.lit(True))
    numbered = (pieces.withColumn("_starts", starts.cast("int"))
                .withColumn("run", F.sum("_starts").over(in_key.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    return numbered.groupBy(*keys, "run").agg(
        F.min("_first").alias("first_place"), F.max("_last").alias("last_place"), *merged)
