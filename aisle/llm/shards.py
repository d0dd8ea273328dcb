"""Splits a table into shards of near-equal size by a histogram sort.

Rows are ordered by a hash of their text, then by one of their id.  Exact sums
of bytes below probe keys, counted over all partitions, show between which
probes each splitter must lie; that range is probed more finely until every
splitter is within tolerance.  Only then are rows exchanged, once, to be
numbered inside their shards.  Equal texts stay together unless a group of
copies is too large for its shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm.text import read_table, stored

PROBE_BITS = 12
ROW_BYTES = 16
KEYS = ("_text_key", "_id_key", "_row_key")
LOWEST = -(1 << 63)


def find_splitters(rows: DataFrame, n_shards: int, size: str, tolerance: float) -> list[tuple[int, ...]]:
    """The lowest keys of shards 1, 2, ...; each a tuple over ``KEYS``.

    One pass over ``rows`` per level of probes, which sends at most
    ``n_shards * 2**PROBE_BITS`` sums to the driver.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    slack = tolerance * total / n_shards
    targets = {k: total * k / n_shards for k in range(1, n_shards)}
    splitters: dict[int, tuple[int, ...]] = {}
    # A range: key values above this level, lowest key of the level, open bits, bytes below it.
    open_ranges = {((), LOWEST, 64): (0, list(targets))}
    while open_ranges:
        levels: dict[tuple[int, int], list] = {}
        for (prefix, low, bits), found in open_ranges.items():
            levels.setdefault((len(prefix), bits), []).append((prefix, low, *found))
        open_ranges = {}
        for (depth, bits), ranges in levels.items():
            step = max(0, bits - PROBE_BITS)
            key = F.col(KEYS[depth])
            inside = reduce(lambda a, b: a | b, [
                reduce(lambda a, b: a & b, [F.col(name) == value for name, value in zip(KEYS, prefix)],
                       (F.shiftright(key, bits) == low >> bits) if bits < 64 else F.lit(True))
                for prefix, low, _, _ in ranges])
            probe = F.shiftleft(F.shiftright(key, step), step).alias("low")
            sums = (rows.filter(inside).groupBy(*KEYS[:depth], probe)
                    .agg(F.sum(size).alias("bytes"), F.min(key).alias("first"), F.max(key).alias("last"))
                    .collect())
            for prefix, low, below, wanted in ranges:
                top = low + (1 << bits)
                own = sorted((row for row in sums if tuple(row)[:depth] == prefix and low <= row["low"] < top),
                             key=lambda row: row["low"])
                for row in own:
                    above = below + row["bytes"]
                    for k in [k for k in wanted if below <= targets[k] < above]:
                        near_low = targets[k] - below <= above - targets[k]
                        lower = (*prefix, row["first"])
                        if min(targets[k] - below, above - targets[k]) <= slack:
                            splitters[k] = lower if near_low else (*prefix, row["last"] + 1)
                        elif row["first"] < row["last"]:
                            open_ranges.setdefault((prefix, row["low"], step), (below, []))[1].append(k)
                        elif depth + 1 < len(KEYS):
                            open_ranges.setdefault((lower, LOWEST, 64), (below, []))[1].append(k)
                        else:  # a single row
                            splitters[k] = lower if near_low else (*prefix, row["last"] + 1)
                    below = above
    return [splitters[k] for k in sorted(splitters)]


def shard_of(splitters: list[tuple[int, ...]], first: int = 0) -> Column:
    """The number of ``splitters`` at or below a row's key, by binary search."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    at_or_above = F.lit(True)
    for name, value in reversed(list(zip(KEYS, splitters[middle]))):
        key = F.col(name)
        at_or_above = (key > value) | ((key == value) & at_or_above)
    return (F.when(at_or_above, shard_of(splitters[middle + 1:], first + middle + 1))
            .otherwise(shard_of(splitters[:middle], first)))


def balance_shards(rows: DataFrame, n_shards: int, size: str, text_key: Column, id_key: Column,
                   tolerance: float = 0.0025, rows_per_part: int = 1_000_000) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Sums of ``size`` per shard differ from the mean by ``tolerance`` of it, or
    by as much as one row where rows are larger than that.  Null ``size``
    counts as 0 and null keys as any other value; repeated rows are spread
    like others.  An empty table gives an empty result.  Columns named
    ``shard`` or ``slot`` are replaced.
    """
    keyed = stored(rows.withColumns({KEYS[0]: F.xxhash64(text_key), KEYS[1]: F.xxhash64(id_key),
                              KEYS[2]: F.monotonically_increasing_id(),
                              "_size": F.coalesce(F.col(size).cast("long"), F.lit(0))}))
    splitters = find_splitters(keyed, n_shards, "_size", tolerance)
    # Numbering runs in parts of a shard that a task can sort; each part starts after those before it.
    n_parts = 1 + keyed.count() // (rows_per_part * n_shards)
    sharded = keyed.withColumns({
        "shard": shard_of(splitters),
        "_part": F.pmod(F.xxhash64(KEYS[1], KEYS[2]), F.lit(n_parts)).cast("int")})
    sizes = sharded.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    starts = sizes.alias("a").join(sizes.alias("b"), "shard").groupBy("shard", F.col("a._part").alias("_part")).agg(
        F.sum(F.when(F.col("b._part") < F.col("a._part"), F.col("b._n")).otherwise(0)).alias("_start"))
    numbered = sharded.withColumn("_place", F.expr(
        f"row_number() over (partition by shard, _part order by {', '.join(KEYS)})"))
    return (numbered.join(starts, ["shard", "_part"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1)
            .drop("_part", "_start", "_place", "_size", *KEYS))


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Every document's shard and place in it, with shards of near-equal bytes.

    A document counts as the UTF-8 bytes of its text plus 16 for its header.
    """
    docs = read_table(spark, data_dir, "documents")
    content = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    narrow = docs.select("doc_id", (F.octet_length("text").cast("long")).alias("_bytes"),
                         F.crc32(content).alias("text_crc32"), F.xxhash64("text").alias("_text"))
    sized = narrow.withColumn("size", F.coalesce("_bytes", F.lit(0)) + ROW_BYTES).drop("_bytes")
    sharded = balance_shards(sized, n_shards, "size", F.col("_text"), F.col("doc_id"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                          F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
                          F.lit(None).cast("int").alias("grown_shard"))
