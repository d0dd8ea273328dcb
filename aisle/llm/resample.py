"""Draws the documents that look most like a target corpus.

Word runs are hashed into buckets.  A bucket's gain says how much more frequent
it is in the target texts than in the documents; a document's weight is the
mean gain of its runs.  A random number from its id, added on the logarithmic
scale, makes the draw one of importance resampling without replacement.

The last drawn key is found by quickselect over the whole table: random keys
split it, exact counts tell which part holds the wanted place, and the search
goes on in that part alone.  Only the winners are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aisle.llm.decontaminate import NORMAL
from aisle.llm.text import read_table, stored, text_or_empty

BUCKETS = 10_000
MIN_WORDS, PERCENT, SEED = 20, 10, 2024
PIVOTS = 31
CACHED_RUNS = 500_000


class RunBuckets(dict):
    """The bucket of each run of words met so far."""

    def __missing__(self, run: bytes) -> int:
        if len(self) >= CACHED_RUNS:
            self.clear()
        value = self[run] = crc32(run) % BUCKETS
        return value


def text_buckets(text: str, longest: int, buckets: RunBuckets) -> tuple[int, np.ndarray]:
    """The words of a text, and the buckets of all its runs of 1 to ``longest`` words."""
    words = text.encode().translate(NORMAL).split()
    runs = list(words)
    for length in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(length))))
    return len(words), np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs))


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How often each bucket occurs in the column ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, buckets = np.zeros(BUCKETS, np.int64), RunBuckets()
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(text_buckets(text, longest, buckets)[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counted = texts.select(text_or_empty(texts["text"]).alias("text")).mapInPandas(count, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([floor(1000 * log((int(t) + 1) * s_all / ((int(s) + 1) * t_all))) for s, t in zip(source, target)])


def document_weights(text: Column, gains: np.ndarray, longest: int, spark: SparkSession) -> Column:
    """A struct of the words of ``text``, its runs and their mean gain."""
    shared = spark.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weights(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        buckets = RunBuckets()
        for texts in batches:
            rows = []
            for text in texts:
                n_words, found = text_buckets(text, longest, buckets)
                rows.append((n_words, len(found), int(shared.value[found].sum()) // max(1, len(found))))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weights(text_or_empty(text))


def random_gain(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def key_at(keys: DataFrame, place: int) -> Column:
    """The key at ``place`` (from 1) in ascending order of the struct column ``key``.

    Every round draws random keys from the part still searched and counts
    exactly how many rows lie between and on them.
    """
    key_type = keys.schema["key"].dataType
    literal = lambda row: F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in key_type])
    inside, turn = keys, 0
    while True:
        drawn = inside.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(PIVOTS).collect()
        pivots = sorted({row["key"] for row in drawn})
        line = F.array(*map(literal, pivots))
        below = F.size(F.filter(line, lambda pivot: pivot < F.col("key")))
        counts = {(row["below"], not row["on"]): row["n"] for row in inside.groupBy(
            below.alias("below"), F.array_contains(line, F.col("key")).alias("on")).agg(F.count("*").alias("n")).collect()}
        for i in range(len(pivots) + 1):
            between, on = counts.get((i, True), 0), counts.get((i, False), 0)
            if place <= between:
                break
            if place <= between + on:
                return literal(pivots[i])
            place -= between + on
        else:
            raise ValueError("there are fewer keys than the wanted place")
        if i:
            inside = inside.filter(F.col("key") > literal(pivots[i - 1]))
        if i < len(pivots):
            inside = inside.filter(F.col("key") < literal(pivots[i]))
        turn += 1


def ranked(winners: DataFrame) -> DataFrame:
    """``winners`` with ``rank`` by falling score, then rising id.

    Scores are whole thousandths within a fixed range, so the counts before each
    score are a short table, and documents are only sorted within one score.
    """
    sizes = winners.groupBy("score").agg(F.count("*").alias("n"))
    before = sizes.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    return winners.withColumn("own", own).join(before, "score").withColumn("rank", F.col("before") + F.col("own"))


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                       longest: int = 1, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn and ranked from 1; the rank of all others is null.  Null texts
    have no words and weigh nothing.  Rows without an id have no score and
    aren't drawn.  Repeated rows each take part.  An empty target, or an empty
    table, is allowed.  Other columns are left out.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    weighed = docs.select("doc_id", document_weights(docs["text"], gains, longest, docs.sparkSession).alias("w"))
    scored = stored(weighed.select("doc_id", "w.*").withColumn("score", F.col("weight") + random_gain(F.col("doc_id"), seed)))
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    key = F.struct((-F.col("score")).alias("score"), "doc_id")
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = scored.filter(able).count() * percent // 100
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    won = able & (key <= key_at(scored.filter(able).select(key.alias("key")), drawn))
    winners = ranked(scored.filter(won).select(columns))
    # Repeated rows can share the last place.
    places = winners.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return places.union(scored.filter(~won | won.isNull()).select(*columns, F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    return resample_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
