"""Finds benchmark passages in training documents.

Every window of ten consecutive words of a benchmark item becomes a pattern of
one Aho-Corasick automaton, so each text is scanned once whatever the number
of items.  Matching runs over a normalised text; the words before each match
end map it back to the document's own words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm.text import read_table, text_or_empty

WINDOW_WORDS = 10
# Benchmark text held by one automaton; beyond it, texts are scanned once for each part.
AUTOMATON_BYTES = 16 << 20
# Lower-cases A-Z, keeps digits and a-z and all bytes of non-ASCII letters, blanks the rest.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))
MATCH_COLUMNS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def normal_words(text: str | None) -> list[str]:
    """Words of ASCII letters, digits and non-ASCII characters, one character a byte."""
    return (text or "").encode().translate(NORMAL).decode("latin-1").split()


def windows(words: list[str], length: int = WINDOW_WORDS) -> set[tuple[str, ...]]:
    """All runs of ``length`` words, or all words where there are fewer."""
    if not words:
        return set()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))}


def build_automaton(items: list[tuple[str, str]]):
    """An automaton over the windows of ``(item_id, text)``; values: words, ids of the items."""
    import ahocorasick

    owners = defaultdict(set)
    for item_id, text in items:
        for window in windows(normal_words(text)):
            owners[window].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(f" {' '.join(window)} ", (len(window), sorted(ids)))
    automaton.make_automaton()
    return automaton


def find_windows(automaton, text: str) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Words of ``text``, the merged word ranges that windows cover, and the items found."""
    words = normal_words(text)
    if not words or not len(automaton):
        return len(words), [], []
    found, items, blanks = [], set(), None
    line = f" {' '.join(words)} "
    for end, (length, ids) in automaton.iter(line):
        if blanks is None:
            blanks = [i for i, character in enumerate(line) if character == " "]
        last = bisect_left(blanks, end)
        items.update(ids)
        if found and last - length <= found[-1][1]:
            found[-1] = (min(found[-1][0], last - length), last)
        else:
            found.append((last - length, last))
    return len(words), found, sorted(items)


def match_items(text: Column, items: list[tuple[str, str]], spark: SparkSession) -> Column:
    """A struct of the word count of ``text``, covered word ranges and items found."""
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf(MATCH_COLUMNS)
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(shared.value)
        for texts in batches:
            yield pd.DataFrame([find_windows(automaton, text) for text in texts],
                               columns=["n_words", "spans", "items"])

    return matches(text_or_empty(text))


def covered_words(spans: Column) -> Column:
    """Words in at least one of the half-open ranges ``spans``, which may overlap."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))

    def add(state: Column, span: Column) -> Column:
        return F.struct(F.greatest(state["upto"], span["end"]).alias("upto"),
                        (state["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(state["upto"], span["start"])))
                        .alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda state: state["n"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words in benchmark windows) and ``items`` (sorted ids).

    Items without an id or without words match nothing; repeated items count
    once.  Null texts have no words.  Columns of ``docs`` with these names are
    replaced.  A benchmark larger than ``automaton_bytes`` is dealt by a hash
    of its ids over several automata.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // automaton_bytes
    found = []
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        found.append(match_items(F.col("text"), [tuple(row) for row in own.collect()], spark))
    names = [f"_matches_{part}" for part in range(parts)]
    matched = docs.withColumns(dict(zip(names, found)))
    join = lambda field: reduce(F.concat, [F.col(name)[field] for name in names])
    return matched.withColumns({
        "n_words": F.col(names[0])["n_words"], "n_hit": covered_words(join("spans")),
        "items": F.array_sort(F.array_distinct(join("items")))}).drop(*names)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark windows in every document: words hit and a digest of the items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
