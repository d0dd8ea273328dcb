"""Groups near-duplicate documents by SuperMinHash signatures.

Each document's set of word shingles gets a signature whose registers are
ranks in one random permutation per shingle, filled level by level until none
is empty.  Sets that agree on all registers of a band are candidates.  Links
are confirmed on the full sets, and union-find over the links, run as joins,
gives every document the smallest id in its group.

A large group of copies shares its bands, and comparing all its pairs would
cost the square of its size.  Instead the members of a band are compared with
one pivot, then with the most typical member.  What that leaves open is
settled by an exact prefix join: with shingles ordered from rare to common,
similar sets share one so early that only few pairs remain to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aisle.llm.text import lower_words, read_table, stored

# 32 bands of 4 registers miss a pair of similarity 0.8 once in 20 million.
BANDS, BAND_ROWS = 32, 4
REGISTERS = BANDS * BAND_ROWS
SKETCH_COLUMNS = "node long, n long, bands array<long>"
WORD_CACHE = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(words: list[bytes], length: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of runs of ``length`` words, or of all words where there are fewer."""
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(length, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + one[i:len(one) - length + 1 + i])
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The SuperMinHash registers of a non-empty set.

    At level j every shingle draws a number and, by one more step of its own
    shuffle of the registers, the register that number goes to.  A register
    keeps the least number of the first level that reaches it, so the levels
    end once all are filled.
    """
    registers = np.full(REGISTERS, np.uint64(0xFFFFFFFFFFFFFFFF))
    order = np.tile(np.arange(REGISTERS, dtype=np.uint8), (len(shingles), 1))
    rows = np.arange(len(shingles))
    for level in range(REGISTERS):
        drawn = mix(shingles + np.uint64((level + 1) * 0xD1342543DE82EF95 % (1 << 64)))
        pick = level + (drawn & np.uint64(0xFFFFFF)).astype(np.int64) % (REGISTERS - level)
        target = order[rows, pick]
        order[rows, pick] = order[:, level]
        # Seven bits of level before the number's own bits.
        value = (np.uint64(level) << np.uint64(57)) | (mix(drawn) >> np.uint64(7))
        np.minimum.at(registers, target, value)
        if registers.max() < np.uint64(level + 1) << np.uint64(57):
            break
    return registers


def band_hashes(registers: np.ndarray) -> np.ndarray:
    """One hash a band, different between bands."""
    rows = registers.reshape(BANDS, BAND_ROWS)
    value = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return value


def sketch(text: Column, length: int) -> Column:
    """A struct of the shingle set's own hash (null if empty), its size and its bands."""

    @F.pandas_udf(SKETCH_COLUMNS)
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import xxhash

        hashes = WordHashes()
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_hashes(lower_words(text), length, hashes)
                if len(shingles):
                    node = np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)
                    rows.append((node, len(shingles), band_hashes(signature(shingles)).view(np.int64)))
                else:
                    rows.append((None, 0, shingles.view(np.int64)))
            yield pd.DataFrame(rows, columns=["node", "n", "bands"]).astype({"node": "Int64"})

    return sketches(text)


def full_sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``node`` and ``shingles`` of the texts whose hash ``_text`` is in ``wanted``."""

    @F.pandas_udf("array<long>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            yield pd.Series([shingle_hashes(lower_words(text), length, hashes).view(np.int64) for text in texts],
                            dtype=object)

    texts = docs.select(F.xxhash64("text").alias("_text"), "text").join(wanted, "_text").dropDuplicates(["_text"])
    return texts.select("node", shingles("text").alias("shingles"))


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets share at least ``percent`` of their union."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * shared >= percent * (F.size("_a") + F.size("_b") - shared)).select("a", "b"))


def group_links(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for all nodes in ``links`` (a, b).

    Union-find by alternating stars: every node's larger neighbours, then its
    smaller ones, are hung under the least node among them, until nothing moves.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.filter("m < a").select("a", F.col("m").alias("b"))).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = stored((large.join(low, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))).distinct()))
        # Stars all over: no node is both under another one and above a third.
        count = small.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if count == size:
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                small.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges, size = small, count


def with_roots(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the ``root`` of each node, itself where it has no link."""
    rest = members.drop("root")
    return (rest.join(group_links(links), "node", "left")
            .withColumn("root", F.coalesce("root", "node")))


def unsettled(members: DataFrame) -> DataFrame:
    """The rows of bands whose members aren't all in one group."""
    split = (members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .filter("low < high").select("band"))
    return members.join(split, "band", "left_semi")


def ordered_prefixes(sets: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set with their places, as many as must hold one that a similar set shares.

    ``typical`` is how often the set's shingles occur on average.
    """
    shingles = sets.join(nodes, "node", "left_semi").select(
        "node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    sized = shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("uses")), "shingle")
    placed = sized.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("uses", "shingle")))
    placed = placed.withColumn("typical", F.avg("uses").over(Window.partitionBy("node")))
    return placed.filter(100 * (F.col("place") - 1) <= (100 - percent) * F.col("n")).drop("uses")


def prefix_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that can be similar.

    At the first shingle that two sets share, no more than the rest of either
    set can follow; pairs for which that is too little are left out.
    """
    mixed = (prefixes.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .filter("low < high").select("shingle"))
    one = prefixes.join(mixed, "shingle", "left_semi").select("shingle", "node", "root", "n", "place")
    two = one.toDF("shingle", "node_b", "root_b", "n_b", "place_b")
    most = 1 + F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b"))
    return (one.join(two, (one["shingle"] == two["shingle"]) & (F.col("node") < F.col("node_b"))
                     & (F.col("root") != F.col("root_b"))
                     & ((100 + percent) * most >= percent * (F.col("n") + F.col("n_b"))))
            .select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct())


def find_links(docs: DataFrame, found: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets connected by candidate pairs of enough similarity.

    ``found`` has ``node``, ``n``, ``bands`` and ``_text`` of each document.
    """
    nodes = found.filter("node is not null").dropDuplicates(["node"])
    members = nodes.select("node", "_text", "n", F.explode("bands").alias("band"))
    sized = 100 * F.least("n", "pivot_n") >= percent * F.greatest("n", "pivot_n")
    # Every band's member of lowest hash is compared with all others.
    pivots = (members.groupBy("band").agg(F.min(F.struct(F.xxhash64("node"), "node", "n")).alias("p"),
                                          F.count("*").alias("size"))
              .filter("size > 1").select("band", "size", F.col("p.node").alias("pivot"), F.col("p.n").alias("pivot_n")))
    shared = stored(members.join(pivots, "band"))
    sets = stored(full_sets(docs, shared.select("node", "_text").distinct(), length))
    rest = shared.filter("node != pivot")
    pairs = rest.filter(sized).select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    links = stored(confirm(pairs, sets, percent))
    rest = stored(unsettled(with_roots(rest.filter("size > 2").select("node", "n", "band"), links)))
    if rest.isEmpty():
        return links
    # The same with the member whose shingles are most common.
    prefixes = stored(ordered_prefixes(sets, rest.select("node").distinct(), percent))
    rest = rest.join(prefixes.filter("place = 1").select("node", "typical"), "node")
    typical = (rest.groupBy("band").agg(F.max(F.struct("typical", "node", "n", "root")).alias("p"))
               .select("band", F.col("p.node").alias("pivot"), F.col("p.n").alias("pivot_n"),
                       F.col("p.root").alias("pivot_root")))
    pairs = (rest.join(typical, "band").filter(sized & (F.col("root") != F.col("pivot_root")))
             .select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct())
    links = stored(links.union(confirm(pairs, sets, percent)))
    # All that is still possible between different groups.
    pairs = prefix_pairs(stored(with_roots(prefixes, links)), percent)
    return stored(links.union(confirm(pairs, sets, percent)))


def find_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``_text`` (a hash of the text), ``n_shingles``, ``root`` and ``component_id`` of every row.

    ``root`` names the group; it is null where a text has no words.

    ``component_id`` is the smallest id among the documents it is linked with,
    over any number of links, itself included.  Texts without words are linked
    with nothing.  Rows without an id keep their place in a group but don't
    name it.  Repeated rows stay.  Other columns are left out.
    """
    found = stored(docs.select("doc_id", F.xxhash64("text").alias("_text"), sketch(docs["text"], shingle_words).alias("s"))
                   .select("doc_id", "_text", "s.*"))
    rooted = with_roots(found.select("doc_id", "_text", "node", F.col("n").alias("n_shingles")),
                        find_links(docs, found, shingle_words, percent))
    names = rooted.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (rooted.join(names, "root", "left")
            .select("doc_id", "_text", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_near_duplicates(docs, shingle_words=2).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id.

    Of repeated rows one stays.  Rows without an id stay if their whole group has none.
    """
    found = find_near_duplicates(docs, shingle_words, percent)
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.groupBy("doc_id", F.coalesce("root", "_text")).agg(F.min("_text").alias("_text"))
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(kept["doc_id"]) & (keyed["_text"] == kept["_text"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text"]).select(docs.columns)
