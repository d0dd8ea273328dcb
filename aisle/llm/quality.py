"""Quality rules and an isolation forest over their statistics.

Rules count what junk has too much of: symbols, repeated lines and phrases,
capitals, one word again and again.  An isolation forest grown on documents
labelled good turns the statistics into one number: random splits set apart
quickly whatever lies where good documents don't.  Labelled rows also decide
from which average path length on a document is kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aisle.llm.text import read_table, text_or_empty

SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capital_words", "n_marks", "n_same_words"]
# Labelled rows used to grow the forest and to place its threshold.
LABELLED_ROWS = 20_000


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word phrase found twice or more, its first place included."""
    phrases = list(zip(*(words[i:] for i in range(PHRASE_WORDS))))
    if len(set(phrases)) == len(phrases):
        return 0
    counts, covered, upto = Counter(phrases), 0, 0
    for start, phrase in enumerate(phrases):
        if counts[phrase] > 1:
            covered += start + PHRASE_WORDS - max(start, upto)
            upto = start + PHRASE_WORDS
    return covered


def rule_counts(text: str) -> tuple[int, ...]:
    """What the rules count in one text, in the order of ``COUNTS``."""
    content = text.encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            sum(1 for word in words if len(word) > 1 and word.isupper()), sum(map(text.count, "!?")),
            sum(1 for a, b in zip(words, words[1:]) if a == b))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def count_rules(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([rule_counts(text) for text in texts], columns=COUNTS)


def features(counts: pd.DataFrame) -> np.ndarray:
    """Shares per word, line and letter, each from 0 to about 1."""
    words = np.maximum(counts["n_words"], 1)
    return np.column_stack([
        np.minimum(counts["word_chars"] / words, 40) / 40,
        np.minimum(counts["n_symbols"] / words, 1),
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        np.minimum(counts["n_repeat_words"] / words, 1),
        counts["n_capital_words"] / words,
        np.minimum(counts["n_marks"] / words, 1),
        counts["n_same_words"] / words]).astype(float)


class IsolationForest:
    """Random trees over the unit box; a point's path is short where ``rows`` are few."""

    def __init__(self, rows: np.ndarray, trees: int = 100, sample: int = 256, depth: int = 12, seed: int = 7):
        random = np.random.default_rng(seed)
        self.trees = []
        for _ in range(trees):
            chosen = rows[random.choice(len(rows), min(sample, len(rows)), replace=False)]
            self.trees.append(self._grow(chosen, np.zeros(rows.shape[1]), np.ones(rows.shape[1]), 0, depth, random))

    def _grow(self, rows, low, high, level, depth, random):
        if len(rows) <= 1 or level == depth:
            n = len(rows)  # what the rest would add on average, as in a random search tree
            return level + (2 * (np.log(n - 1) + 0.5772) - 2 * (n - 1) / n if n > 2 else max(0, n - 1))
        axis = random.integers(rows.shape[1])
        cut = random.uniform(low[axis], high[axis])
        left = rows[:, axis] < cut
        below, above = high.copy(), low.copy()
        below[axis] = above[axis] = cut
        return (axis, cut, self._grow(rows[left], low, below, level + 1, depth, random),
                self._grow(rows[~left], above, high, level + 1, depth, random))

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """The average path length of each point."""
        total = np.zeros(len(points))
        for tree in self.trees:
            stack = [(tree, np.arange(len(points)))]
            while stack:
                node, chosen = stack.pop()
                if not isinstance(node, tuple):
                    total[chosen] += node
                elif len(chosen):
                    axis, cut, left, right = node
                    below = points[chosen, axis] < cut
                    stack += [(left, chosen[below]), (right, chosen[~below])]
        return total / len(self.trees)


def best_threshold(good: np.ndarray, bad: np.ndarray, cost: float = 5.0) -> float:
    """The path length from which on rows are kept.

    It trades the share of bad rows kept against ``cost`` times the share of
    good rows lost.
    """
    if not len(bad) or not len(good):
        return -np.inf
    cuts = np.append(np.unique(np.concatenate([good, bad])), np.inf)
    lost = np.searchsorted(np.sort(good), cuts) / len(good)
    caught = np.searchsorted(np.sort(bad), cuts) / len(bad)
    best = int(np.argmax(caught - cost * lost))
    return float((cuts[max(0, best - 1)] + cuts[best]) / 2) if np.isfinite(cuts[best]) else np.inf


def fit_forest(labelled: pd.DataFrame) -> tuple[IsolationForest | None, float]:
    """A forest grown on half of the good rows, and a threshold set on all others.

    ``labelled`` has the counts and ``quality`` (1 good, 0 bad).  Without good
    rows there is no forest and every row passes.
    """
    points, good = features(labelled), labelled["quality"].to_numpy() == 1
    own = np.flatnonzero(good)[::2]
    if not len(own):
        return None, -np.inf
    forest = IsolationForest(points[own])
    rest = np.setdiff1d(np.arange(len(points)), own)
    paths = forest.path_lengths(points[rest])
    return forest, best_threshold(paths[good[rest]], paths[~good[rest]])


def base_rules_fail(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated phrases."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the rule counts of its texts."""
    rest = [name for name in docs.columns if name not in COUNTS]
    return docs.select(*rest, count_rules(text_or_empty(docs["text"])).alias("_rules")).select(*rest, "_rules.*")


def labelled_counts(docs: DataFrame, labels: DataFrame, limit: int) -> pd.DataFrame:
    """Counts and quality of at most ``limit`` labelled documents, chosen by a hash of their ids."""
    known = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return (with_counts(found).drop("text").orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).limit(limit)
            .toPandas())


def judge_documents(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` with the rule counts, ``base_failed``, ``path_length`` and ``kept``.

    The forest is fitted on at most ``labelled_rows`` labelled documents; all
    documents are counted and judged.  Null texts have no words and fail.  A
    document with several labels counts as good only if all say so; labels
    without an id or a quality aren't used.  Columns of ``docs`` with these
    names are replaced.
    """
    forest, threshold = fit_forest(labelled_counts(docs, labels, labelled_rows))
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def path_length(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        forest = shared.value
        for counts in batches:
            points = features(pd.DataFrame(dict(zip(COUNTS, counts))))
            yield pd.Series(forest.path_lengths(points) if forest else np.full(len(points), np.inf))

    failed = base_rules_fail(F.col("n_words"), F.col("n_repeat_words"))
    return (with_counts(docs).withColumn("path_length", path_length(*COUNTS)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= threshold)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the verdict on every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge_documents(docs, read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "path_length")
