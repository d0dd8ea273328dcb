"""Scores texts with a hashed maximum-entropy language model.

A word's probability is that of its class after the classes of the two words
before it, times its probability within the class after those words.  Words
fall into classes by a hash of their ending, so unseen words have one too.
The class model is a softmax over features of the context: the class before,
the one before that (a skip), and a hash of both.  Contexts and classes are
counted over the whole training corpus; gradient updates then run over the
partitions of these counts.  Single words are counted exactly, the frequent
ones in a table that every task holds, the others by a join; what the words
before add to that comes from weights that grow with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm.text import lower_words, read_table, stored, text_or_empty
from aisle.llm.word_weights import CLASS_SLOTS, CLASSES, END, SLOTS, context_gains, word_slot

PAIR_FEATURES = 1024
ADDED = 0.1
# Words whose counts every task holds; all others are looked up by a join.
FREQUENT_WORDS = 300_000
UPDATES = 20
FIT_PARTITIONS = 4
CONTEXT = np.arange(CLASSES * CLASSES)
# Rows of the weight matrix that are active in each context: bias, word before, skip, both.
FEATURES = np.column_stack([
    np.zeros_like(CONTEXT), 1 + CONTEXT // CLASSES, 1 + CLASSES + CONTEXT % CLASSES,
    1 + 2 * CLASSES + CONTEXT * 2654435761 % (1 << 32) % PAIR_FEATURES])
WEIGHT_ROWS = 1 + 2 * CLASSES + PAIR_FEATURES


class WordClasses(dict):
    """The class of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = crc32(word[-2:]) % CLASSES
        return value


class WordPlaces(dict):
    """The place of each frequent word; for all others a negative number that tells the class."""

    def __missing__(self, word: bytes) -> int:
        return -1 - crc32(word[-2:]) % CLASSES


def numbers(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """What ``known`` gives for each word."""
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def cells(own: np.ndarray) -> np.ndarray:
    """Context and class of every word from the third on, as one number; ``own`` has the words' classes."""
    return (own[1:-1] * CLASSES + own[:-2]) * CLASSES + own[2:]


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts, with one end a text."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(lower_words(text))
                counts[END] += 1
                if len(counts) > 500_000:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return texts.mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_contexts(texts: DataFrame) -> DataFrame:
    """``context`` and ``n``, how often each class follows it, over all texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, total = WordClasses(), np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, cells(numbers([END, END, *lower_words(text), END], classes)), 1)
        table = total.reshape(-1, CLASSES)
        seen = np.flatnonzero(table.any(axis=1))
        if len(seen):
            yield pd.DataFrame({"context": seen, "n": list(table[seen])})

    parts = texts.mapInPandas(counted, "context long, n array<long>")
    sums = [F.sum(F.col("n")[i]).alias(f"n{i}") for i in range(CLASSES)]
    return parts.groupBy("context").agg(*sums).select("context", F.array(*[f"n{i}" for i in range(CLASSES)]).alias("n"))


def log_probabilities(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural logarithms of each class's probability in each of ``contexts``."""
    logits = weights[FEATURES[contexts]].sum(axis=1)
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def class_sums(contexts: DataFrame, weights: np.ndarray | None = None) -> np.ndarray:
    """How often each class follows each feature in ``contexts``, or is expected to by ``weights``."""
    shared = contexts.sparkSession.sparkContext.broadcast(weights)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((WEIGHT_ROWS, CLASSES))
        for batch in batches:
            context, n = batch["context"].to_numpy(), np.stack(batch["n"].to_numpy())
            if shared.value is not None:
                n = np.exp(log_probabilities(shared.value, context)) * n.sum(axis=1, keepdims=True)
            for feature in FEATURES[context].T:
                np.add.at(sums, feature, n)
        yield pd.DataFrame({"sums": [sums.tobytes()]})

    rows = contexts.mapInPandas(summed, "sums binary").collect()
    shared.unpersist()
    return sum((np.frombuffer(row["sums"]) for row in rows), np.zeros(WEIGHT_ROWS * CLASSES)).reshape(-1, CLASSES)


def fit_classes(contexts: DataFrame, updates: int = UPDATES) -> np.ndarray:
    """The weights of the class model, by gradient updates over all ``contexts``.

    Each update sums the classes expected under the weights so far, per
    feature and partition, and moves the weights by the difference to those
    seen.  There are at most ``CLASSES ** 2`` contexts however large the corpus
    is, so few partitions do, and few sums reach the driver in each update.
    """
    contexts = stored(contexts.repartition(FIT_PARTITIONS))
    seen, weights = class_sums(contexts), np.zeros((WEIGHT_ROWS, CLASSES))
    for _ in range(updates):
        expected = class_sums(contexts, weights)
        weights = weights + (seen - expected) / (np.maximum(seen, expected) + 1) / FEATURES.shape[1] * 2
    return weights


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``docs`` without ``text``, with token counts and log10 probabilities of each text.

    The model learns from the rows where ``training`` holds.  ``base_score``
    is that of single words, ``score`` that of the model; both give a tenth of
    a count to words not seen.  Null texts consist of their end; repeated rows
    are scored and counted as often as they occur.  Columns of ``docs`` with
    the added names are replaced.
    """
    spark = docs.sparkSession
    learned = docs.filter(training).select("text")
    counts = stored(count_words(learned))
    slots = counts.groupBy(word_slot(F.col("word")).alias("k")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    slot_counts, slot_words = (np.bincount(slots["k"].to_numpy(), slots[name].to_numpy(), SLOTS)
                               for name in ("n", "words"))
    tokens, words = int(slot_counts.sum()), int(slot_words.sum())
    slot_sums = (slot_counts + ADDED * slot_words).reshape(CLASSES, CLASS_SLOTS)
    class_sums = slot_sums.sum(axis=1) + ADDED
    # The tenth of a count for words not seen is spread over the slots without words.
    unseen = ADDED / np.maximum((slot_sums == 0).sum(axis=1, keepdims=True), 1)
    shares = np.where(slot_sums == 0, unseen, slot_sums) / class_sums[:, None]
    weights = fit_classes(count_contexts(learned))
    model = (log_probabilities(weights, CONTEXT) / np.log(10) - np.log10(class_sums)).ravel()
    # As columns, these words take a fraction of the driver's memory that a dictionary or rows would.
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    shared = spark.sparkContext.broadcast((model, frequent))

    @F.pandas_udf("n_tokens long, n_frequent long, word_part double, class_part double, rare array<binary>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, frequent = shared.value
        words = frequent["word"].to_pylist()
        places = WordPlaces(zip(words, range(len(words))))
        # The last values are those of other words, whose places count from the end.
        logs = np.append(np.log10(frequent["n"].to_numpy() + ADDED), np.zeros(CLASSES))
        classes = np.append(numbers(words, WordClasses()), np.arange(CLASSES)[::-1])
        for texts in batches:
            rows = []
            for text in texts:
                words = [END, END, *lower_words(text), END]
                place = numbers(words, places)
                rare = [words[i] for i in np.flatnonzero(place[2:] < 0) + 2]
                rows.append((len(words) - 2, len(words) - 2 - len(rare), logs[place[2:]].sum(),
                             model[cells(classes[place])].sum(), rare))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_frequent", "word_part", "class_part", "rare"])

    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rest = [name for name in docs.columns if name not in {"text", *added}]
    key = F.xxhash64(text_or_empty(F.col("text")))
    # Other columns travel in one struct, so that none can clash with those of the parts.
    parts = stored(docs.select(F.struct(F.lit(True).alias("_is_row"), *rest).alias("own"),
                               F.monotonically_increasing_id().alias("_row"), key.alias("_key"),
                               scored(docs["text"]).alias("part"))
                   .select("own", "_row", "_key", "part.*"))
    gains = context_gains(docs.select("text", key.alias("_key"), F.coalesce(training, F.lit(False)).alias("learned")),
                          slot_counts, shares.ravel())
    rare = (parts.select("_row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("_row")
            .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_part")))
    word_part = F.col("word_part") + F.coalesce("rare_part", F.lit(0.0))
    unit = float(np.log10(tokens + ADDED * (words + 1)))
    return parts.join(rare, "_row", "left").join(gains, "_key", "left").select(
        *[F.col("own")[name].alias(name) for name in rest], "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (word_part - F.col("n_tokens") * unit).alias("base_score"),
        (word_part + F.col("class_part") + F.coalesce("gain", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document by a model that learns from nine tenths of them, chosen by a hash of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))
