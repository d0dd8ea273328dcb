"""What the words before a word tell about it, among the words of its class.

The softmax over the words of a class has two kinds of features: the word
before, and that word together with a hash of the one before it.  Words and
contexts are hashed into cells inside many parts.  The number of parts grows
with the corpus, and all occurrences of a context and class meet in one part,
so each softmax is exact there and no task or broadcast holds the whole model.
Contexts of very frequent words are told apart by the word before them, which
also keeps a part from growing with its hottest word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.llm.text import lower_words

CLASSES = 64
CLASS_SLOTS = 1 << 12  # hashed words of one class
SLOTS = CLASSES * CLASS_SLOTS
CONTEXTS = 1 << 14  # hashed contexts of one part
FINER = 1 << 8  # hashed words before the context
PART_TOKENS = 1_000_000
SPLIT_COUNT = 20_000  # a word that occurs more often makes several contexts
BATCH_TOKENS, BATCH_TEXTS = 700_000, 60_000
PAIR_DISCOUNT, TRIPLE_DISCOUNT = 0.7, 0.8
END = b""
SUMS = np.dtype([("place", "<u2"), ("gain", "<f4")])
EVENTS = "part long, batch long, times binary, places binary, cells binary, finer binary"


class WordSlots(dict):
    """The slot of each word met so far; ``slot // CLASS_SLOTS`` is the word's class."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        value = self[word] = crc32(word[-2:]) % CLASSES * CLASS_SLOTS + crc32(word) % CLASS_SLOTS
        return value


def word_slot(word: Column) -> Column:
    """The same slot for a column of binary words."""
    ending = F.when(F.octet_length(word) > 2, F.substring(word, -2, 2)).otherwise(word)
    return F.crc32(ending) % CLASSES * CLASS_SLOTS + F.crc32(word) % CLASS_SLOTS


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers, scattered over 56 bits."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    return values * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(8)


def context_cells(slots: np.ndarray, counts: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part, cell and finer context of each slot from the third on."""
    before, previous, own = slots[:-2], slots[1:-1], slots[2:]
    scattered = mixed(before)
    context = mixed(scattered % (counts[previous] // np.uint64(SPLIT_COUNT) + np.uint64(1)) * np.uint64(SLOTS) + previous)
    part = (context // np.uint64(CONTEXTS) + own // np.uint64(CLASS_SLOTS) * np.uint64(7919)) % np.uint64(parts)
    cell = context % np.uint64(CONTEXTS) * np.uint64(SLOTS) + own
    return part.astype(np.int64), cell.astype(np.uint32), (scattered >> np.uint64(20)).astype(np.uint8)


def packed_events(texts: dict[int, tuple[int, np.ndarray]], batch: int, counts: np.ndarray,
                  parts: int) -> pd.DataFrame:
    """The words of some texts by part, and one row with the keys of the texts.

    ``texts`` holds by key how often each text is learned from, and its slots.
    """
    times, slots = zip(*texts.values())
    part, cell, finer = context_cells(np.concatenate(slots), counts, parts)
    lengths = np.array([len(own) for own in slots])
    # Each text begins with two ends, which are contexts but no words of it.
    place = np.repeat(np.arange(len(texts)), lengths)[2:]
    starts = np.cumsum(lengths)[:-1] - 2
    is_word = np.ones(len(place), bool)
    is_word[starts] = is_word[starts + 1] = False
    order = np.flatnonzero(is_word)
    order = order[np.argsort(part[order], kind="stable")]
    part, cell, finer, place = part[order], cell[order], finer[order], place[order]
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    times = np.array(times, "<u4")[place]
    rows = [(int(part[i]), batch, times[i:j].tobytes(), np.diff(place[i:j], prepend=0).astype("<u2").tobytes(),
             cell[i:j].tobytes(), finer[i:j].tobytes()) for i, j in zip(edges, edges[1:])]
    keys = np.array(list(texts), np.int64).tobytes()
    return pd.DataFrame([*rows, (-1 - batch, batch, None, keys, None, None)],
                        columns=["part", "batch", "times", "places", "cells", "finer"])


def smoothed(context: np.ndarray, seen: np.ndarray, share: np.ndarray, discount: float) -> np.ndarray:
    """Probabilities of a softmax ``share * exp(weight)`` within each context.

    Only words seen in the context have a weight.  It is set where the
    gradient is zero: the expected count equals the count less ``discount``,
    plus the word's share of all that was taken off.
    """
    total, kinds = np.bincount(context, seen)[context], np.bincount(context, seen > 0)[context]
    known = (np.maximum(seen - discount, 0) + discount * kinds * share) / np.maximum(total, 1)
    return np.where(total > 0, known, share)


def runs(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the runs of equal values."""
    return np.cumsum(np.diff(values, prepend=values[:1]) != 0)


def word_gains(cells: np.ndarray, finer: np.ndarray, times: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """For each word of a part, log10 of its probability in context over its share of the class.

    ``times`` says how often each word is learned from; 0 for words that are only scored.
    """
    cells = cells.astype(np.int64)
    in_class = cells % CLASS_SLOTS
    triples, triple = np.unique((cells - in_class) * FINER + finer.astype(np.int64) * CLASS_SLOTS + in_class,
                                return_inverse=True)
    seen = np.bincount(triple, times, len(triples))
    coarse = triples // (CLASS_SLOTS * FINER)
    pairs, pair = np.unique(coarse * CLASS_SLOTS + triples % CLASS_SLOTS, return_inverse=True)
    share = shares[pairs % SLOTS]
    by_pair = smoothed(runs(pairs // CLASS_SLOTS), np.bincount(pair, seen), share, PAIR_DISCOUNT)
    by_triple = smoothed(runs(triples // CLASS_SLOTS), seen, by_pair[pair], TRIPLE_DISCOUNT)
    return np.log10(by_triple / share[pair])[triple]


def context_gains(docs: DataFrame, counts: np.ndarray, shares: np.ndarray) -> DataFrame:
    """``_key`` and ``gain`` for each distinct text of ``docs`` (``text``, ``_key``, ``learned``).

    ``gain`` is log10 of the text's probability with the words before each word
    over that without them, given the classes.  ``counts`` and ``shares`` are
    those of all slots in the texts to learn from.
    """
    parts = int(counts.sum()) // PART_TOKENS + 1
    shared = docs.sparkSession.sparkContext.broadcast((counts.astype(np.uint64), shares))

    def events(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, texts, tokens = WordSlots(), {}, 0
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for text, key, learned in zip(batch["text"], batch["_key"], batch["learned"]):
                if key in texts:
                    texts[key] = (texts[key][0] + learned, texts[key][1])
                    continue
                words = [END, END, *lower_words(text), END]
                texts[key] = (int(learned), np.fromiter(map(slots.__getitem__, words), np.uint64, len(words)))
                tokens += len(words)
                if tokens >= BATCH_TOKENS or len(texts) >= BATCH_TEXTS:
                    yield packed_events(texts, next(numbers), shared.value[0], parts)
                    texts, tokens = {}, 0
        if texts:
            yield packed_events(texts, next(numbers), shared.value[0], parts)

    def part_gains(found: pd.DataFrame) -> pd.DataFrame:
        if found["part"].iloc[0] < 0:
            return pd.DataFrame({"batch": found["batch"], "keys": found["places"], "sums": None})
        places = [np.cumsum(np.frombuffer(row, "<u2"), dtype=np.int64) for row in found["places"]]
        cells, finer, times = (np.frombuffer(b"".join(found[name]), kind)
                               for name, kind in (("cells", "<u4"), ("finer", np.uint8), ("times", "<u4")))
        gains = word_gains(cells, finer, times, shared.value[1])
        sums, start = [], 0
        for own in places:
            first = np.flatnonzero(np.diff(own, prepend=-1))
            row = np.empty(len(first), SUMS)
            row["place"], row["gain"] = own[first], np.add.reduceat(gains[start:start + len(own)], first)
            sums.append(row.tobytes())
            start += len(own)
        return pd.DataFrame({"batch": found["batch"], "keys": None, "sums": sums})

    def text_gains(found: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(found["keys"].dropna().iloc[0], np.int64)
        sums = np.frombuffer(b"".join(found["sums"].dropna()), SUMS)
        return pd.DataFrame({"_key": keys, "gain": np.bincount(sums["place"], sums["gain"], len(keys))})

    return (docs.select("text", "_key", "learned").mapInPandas(events, EVENTS)
            .groupBy("part").applyInPandas(part_gains, "batch long, keys binary, sums binary")
            .groupBy("batch").applyInPandas(text_gains, "_key long, gain double")
            .groupBy("_key").agg(F.max("gain").alias("gain")))
