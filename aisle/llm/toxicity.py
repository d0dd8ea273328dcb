"""Scores texts for toxicity with a weighted lexicon.

Texts are folded first: lower case, letters of other scripts that look Latin
become Latin, and digits inside words become the letters they stand for.  An
Aho-Corasick automaton finds all entries in one scan.  An entry is a word or
the beginning of one; the longest entry at a word decides.  An exception phrase
is a longer entry without weight, so a word in harmless company doesn't count.
The sum of weights is set against the length of the text.

The lexicon is learned from labelled texts: entries are what toxic texts hold
much more often than others do, exceptions what only harmless texts repeat.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm.text import read_table, text_or_empty

# Cyrillic and Greek letters with the Latin ones they look like.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁԛԝαβεικνορτυχ", "abekmhopctyxijsdqwabeikvoptux"))
# Digits and signs with the letters they replace inside words.
SUBSTITUTES = str.maketrans("0134579@$", "oieastgas")
SIGNS_IN_WORDS = re.compile(r"(?<=[^\W\d_])[0134579@$]+|[0134579@$]+(?=[^\W\d_])")
# Everything in ASCII but letters, digits and the two signs ends a word.
BLANKS = {b: " " for b in range(128) if not chr(b).isalnum() and chr(b) not in "@$"}
FOLDED = str.maketrans(HOMOGLYPHS | {chr(b): " " for b in BLANKS})

SHORTEST, LONGEST = 4, 10
# Labelled rows that the lexicon and the scale of the score are fitted on.
LABELLED_ROWS = 20_000
# Candidate entries taken from toxic texts, most frequent first.
CANDIDATES = 50_000
# Natural logarithm of how much more frequent an entry is in toxic texts.
LEAST_WEIGHT = 2.5
# A text counts as this many words longer, so that one word doesn't decide a short text.
EXTRA_WORDS = 40
THRESHOLD = 0.3


def fold(text: str) -> str:
    """The words of ``text`` in folded form, each between single blanks."""
    words = " ".join(text.lower().translate(FOLDED).split())
    return f" {SIGNS_IN_WORDS.sub(lambda found: found[0].translate(SUBSTITUTES), words)} "


def build_automaton(entries: dict[str, float]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for entry, weight in entries.items():
        automaton.add_word(entry, (len(entry), weight, entry))
    automaton.make_automaton()
    return automaton


def find_entries(automaton, line: str) -> dict[int, tuple[int, float, str]]:
    """The longest entry at each word of a folded text, by where the word begins."""
    if not len(automaton):
        return {}
    return {end - found[0]: found for end, found in automaton.iter(line)}


def lexicon_density(automaton, text: str) -> float:
    """The sum of weights found in ``text`` for each of its words."""
    line = fold(text)
    total = sum(weight for _, weight, _ in find_entries(automaton, line).values())
    return total / (line.count(" ") - 1 + EXTRA_WORDS)


def beginnings(line: str) -> set[str]:
    """All whole words of a folded text, and their beginnings of four to ten letters."""
    words = set(line.split())
    return {f" {word} " for word in words if len(word) >= SHORTEST} | {
        f" {word[:size]}" for word in words for size in range(SHORTEST, min(len(word), LONGEST + 1))}


def count_by_label(texts: DataFrame, find: Callable[[str], Counter | set]) -> DataFrame:
    """``entry`` and its number in ``toxic`` and ``clean`` texts, as ``find`` counts it in each folded text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                totals[toxic == 1].update(find(fold(text)))
        entries = list(totals[0] | totals[1])
        yield pd.DataFrame({"entry": entries, "toxic": [totals[1][e] for e in entries],
                            "clean": [totals[0][e] for e in entries]}).astype({"entry": object})

    counted = texts.mapInPandas(count, "entry string, toxic long, clean long")
    return counted.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(texts: DataFrame, candidates: int = CANDIDATES) -> dict[str, float]:
    """Weighted entries from ``text`` and ``toxic`` (1 or 0) of a bounded number of rows."""
    sizes = {row["toxic"]: row["n"] for row in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return {}
    common = (count_by_label(texts.filter("toxic = 1"), beginnings).filter(F.col("toxic") >= max(4, sizes[1] // 100))
              .orderBy(F.desc("toxic"), "entry").limit(candidates).collect())
    automaton = build_automaton({row["entry"]: 0.0 for row in common})

    def entries_found(line: str) -> Counter:
        """Entries with their repetitions, up to five in a text; and the number of words."""
        if not len(automaton):
            return Counter()
        own = Counter(entry for _, (_, _, entry) in automaton.iter(line))
        return Counter({entry: min(n, 5) for entry, n in own.items()}) + Counter({"": line.count(" ") - 1})

    counts = {row["entry"]: (row["toxic"], row["clean"]) for row in count_by_label(texts, entries_found).collect()}
    toxic_words, clean_words = counts.pop("", (1, 1))
    rate = max(1, clean_words) / max(1, toxic_words)
    weights = {entry: float(np.log((toxic + 0.5) / (clean + 0.5) * rate)) for entry, (toxic, clean) in counts.items()}
    lexicon = {entry: weight for entry, weight in weights.items() if weight >= LEAST_WEIGHT}
    return lexicon | learn_exceptions(texts, lexicon)


def learn_exceptions(texts: DataFrame, lexicon: dict[str, float]) -> dict[str, float]:
    """Phrases of an entry's word and the next one that only harmless texts repeat, with weight 0."""
    automaton = build_automaton(lexicon)

    def phrases(line: str) -> set[str]:
        ends = ((start, line.find(" ", start + 1)) for start in (at + 1 for at in find_entries(automaton, line)))
        pairs = ((start, line.find(" ", end + 1)) for start, end in ends if end > 0)
        return {line[start - 1:end + 1] for start, end in pairs if end > 0}

    found = count_by_label(texts, phrases).filter("clean >= 3 and toxic * 10 <= clean")
    return {row["entry"]: 0.0 for row in found.orderBy(F.desc("clean"), "entry").limit(CANDIDATES).collect()}


def fit_scale(density: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve from densities to labels, by Newton's method."""
    if not len(density):
        return 0.0, -5.0
    inputs = np.column_stack([density * 100, np.ones(len(density))])
    weights, pull = np.zeros(2), np.diag([1e-2, 1e-3])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (toxic - chance) - pull @ weights
        bend = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + pull
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(max(0.0, weights[0]) * 100), float(weights[1])


def text_density(text: Column, lexicon: dict[str, float], spark: SparkSession) -> Column:
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def densities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = build_automaton(shared.value)
        for texts in batches:
            yield pd.Series([lexicon_density(automaton, text) for text in texts], dtype=float)

    return densities(text_or_empty(text))


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column, labelled_rows: int = LABELLED_ROWS,
                   threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on) of every document.

    The lexicon and the scale are learned from at most ``labelled_rows``
    documents for which ``train``, a condition on ``doc_id``, holds; they are
    chosen by a hash of their ids.  A document with several labels counts as
    toxic if one says so; labels without an id or a verdict aren't used.
    Without labels of both kinds every score is low.  Null texts are empty.
    Repeated rows stay; other columns are left out.
    """
    spark = docs.sparkSession
    known = labels.select("doc_id", "toxic").dropna().filter(train).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    texts = (docs.select("doc_id", text_or_empty(docs["text"]).alias("text")).join(F.broadcast(chosen), "doc_id")
             .select("text", "toxic"))
    lexicon = learn_lexicon(texts)
    fitted = texts.select(text_density(texts["text"], lexicon, spark).alias("density"), "toxic").toPandas()
    slope, start = fit_scale(fitted["density"].to_numpy(float), fitted["toxic"].to_numpy(float))
    score = 1 / (1 + F.exp(-(F.lit(slope) * text_density(docs["text"], lexicon, spark) + start)))
    scored = docs.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, by id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
