"""The audit of filters, importance resampling and toxicity, against plain Python."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from itertools import permutations
from zlib import crc32

from pyspark.sql import functions as F
from rows import ODD, no_docs, odd_docs

from aisle.llm import filter_audit, resample, toxicity
from aisle.llm.text import read_table

LABELS = "doc_id long, quality int, toxic int"


def failed(text, repeats):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, fails in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text), "E": repeats,
    }.items() if fails}


def audit_by_hand(docs, labels):
    """Applies the filters one after another, in every order."""
    first, rows, totals = {}, defaultdict(list), defaultdict(int)
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, source in docs:
        repeats = doc_id is not None and first[text or ""] < doc_id
        rows[source or ""].append((failed(text or "", repeats), *labels.get(doc_id, (None, None))))
    result = {}
    for part, own in rows.items():
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order):
                removed = [row for row in left if letter in row[0]]
                left = [row for row in left if letter not in row[0]]
                totals[part, letter] += len(removed)
                result[part, "".join(order), step + 1] = (
                    len(left), len(removed), sum(letter in row[0] for row in own) - len(removed),
                    sum(row[0] == {letter} for row in own), sum(row[1] == 1 for row in removed),
                    sum(row[2] == 1 for row in removed))
    return {key: (*counts, totals[key[0], key[1][key[2] - 1]]) for key, counts in result.items()}


def check_audit(docs, labels):
    own = {row[0]: row[1:] for row in labels.collect() if row[0] is not None}
    found = {tuple(row[:3]): tuple(row[3:]) for row in filter_audit.audit_filters(docs, labels).collect()}
    assert found == audit_by_hand([tuple(row) for row in docs.select("doc_id", "text", "source").collect()], own)


def test_audit_equals_filters_applied_in_turn(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    check_audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").select("doc_id", "quality", "toxic"))


def test_audit_of_odd_documents(spark):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1), (None, 1, 1), (99, 1, 1)], LABELS)
    check_audit(odd_docs(spark), labels)
    assert filter_audit.audit_filters(no_docs(spark), labels.limit(0)).count() == 0


def test_full_table_of_cells_keeps_repeats_exact(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "MOST_CELLS", 2)
    check_audit(odd_docs(spark), spark.createDataFrame([], LABELS))


def normal_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def draw_by_hand(docs, target):
    source, wanted = (Counter(crc32(w.encode()) % 10_000 for text in texts for w in normal_words(text))
                      for texts in ([text for _, text in docs], target))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000))))
    rows = []
    for doc_id, text in docs:
        words = normal_words(text)
        weight = sum(gain(crc32(w.encode()) % 10_000) for w in words) // max(1, len(words))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(words), weight, score))
    able = sorted((row for row in rows if row[1] >= 20 and row[0] is not None), key=lambda row: (-row[3], row[0]))
    ranks = {row: rank for rank, row in enumerate(able[:len(able) // 10], 1)}
    return {row: ranks.get(row) for row in rows}


def test_drawn_documents_equal_a_full_sort(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = {tuple(row[:4]): row["rank"] for row in resample.benchmark_like_documents(spark, folder).collect()}
    assert found == draw_by_hand([tuple(row) for row in docs.select("doc_id", "text").collect()],
                                 [row.text for row in target.collect()])


def test_drawing_from_odd_documents(spark):
    docs = odd_docs(spark)
    rows = resample.resample_documents(docs, docs.limit(0), percent=50).collect()
    able = sum(1 for doc_id, text, *_ in ODD if doc_id is not None and len(normal_words(text)) >= 20)
    assert len(rows) == len(ODD)
    assert sorted(row["rank"] for row in rows if row["rank"]) == list(range(1, able // 2 + 1))
    assert resample.resample_documents(no_docs(spark), docs).count() == 0


def test_key_at_every_place(spark):
    values = [(3, 1), (3, 1), (1, 2), (1, 1), (9, 0), (3, 2), (3, 1)]
    keys = spark.createDataFrame([(value,) for value in values], "key struct<score:long, doc_id:long>")
    for place, value in enumerate(sorted(values), 1):
        assert tuple(keys.limit(1).select(resample.key_at(keys, place)).first()[0]) == value


def test_runs_of_several_words():
    buckets = resample.RunBuckets()
    n_words, found = resample.text_buckets("One, two  THREE", 3, buckets)
    runs = [b"one", b"two", b"three", b"one two", b"two three", b"one two three"]
    assert n_words == 3 and found.tolist() == [crc32(run) % 10_000 for run in runs]


def test_folding():
    assert toxicity.fold("An 1D10T, іdiоt!") == " an idiot idiot "
    assert toxicity.fold("In 2014 $tupid\n\n") == " in 2014 stupid "


def test_longest_entry_and_exceptions():
    automaton = toxicity.build_automaton({" clow": 1.0, " clown ": 3.0, " clown fish ": 0.0})
    score = lambda text: toxicity.lexicon_density(automaton, text) * (len(text.split()) + toxicity.EXTRA_WORDS)
    assert math.isclose(score("a clown"), 3) and math.isclose(score("clowns"), 1)
    assert score("a clown fish swims") == 0 and score("") == 0


def test_toxic_documents_held_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity.document_toxicity(spark, folder).filter("held_out")
    rows = scored.join(read_table(spark, folder, "labels"), "doc_id").filter("quality = 1").collect()
    caught = [row.predicted for row in rows if row.toxic]
    blamed = [row.predicted for row in rows if not row.toxic]
    assert sum(caught) > 0.9 * len(caught) and sum(blamed) < 0.01 * len(blamed)


def test_toxicity_of_odd_documents(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (None, 1, 1), (3, 1, None)], LABELS)
    for known in (labels, labels.limit(0)):
        rows = toxicity.score_toxicity(docs, known, F.lit(True)).collect()
        assert len(rows) == len(ODD) and all(0 <= row.score <= 1 for row in rows)
    assert toxicity.score_toxicity(no_docs(spark), labels, F.lit(True)).count() == 0
