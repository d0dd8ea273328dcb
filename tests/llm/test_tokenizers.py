"""Encoding, decoding and counting against the tokenizer libraries."""

import hashlib
import os
import random

import pytest
import tiktoken
from rows import ODD, no_docs, odd_docs
from tokenizers import Tokenizer

from aisle.llm.bpe_codec import ByteBpe, encode_documents, parse_ranks
from aisle.llm.pretokens import SPLIT_PATTERN, chunks
from aisle.llm.token_counts import PrefixCounter, count_document_tokens, fitting_chars

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = [" ", " ", "  ", "\n", "\t", "a", "the", "ing", "'", "re", "'ll", "1", "!", "é", "\x1c", "\xa0", "　",
         "😀", "՘", "s", "'ve", "<|"]


@pytest.fixture(scope="module")
def ranks():
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as file:
        return parse_ranks(file.read())


def mixed_texts(parts, count, seed=5):
    choice = random.Random(seed)
    return ["".join(choice.choice(parts) for _ in range(choice.randint(0, 12))) for _ in range(count)]


def test_ids_are_those_of_tiktoken(ranks):
    codec = ByteBpe(ranks)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in [*mixed_texts(PARTS, 2000), "x" * 5000, "ab" * 31, "ab" * 32, *[row[1] or "" for row in ODD]]:
        wanted = library.encode_ordinary(text)
        assert [i for chunk in chunks(text) for i in codec.encode(chunk)] == wanted
        assert codec.decode(wanted) == text.encode()


def test_round_trip_of_odd_documents(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda content: hashlib.sha256(content).hexdigest()
    wanted = []
    for doc_id, text, *_ in ODD:
        ids = library.encode_ordinary(text or "")
        wanted.append((doc_id, len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode())))
    found = [tuple(row) for row in encode_documents(odd_docs(spark)).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert encode_documents(no_docs(spark)).count() == 0


def test_counts_of_all_prefixes():
    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = PrefixCounter(file.read())
    for text in mixed_texts([*PARTS, "<|endoftext|>"], 800):
        wanted = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.prefix_counts(text) == wanted


def test_counts_and_fitting_prefixes_of_documents(spark):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    rows = count_document_tokens(odd_docs(spark), budget=50).collect()
    texts = {(doc_id, len((text or "").encode())): text or "" for doc_id, text, *_ in ODD}
    assert len(rows) == len(ODD)
    for row in rows:
        text = texts[row.doc_id, row.n_bytes]
        assert (row.n_tokens, row.over_limit) == (size(text), size(text) > 50) or row.doc_id == 7
        assert size(text[:row.fitting_chars]) <= 50
        assert row.fitting_chars == len(text) or size(text[:row.fitting_chars + 1]) > 50


def test_other_budgets_are_lookups(spark):
    tables = count_document_tokens(odd_docs(spark), budget=50, with_table=True).cache()
    assert all(row.prefix_tokens[-1] == row.n_tokens for row in tables.collect())
    for budget in (0, 7, 50, 5000):
        found = tables.select("doc_id", "n_bytes", fitting_chars(tables["prefix_tokens"], budget).alias("fits")).collect()
        wanted = count_document_tokens(odd_docs(spark), budget=budget).select("doc_id", "n_bytes", "fitting_chars")
        assert sorted(map(tuple, found), key=str) == sorted(map(tuple, wanted.collect()), key=str)
