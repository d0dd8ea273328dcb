"""Token counts of whole texts and of all their prefixes.

``prefix_counts`` is filled from left to right: the tokens of a prefix are
one more than those of the prefix before its last token, which is already in
the table.  The count of a text is the table's last entry, and the
longest prefix within a budget is the last entry that fits, so neither needs
another encoding.  The table can be returned with the counts, and any other
budget or cut is then a look at it.  Chunks of text that were met before bring
their part of the table along.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm.bpe_codec import NO_PAIR, ByteBpe
from aisle.llm.pretokens import chunks, pieces
from aisle.llm.text import read_table, text_or_empty, tokenizer_file

COUNT_COLUMNS = "n_tokens long, fitting_chars long"
TABLE_COLUMN = "prefix_tokens array<int>"
WHITE_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}(?!\Z)")
# Up to this length, merging in a plain list is faster than in a tree.
SHORT_BYTES = 40
LONG_ENDINGS = ("'re", "'ve", "'ll")


def byte_alphabet() -> dict[str, int]:
    """The visible characters that stand for the 256 bytes in a tokenizer's JSON file."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ChunkTables(dict):
    """The token counts of all prefixes of each chunk met so far, as the bytes of 32-bit numbers."""

    def __init__(self, count: Callable[[str], list[int]], limit: int = 700_000, longest: int = 1000):
        super().__init__()
        self.count, self.limit, self.longest = count, limit, longest

    def __missing__(self, chunk: str) -> bytes:
        value = np.array(self.count(chunk)[1:], np.int32).tobytes()
        if len(chunk) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = value
        return value


class PrefixCounter:
    """Token counts under a byte-level BPE vocabulary in a tokenizer's JSON format.

    Its special strings count as one token each where they stand in a text.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        byte_of = byte_alphabet()
        special = {token["content"] for token in spec["added_tokens"]}
        self.codec = ByteBpe({bytes(map(byte_of.__getitem__, token)): rank
                              for token, rank in spec["model"]["vocab"].items() if token not in special})
        self.endings = self._automaton()
        self.follows = lru_cache(maxsize=1 << 18)(self._stay_apart)
        self.counts_of_piece = lru_cache(maxsize=1 << 18)(self.piece_counts)
        self.tables = ChunkTables(self._plain_counts)
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def _automaton(self):
        """Finds all tokens that end at each byte; bytes stand as characters."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for token in self.codec.ranks:
            automaton.add_word(token.decode("latin-1"), token)
        automaton.make_automaton()
        return automaton

    def _stay_apart(self, last: bytes, token: bytes) -> bool:
        """Whether ``token`` after ``last`` is encoded as these two tokens."""
        ranks = self.codec.ranks
        if last + token in ranks:
            return False
        if len(last) + len(token) > SHORT_BYTES:
            return self.codec.encode_long(last + token) == [ranks[last], ranks[token]]
        parts = [bytes([b]) for b in last + token]
        joined = [ranks.get(a + b, NO_PAIR) for a, b in zip(parts, parts[1:])]
        while joined and (lowest := min(joined)) != NO_PAIR:
            i = joined.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_PAIR)
            if i < len(joined):
                joined[i] = ranks.get(parts[i] + parts[i + 1], NO_PAIR)
        return parts == [last, token]

    def piece_counts(self, piece: str) -> list[int]:
        """Token counts of the prefixes of 1, 2, ... characters of one piece.

        A prefix ends with the only token that can follow the last token of
        the prefix before it, so its count is one more than that prefix's.
        """
        content = piece.encode()
        counts, last = [0], [None]
        follows = self.follows
        for end, token in self.endings.iter(content.decode("latin-1")):
            if end + 1 < len(counts):
                continue
            start = end + 1 - len(token)
            if not start or follows(last[start], token):
                counts.append(counts[start] + 1)
                last.append(token)
        if len(content) == len(piece):
            return counts[1:]
        return [counts[end] for end in accumulate(len(character.encode()) for character in piece)]

    def _plain_counts(self, text: str) -> list[int]:
        """Token counts of the prefixes of 0, 1, ... characters of text without special strings."""
        counts = [0]
        for piece in pieces(text):
            before = counts[-1]
            own = self.counts_of_piece(piece) if len(piece) < 50 else self.piece_counts(piece)
            if piece in LONG_ENDINGS:  # cut short, it's an apostrophe and a letter
                own = [own[0], own[0] + 1, *own[2:]]
            counts += [before + n for n in own]
        for run in WHITE_RUN.finditer(text):
            # It is one piece where the text ends with it, else its last character stands apart.
            counts[run.end()] = counts[run.start()] + self.piece_counts(run[0])[-1]
        return counts

    def _plain_table(self, text: str) -> np.ndarray:
        """``_plain_counts`` without the first, put together from the tables of the chunks."""
        parts = list(map(self.tables.__getitem__, chunks(text)))
        inside = np.frombuffer(b"".join(parts), np.int32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // inside.itemsize
        totals = inside[sizes.cumsum() - 1]
        return inside + np.repeat(totals.cumsum(dtype=np.int32) - totals, sizes)

    def prefix_table(self, text: str) -> np.ndarray:
        """Token counts of the prefixes of 0, 1, ... characters of ``text``."""
        table, start = np.zeros(len(text) + 1, np.int32), 0
        for found in self.special.finditer(text):
            # Up to its last character, the special string is plain text.
            table[start + 1:found.end()] = table[start] + self._plain_table(text[start:found.end() - 1])
            table[found.end()] = table[found.start()] + 1
            start = found.end()
        table[start + 1:] = table[start] + self._plain_table(text[start:])
        return table

    def prefix_counts(self, text: str) -> list[int]:
        """``prefix_table`` as a list."""
        return self.prefix_table(text).tolist()


@lru_cache(maxsize=1)
def prefix_counter(content: str) -> PrefixCounter:
    """The counter of a vocabulary; a worker keeps it, and the chunks it knows, from task to task."""
    return PrefixCounter(content)


def fitting_chars(table: Column, budget: int | Column) -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens, from a column of prefix tables."""
    places = F.transform(table, lambda n, i: F.when(n <= budget, i))
    return F.array_max(places).cast("long")


def count_and_fit(text: Column, content: str, budget: int, spark: SparkSession, with_table: bool = False) -> Column:
    """A struct of the token count of ``text``, the characters that ``budget`` tokens hold, and the table if wanted."""
    shared = spark.sparkContext.broadcast(content)
    columns = f"{COUNT_COLUMNS}, {TABLE_COLUMN}" if with_table else COUNT_COLUMNS

    @F.pandas_udf(columns)
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                table = counter.prefix_table(text)
                fits = len(table) - 1 - int(np.argmax(table[::-1] <= budget))
                rows.append((int(table[-1]), fits, table) if with_table else (int(table[-1]), fits))
            yield pd.DataFrame(rows, columns=["n_tokens", "fitting_chars", "prefix_tokens"][:2 + with_table])

    return counts(text_or_empty(text))


def count_document_tokens(docs: DataFrame, budget: int = 512, vocabulary: str | None = None,
                          with_table: bool = False) -> DataFrame:
    """``doc_id``, UTF-8 bytes, tokens, whether they exceed ``budget``, and the prefix that fits.

    ``with_table`` adds ``prefix_tokens``, the counts of the prefixes of 0, 1,
    ... characters; ``fitting_chars`` finds the prefix for any budget in it.
    Null and empty texts have no tokens; repeated rows stay; other columns
    are left out.
    """
    with open(vocabulary or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    counted = docs.select("doc_id", F.octet_length(text_or_empty(docs["text"])).cast("long").alias("n_bytes"),
                          count_and_fit(docs["text"], content, budget, docs.sparkSession, with_table).alias("r"))
    return counted.select("doc_id", "n_bytes", "r.n_tokens", (F.col("r.n_tokens") > budget).alias("over_limit"),
                          "r.fitting_chars", *(["r.prefix_tokens"] if with_table else []))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, against a context of 512 tokens."""
    return count_document_tokens(read_table(spark, data_dir, "documents"))
