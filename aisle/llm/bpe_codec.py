"""Byte-level BPE encoding and decoding.

Merging follows the ranks of a tiktoken vocabulary.  For each piece of text a
segment tree over its byte positions holds the rank of every pair of
neighbouring parts; its root is the lowest rank, leftmost on ties.  A merge
updates three leaves, so a piece of n bytes takes O(n log n) steps however
long it is.  Short pieces are merged side by side in numpy, long ones alone.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm.pretokens import by_size, chunks, pieces
from aisle.llm.text import read_table, text_or_empty, tokenizer_file

NO_PAIR = 1 << 62
SIDE_BY_SIDE_BYTES = 63
CODEC_COLUMNS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines of a tiktoken rank file."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line)}


class ByteBpe:
    """Encodes text to token ids and ids back to bytes; special strings are plain text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.none = max(self.tokens) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        # Every pair of tokens that joins to a token, as one number, and that token.
        joins = sorted((ranks[token[:cut]] * (self.none + 1) + ranks[token[cut:]], rank)
                       for token, rank in ranks.items() for cut in range(1, len(token))
                       if token[:cut] in ranks and token[cut:] in ranks)
        self.pairs, self.joined = np.array(joins).T.copy()

    def encode_long(self, piece: bytes) -> list[int]:
        """Token ids of one piece of any length."""
        ranks, n = self.ranks, len(piece)
        size = 1 << (n - 1).bit_length()
        tree = [NO_PAIR] * (2 * size)
        ends = list(range(1, n + 1))
        before = list(range(-1, n - 1))

        def put(leaf: int, rank: int | None) -> None:
            node, value = size + leaf, NO_PAIR if rank is None else rank * size + leaf
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value

        for i in range(n - 1):
            put(i, ranks.get(piece[i:i + 2]))
        while tree[1] != NO_PAIR:
            i = tree[1] % size
            put(ends[i], None)
            end = ends[i] = ends[ends[i]]
            if end < n:
                before[end] = i
            put(i, ranks.get(piece[i:ends[end]]) if end < n else None)
            if before[i] >= 0:
                put(before[i], ranks.get(piece[before[i]:end]))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:ends[i]]])
            i = ends[i]
        return ids

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair joins to, or -1."""
        wanted = left * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.joined[at], -1)

    def _encode_short(self, group: list[bytes], size: int) -> Iterator[list[int]]:
        """Token ids of pieces of fewer than ``size`` bytes, one tree per row.

        Positions past a piece's end hold no token, so they join with nothing.
        """
        rows = np.arange(len(group))
        lengths = np.fromiter(map(len, group), int, len(group))
        inside = np.arange(size) < lengths[:, None]
        parts = np.full((len(group), size), self.none)
        parts[inside] = self.byte_ids[np.frombuffer(b"".join(group), np.uint8)]
        ends = np.tile(np.arange(1, size + 1), (len(group), 1))
        before = np.tile(np.arange(-1, size - 1), (len(group), 1))
        tree = np.full((len(group), 2 * size), NO_PAIR)

        def leaves(found: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(found < 0, NO_PAIR, found * size + at)

        tree[:, size:-1] = leaves(self._pair_ranks(parts[:, :-1], parts[:, 1:]), np.arange(size - 1))
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        while len(rows := rows[tree[rows, 1] != NO_PAIR]):
            rank, i = np.divmod(tree[rows, 1], size)
            absorbed = ends[rows, i]
            end = ends[rows, absorbed]
            parts[rows, i], ends[rows, i], inside[rows, absorbed] = rank, end, False
            before[rows, end] = i
            start = before[rows, i]  # -1 is the last position, which never holds a token
            three, at = np.tile(rows, 3), np.concatenate([absorbed, i, start % size])
            after = self._pair_ranks(rank, parts[rows, end])
            tree[three, size + at] = np.concatenate([
                np.full(len(rows), NO_PAIR), leaves(after, i),
                leaves(self._pair_ranks(parts[rows, start], rank), start)])
            node = (size + at) >> 1
            while node[0]:
                tree[three, node] = np.minimum(tree[three, 2 * node], tree[three, 2 * node + 1])
                node >>= 1
        ids, stop = parts[inside].tolist(), 0
        for count in inside.sum(1).tolist():
            yield ids[stop:stop + count]
            stop += count

    def encode_pieces(self, wanted: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of each of some matches of the split pattern."""
        found, by_length = {}, defaultdict(list)
        for piece in wanted:
            content = piece.encode()
            if content in self.ranks:
                found[piece] = [self.ranks[content]]
            elif len(content) > SIDE_BY_SIDE_BYTES:
                found[piece] = self.encode_long(content)
            else:
                by_length[1 << len(content).bit_length()].append((piece, content))
        for size, group in by_length.items():
            names, contents = zip(*group)
            found.update(zip(names, self._encode_short(list(contents), size)))
        return found

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        split = pieces(text)
        found = self.encode_pieces(set(split))
        return [i for piece in split for i in found[piece]]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


class ChunkEncoder:
    """What ``describe`` makes of the token ids of each chunk of a text.

    Keeps the results for the chunks it has met, at most ``limit`` of them.
    """

    def __init__(self, codec: ByteBpe, describe: Callable, limit: int = 700_000):
        self.codec, self.describe, self.limit = codec, describe, limit
        self.known: dict = {}

    def encode(self, texts: list[str]) -> Iterator[list]:
        """For each text, the described ids of its chunks."""
        for group in by_size(texts):
            cut = [chunks(text) for text in group]
            distinct = set().union(*cut)
            missing = {chunk for chunk in distinct if chunk not in self.known}
            if len(self.known) + len(missing) > self.limit:
                self.known, missing = {}, distinct
            split = {chunk: pieces(chunk) for chunk in missing}
            ids = self.codec.encode_pieces(set().union(*split.values()))
            for chunk, found in split.items():
                self.known[chunk] = self.describe([i for piece in found for i in ids[piece]])
            for chunk_list in cut:
                yield [self.known[chunk] for chunk in chunk_list]


def round_trip(text: Column, content: bytes, spark: SparkSession) -> Column:
    """A struct of token count and digests of the ids and of the decoded bytes of ``text``.

    ``content`` is a rank file's content; its size is that of the vocabulary,
    whatever the corpus.
    """
    shared = spark.sparkContext.broadcast(content)

    @F.pandas_udf(CODEC_COLUMNS)
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = ByteBpe(parse_ranks(shared.value))
        names = {token: str(token) for token in codec.tokens}
        tokens = {name: codec.tokens[token] for token, name in names.items()}
        encoder = ChunkEncoder(codec, lambda ids: " ".join([names[i] for i in ids]))
        for texts in batches:
            rows = []
            for found in encoder.encode(texts):
                line = " ".join(found)
                ids = line.split()
                decoded = b"".join([tokens[i] for i in ids])
                rows.append((len(ids), hashlib.sha256(line.encode()).hexdigest(),
                             hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text_or_empty(text))


def encode_ids(text: Column, content: bytes, spark: SparkSession) -> Column:
    """The token ids of ``text`` as an array; null and empty texts give an empty one."""
    shared = spark.sparkContext.broadcast(content)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = ChunkEncoder(ByteBpe(parse_ranks(shared.value)), tuple)
        for texts in batches:
            yield pd.Series([[i for chunk in found for i in chunk] for found in encoder.encode(texts)],
                            dtype=object)

    return ids(text_or_empty(text))


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id`` with the token count and digests of every row of ``docs``.

    Null and empty texts have no tokens; repeated rows stay; other columns
    are left out.
    """
    with open(rank_file or tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        content = file.read()
    result = docs.select("doc_id", round_trip(docs["text"], content, docs.sparkSession).alias("r"))
    return result.select("doc_id", "r.*")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document and decodes it again."""
    return encode_documents(read_table(spark, data_dir, "documents"))
