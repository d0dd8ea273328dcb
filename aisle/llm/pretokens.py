"""Splitting text into the pieces that a byte-level BPE vocabulary encodes one by one."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import regex

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_SPLIT = regex.compile(SPLIT_PATTERN)
# A piece starts at every lone blank between two visible characters, whatever
# stands around it, so text can be cut there and each cut encoded by itself.
_LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")
_BLANK_IN_RUN = re.compile(r" \s|\s |\A | \Z")


@lru_cache(maxsize=1)
def _recent_characters() -> re.Pattern:
    """Characters that Python's tables call unassigned.

    The regex module follows a newer Unicode version than the tokenizer
    libraries and may class these as letters where the libraries don't.
    """
    ranges, start = [], None
    for code in range(sys.maxunicode + 2):
        unassigned = code <= sys.maxunicode and unicodedata.category(chr(code)) == "Cn"
        if unassigned and start is None:
            start = code
        elif not unassigned and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return re.compile(f"[{''.join(ranges)}]")


def pieces(text: str) -> list[str]:
    """The matches of the split pattern in ``text``, in order; they cover it."""
    word = text[1:] if text.startswith(" ") else text
    if word.isalpha():
        return [text]
    if word[:-1].isalpha() and word[-1] in ".,;:!?":
        return [text[:-1], text[-1]]
    if not text.isascii() and _recent_characters().search(text):
        from tokenizers.pre_tokenizers import ByteLevel

        splitter = ByteLevel(add_prefix_space=False, use_regex=True)
        return [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]
    return _SPLIT.findall(text)


def chunks(text: str) -> list[str]:
    """``text`` cut at lone blanks; encoded one by one, they give its tokens."""
    first, *later = (_LONE_BLANK.split(text) if _BLANK_IN_RUN.search(text) else text.split(" "))
    found = [" " + chunk for chunk in later]
    return [first, *found] if first else found


def by_size(texts: Iterable[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive groups of ``texts`` of about ``chars`` characters, or of one longer text."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
