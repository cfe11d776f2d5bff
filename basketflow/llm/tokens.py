"""Byte-level BPE token ids, computed inside tasks.

Texts in natural language repeat most of their words, so each task keeps the
ids of the words it has met, as packed little-endian unsigned 32-bit integers.
A text's ids are then one ``bytes.join``; only new words reach the tokenizer.
Strings that the vocabulary lists as added tokens have one id each.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

VOCABULARY = "byte_bpe_50k.tiktoken"
# The same vocabulary in the format that also lists its added tokens.
DESCRIPTION = "byte_bpe_50k.json"

# The split rule that belongs to the vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Words kept per Python worker; beyond it the memory starts anew.
MAX_WORDS = 200_000


def added_tokens(path: str) -> dict[str, bytes]:
    """The packed id of each string that a tokenizer description adds to its
    vocabulary, the longest first; only that list of the file is parsed."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    start = text.index("[", text.index('"added_tokens"'))
    listed, _ = json.JSONDecoder().raw_decode(text, start)
    ids = {token["content"]: array("I", [token["id"]]).tobytes() for token in listed}
    return dict(sorted(ids.items(), key=lambda item: -len(item[0])))


class _MixedSpace(Exception):
    """A space next to other white space does not start a word of its own."""


class TokenIds(dict):
    """Maps a word that follows a space to its packed ids, that space included;
    ``of`` gives the ids of a whole text.

    A text is cut before each single space between two visible characters,
    where the split rule always ends a token; texts with other runs of white
    space are encoded whole.
    """

    def __init__(self, tokenizer_dir: str):
        super().__init__()
        with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._added = added_tokens(os.path.join(tokenizer_dir, DESCRIPTION))
        self._added_strings = re.compile(f"({'|'.join(map(re.escape, self._added))})") if self._added else None

    def _encode(self, text: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _MixedSpace
        # A run of letters is one piece of the split rule, and so is a final
        # comma or full stop: neither needs the rule's regular expression.
        letters, end = (word[:-1], word[-1:]) if word[-1:] in (",", ".") else (word, "")
        if letters.isalpha():
            ids = self._encoding._encode_single_piece(" " + letters)
            if end:
                ids = ids + self._encoding._encode_single_piece(end)
            packed = array("I", ids).tobytes()
        else:
            packed = self._encode(" " + word)
        if len(word) < 64:
            self[word] = packed
        return packed

    def of(self, text: str | None) -> bytes:
        """The packed ids of a text; none for a NULL or empty one."""
        if not text:
            return b""
        if self._added_strings and self._added_strings.search(text):
            parts = self._added_strings.split(text)
            return b"".join(self._added[part] if i % 2 else self._of(part) for i, part in enumerate(parts))
        return self._of(text)

    def _of(self, text: str) -> bytes:
        if not text:
            return b""
        if len(self) > MAX_WORDS:
            self.clear()
        first, *rest = text.split(" ")
        if first[-1:].isspace():
            return self._encode(text)
        try:
            return self._encode(first) + b"".join(map(self.__getitem__, rest))
        except _MixedSpace:
            return self._encode(text)


@lru_cache(maxsize=1)
def token_ids(tokenizer_dir: str) -> TokenIds:
    """One ``TokenIds`` per Python worker, so that tasks share the vocabulary."""
    return TokenIds(tokenizer_dir)


def token_count(text: Column | str, tokenizer_dir: str) -> Column:
    """Number of ids of a text column, 0 for NULL or empty texts."""

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = token_ids(tokenizer_dir)
        for texts in batches:
            yield pd.Series([len(ids.of(text)) // 4 for text in texts], dtype="int64")
        # The worker goes on to other tasks, which need its memory.
        ids.clear()

    return count(text)
