"""Token counts of whole texts, without building the tokens.

A byte-level tokenizer first cuts a text into pieces (words with the space before
them, numbers, punctuation, white space). Inside a piece, the adjacent pair of
lowest rank is merged again and again. Each merge leaves one symbol less, so the
number of tokens is the number of bytes less the number of merges, and no token
id is ever looked up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from unicodedata import category

import pandas as pd
import regex
from tokenizers import Tokenizer

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import kept_columns, text_or_empty
from strata.sources.tables import read_table

#: How byte-level tokenizers cut texts into pieces, as published with their vocabulary.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
REMEMBERED_BYTES = 64
SHIFT = 32


def byte_letters() -> dict[str, int]:
    """The visible character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenCounter(dict):
    """Number of tokens of every piece seen so far; an unknown piece is merged once and remembered.

    At most ``most`` pieces are remembered, and none of over 64 bytes, so memory stays bounded.
    """

    def __init__(self, tokenizer_json: str, most: int = 600_000):
        super().__init__()
        rules = json.loads(tokenizer_json)
        model, cut = rules["model"], rules["pre_tokenizer"] or {}
        plain = not (rules["normalizer"] or model.get("ignore_merges") or model.get("dropout") or model.get("end_of_word_suffix")
                     or model.get("continuing_subword_prefix") or cut.get("add_prefix_space"))
        if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or not plain:
            raise ValueError("token counts need a plain byte-level BPE tokenizer")
        special = rules["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in special):
            raise ValueError("added tokens that take neighbouring characters aren't supported")
        self.most, self.rules = most, tokenizer_json
        self.pieces = regex.compile(PIECES)
        names = sorted((t["content"] for t in special), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        # Symbols are numbered: the bytes first, then what merges make, in order of rank.
        symbols = byte_letters()
        self.ranks, self.made = {}, []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(symbols[left] << SHIFT | symbols[right], rank)
            self.made.append(symbols.setdefault(left + right, len(symbols)))

    def __missing__(self, piece: str) -> int:
        raw = piece.encode()
        count = len(raw) - self.merges(raw)
        if len(raw) <= REMEMBERED_BYTES:
            self[piece] = count
        return count

    def merges(self, raw: bytes) -> int:
        """How many merges a piece allows, always taking the pair of lowest rank, the leftmost on ties.

        The symbols form a linked list. The heap may hold pairs that an earlier
        merge has changed; they are known by their rank, which no longer fits.
        """
        symbols, end, ranks = list(raw), len(raw), self.ranks
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [ranks[pair] << SHIFT | i for i in range(end - 1) if (pair := symbols[i] << SHIFT | symbols[i + 1]) in ranks]
        heapify(heap)
        done = 0
        while heap:
            rank, i = divmod(heappop(heap), 1 << SHIFT)
            j = after[i]
            if j >= end or symbols[i] < 0 or ranks.get(symbols[i] << SHIFT | symbols[j]) != rank:
                continue
            done += 1
            symbols[i], symbols[j] = self.made[rank], -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (right := ranks.get(symbols[i] << SHIFT | symbols[k])) is not None:
                    heappush(heap, right << SHIFT | i)
            h = before[i]
            if h >= 0 and (left := ranks.get(symbols[h] << SHIFT | symbols[i])) is not None:
                heappush(heap, left << SHIFT | h)
        return done

    @cached_property
    def library_cut(self):
        return Tokenizer.from_str(self.rules).pre_tokenizer.pre_tokenize_str

    def cut(self, text: str) -> list[str]:
        """The pieces of a text. Only the tokenizer's own library can tell what it takes characters
        for that are younger than Python's character tables, so it cuts texts that hold any."""
        if text.isascii() or all(category(c) != "Cn" for c in set(text)):
            return self.pieces.findall(text)
        return [text[a:b] for _, (a, b) in self.library_cut(text)]

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        if len(self) > self.most:
            self.clear()
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.cut(part))) for part in parts)


#: A Python worker keeps its counter, and so the pieces it knows, from task to task.
_COUNTERS: dict[str, TokenCounter] = {}


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Number of tokens of a text column, without begin or end tokens; null counts as empty."""
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if tokenizer_json not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[tokenizer_json] = TokenCounter(tokenizer_json)
        counter = _COUNTERS[tokenizer_json]
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")
    return counted(F.coalesce(text.cast("string"), F.lit("")))


def with_token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Rows are counted one by one: repeated rows all stay, a null or empty text has
    no tokens, a text may have any length. Columns of the three names are replaced.
    """
    added = ["n_bytes", "n_tokens", "over_limit"]
    kept = [F.col(f"`{c}`") for c in kept_columns(docs, added)]
    counted = docs.select(*kept, F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), tokenizer_json).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of all documents, and which of them exceed a context of 512 tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    return with_token_counts(read_table(spark, data_dir, "documents", "doc_id", "text"), tokenizer).drop("text")
