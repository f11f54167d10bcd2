"""Number of tokens in texts under a byte-level byte-pair vocabulary, by merging many words at once.

A text is split into words by the vocabulary's pattern, and each word starts as its bytes. Byte-pair encoding
then joins, again and again, the adjacent pair that stands first in the list of merges. Here all distinct words
of a batch lie behind each other in one array; every round joins each word's first-ranked pair, wherever it
occurs in the word, in all words together. A word that has no pair left is done, and what is left of it is counted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.llm.pieces import Remembered, pieces

#: The words of byte-level vocabularies: contractions, letters, digits or other signs with a space before, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of ASCII characters only.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
NONE = np.iinfo(np.int32).max
#: Texts handled together, by their characters.
BATCH = 1 << 22


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves, others from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts the tokens of texts under the vocabulary in a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            found = json.load(f)
        model, before = found["model"], found["pre_tokenizer"] or {}
        plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        if model["type"] != "BPE" or not plain or found["normalizer"] or model.get("ignore_merges"):
            raise ValueError("not a plain byte-level byte-pair vocabulary")
        special = [regex.escape(t["content"]) for t in found["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        ids = model["vocab"]
        self.size = len(ids)
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in byte_characters().items():
            self.byte_ids[byte] = ids[character]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges])
        self.order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.order]
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.known = Remembered(self.count_pieces)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the list of merges, NONE if it is not there."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.order[at], NONE).astype(np.int32)

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; words must not be empty."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.array([len(d) for d in data], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        counts, active = sizes.copy(), np.arange(len(words))
        if not len(words):
            return counts
        rank = np.full(len(symbols), NONE, np.int32)
        rank[:-1] = self.ranks(symbols[:-1], symbols[1:])
        rank[np.cumsum(sizes) - 1] = NONE  # the last symbol of a word has no pair
        while len(active):
            starts = np.cumsum(sizes) - sizes
            first = np.minimum.reduceat(rank, starts)
            open_ = first != NONE
            if not open_.all():
                counts[active[~open_]] = sizes[~open_]
                kept = np.repeat(open_, sizes)
                symbols, rank, sizes, active, first = symbols[kept], rank[kept], sizes[open_], active[open_], first[open_]
                continue
            # In a run of overlapping pairs, such as in "aaaa", every other one is joined, from the left.
            hits = np.flatnonzero(rank == np.repeat(first, sizes))
            run = np.diff(hits, prepend=-2) != 1
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            ends = rank[hits + 1] == NONE
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(sizes) - 1] = True
            last[hits] |= last[hits + 1] & ends
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            sizes = np.add.reduceat(kept, np.cumsum(sizes) - sizes, dtype=np.int64)
            at = np.cumsum(kept)[hits] - 1
            symbols, rank, last = symbols[kept], rank[kept], last[kept]
            for changed in (at, at[at > 0] - 1):
                inner = changed[~last[changed]]
                rank[changed[last[changed]]] = NONE
                rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        return counts

    def count_pieces(self, found: list[str]) -> list[int]:
        """Tokens of each piece of text."""
        words = [(ASCII_WORDS if x.isascii() else WORDS).findall(x) for x in found]
        ends = np.cumsum([0, *map(len, words)])
        totals = np.append(0, np.cumsum(self.count_words([w for ws in words for w in ws])))
        return np.diff(totals[ends]).tolist()

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; names of special tokens in a text are one token each, NULL texts have none."""
        parts = [self.special.split(text) if text and self.special else [text or ""] for text in texts]
        counts = self.known.of([[x for part in ps for x in pieces(part)] for ps in parts])
        return [len(ps) - 1 + sum(found) for ps, found in zip(parts, counts, strict=True)]


@lru_cache(maxsize=1)
def counter_of(path: str) -> TokenCounter:
    """One counter for all tasks of a worker, so that they share what it remembers."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each whole text under the byte-level vocabulary at `tokenizer_path`; 0 for a NULL or empty text."""

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_of(tokenizer_path)
        for batch in batches:
            group = np.cumsum(batch.str.len().fillna(0)) // BATCH
            yield pd.concat([pd.Series(counter.count(part.tolist())) for _, part in batch.groupby(group.to_numpy())] or [pd.Series([], dtype="int64")])

    return F.pandas_udf(counted, "long")(text)
