"""Cutting texts where no token of a subword vocabulary can reach across."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: A single space between two other characters. Byte-level patterns and piece vocabularies join it to what follows.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: White space that may have to stay with other white space, or that ends the text.
SPACES = re.compile(r"\s\s|\s\Z")


def pieces(text: str) -> list[str]:
    """`text` in pieces, most of them one word with the space before it; joined they are the text again."""
    first, *rest = CUT.split(text) if SPACES.search(text) else text.split(" ")
    return [first, *[" " + x for x in rest]]


class Remembered(dict):
    """Results for pieces, found for all new ones of a batch at once; starts afresh when `limit` pieces are held."""

    def __init__(self, find: Callable[[list[str]], Iterable], limit: int = 1_000_000):
        super().__init__()
        self.find, self.limit = find, limit

    def of(self, lists: list[list[str]]) -> list[list]:
        """The results for each list of pieces, in order."""
        found = [list(map(self.get, pieces)) for pieces in lists]
        gaps = [i for i, results in enumerate(found) if None in results]
        if gaps:
            new = list({x for i in gaps for x, result in zip(lists[i], found[i], strict=True) if result is None})
            results = dict(zip(new, self.find(new), strict=True))
            for i in gaps:
                found[i] = [results[x] if result is None else result for x, result in zip(lists[i], found[i], strict=True)]
            if len(self) + len(results) > self.limit:
                self.clear()
            self.update(results)
        return found
