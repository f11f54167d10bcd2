"""Words of UTF-8 texts as 64-bit hashes, computed with numpy over whole byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Longest stretch of a text handled at once; longer texts are cut at word ends.
SLICE = 1 << 20
#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True

# A random 64-bit value for each byte, equal for A-Z and a-z and 0 for white space.
CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
CODES[65:91] = CODES[97:123]
CODES[SPACES] = 0
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def powers(n: int) -> np.ndarray:
    """FACTOR to the powers 0 to n - 1, modulo 2**64."""
    steps = np.full(n, FACTOR, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mixed(x: np.ndarray) -> np.ndarray:
    """The values of `x` with every bit depending on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """`data` in pieces of about SLICE bytes that end with a byte marked in `ends` (or with the text)."""
    at = 0
    while at < len(data):
        stop = at + SLICE
        while stop < len(data):
            found = np.flatnonzero(ends[data[stop : stop + SLICE]])
            stop += int(found[0]) + 1 if len(found) else SLICE
            if len(found):
                break
        yield data[at:stop]
        at = stop


def starts_and_ends(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of True in `inside` begin and end."""
    padded = np.zeros(len(inside) + 2, np.int8)
    padded[1:-1] = inside
    edges = np.flatnonzero(np.diff(padded))
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word (run of characters other than ASCII white space), A-Z taken as a-z."""
    found = []
    for data in slices(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8), SPACES):
        starts, ends = starts_and_ends(~SPACES[data])
        if len(starts):
            first = starts[0]
            within = np.arange(first, len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
            weight = powers(int((ends - starts).max()) + 1)
            # White space has code 0, so its place in a word's stretch does not matter.
            scaled = CODES[data[first:]] * weight[np.minimum(within, len(weight) - 1)]
            found.append(np.add.reduceat(scaled, starts - first))
    return mixed(np.concatenate(found)) if found else np.empty(0, np.uint64)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Distinct hashes of the runs of `size` words, ascending, as signed 64-bit integers.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return np.empty(0, np.int64)
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * FACTOR + words[i : len(words) - size + 1 + i]
    return np.unique(mixed(total).view(np.int64))
