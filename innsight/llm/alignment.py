"""Which tokens of one vocabulary stand for which tokens of another, in the same texts.

Both tokenizers cut a text into byte ranges. Sorted by start, with a running maximum of their ends, the ranges
fall into groups: one ends wherever the next range starts at or after everything before it has ended. Within a
group, tokens whose ranges overlap are paired; a pair whose ranges also end together is a link. How often two
ids are linked in the whole corpus tells how well they correspond.

Words are aligned once for each distinct word that a worker meets, many at a time in numpy.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from innsight.llm.frames import attach, checkpointed
from innsight.llm.pieces import Remembered, pieces
from innsight.llm.tokencounts import byte_characters

#: Distinct words whose alignment a worker remembers, and words encoded in one call.
REMEMBERED, TOGETHER = 500_000, 1024
#: Linked id pairs are joined by broadcast up to this number, of some 40 bytes each.
BROADCAST_PAIRS = 3_000_000
#: Texts handled together.
TEXTS = 500


def coalesce(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each range of A and of B; groups are numbered in the order of the text."""
    starts, ends = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(starts), np.int64)
    groups[order] = np.concatenate([[0], np.cumsum(breaks)])[: len(starts)]
    return groups[: len(start_a)], groups[len(start_a) :]


def overlaps(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all ranges of A and B that share a byte; the ranges of each are ascending and apart."""
    first, last = np.searchsorted(end_b, start_a, "right"), np.searchsorted(start_b, end_a, "left")
    counts = np.maximum(last - first, 0)
    a = np.repeat(np.arange(len(start_a)), counts)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts - first, counts)


class Aligner:
    """Aligns a byte-level `tokenizers` vocabulary (A) with a `sentencepiece` one (B)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        byte = byte_characters()
        vocabulary = {i: token for token, i in self.a.get_vocab().items()}
        # Added tokens may hold other characters; they are never given for plain text.
        self.bytes_a = [bytes(byte.get(c, 0) for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in side]) for side in (self.bytes_a, self.bytes_b))
        ids = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.written = np.array([[f"{i}{sign}" for i in ids] for sign in ",|;"], object)
        # A word can only be encoded alone if no token of B reaches from one word into the next.
        self.by_word = not any("▁" in x.lstrip("▁") for x in names)
        self.known = Remembered(self.align, REMEMBERED)

    def encode(self, words: list[str]) -> Iterator[tuple[int, list[int], list[int]]]:
        """Ids of A and B for stretches of words that lie behind each other, each with its number of words.

        Words begin with a space. One whose bytes the tokens do not give back comes alone and without ids.
        """
        text = "".join(words)
        a, b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:], num_threads=1)
        data = text.encode("utf-8", "surrogatepass")
        if b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b)):
            yield len(words), a, b
        elif len(words) == 1:
            yield 1, [], []
        else:
            yield from self.encode(words[: len(words) // 2])
            yield from self.encode(words[len(words) // 2 :])

    def align(self, words: list[str]) -> list[tuple]:
        """For each word: tokens of A and B, groups, links as 64-bit pairs of ids, groups as text; -1 tokens if it can't be."""
        # A word that ends with white space is encoded alone, as that could join what follows.
        alone = [i for i, w in enumerate(words) if w[-1].isspace()]
        others = [i for i, w in enumerate(words) if not w[-1].isspace()]
        stretches = [[i] for i in alone] + [others[i : i + TOGETHER] for i in range(0, len(others), TOGETHER)]
        usable, ids_a, ids_b = [], [], []
        for places in stretches:
            at = 0
            for count, a, b in self.encode([words[i] for i in places]):
                usable += places[at : at + count] if a else []
                ids_a += a
                ids_b += b
                at += count
        results: list[tuple] = [(-1, 0, 0, b"", "")] * len(words)
        if not usable:
            return results
        # The words lie behind each other, so they are aligned as one long text.
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        end_a, end_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        start_a, start_b = np.append(0, end_a[:-1]), np.append(0, end_b[:-1])
        group_a, group_b = coalesce(start_a, end_a, start_b, end_b)
        a, b = overlaps(start_a, end_a, start_b, end_b)
        linked = end_a[a] == end_b[b]
        links = (ids_a[a[linked]] * len(self.bytes_b) + ids_b[b[linked]]).tobytes()
        # Each id with the sign behind it: a comma, or the end of its group's tokens of A or of B.
        last = (np.diff(group, append=-1) != 0 for group in (group_a, group_b))
        signs = np.concatenate([np.where(end, sign, 0) for end, sign in zip(last, (1, 2), strict=True)])
        order = np.lexsort((np.repeat([0, 1], [len(ids_a), len(ids_b)]), np.concatenate([group_a, group_b])))
        written = self.written[signs, np.concatenate([ids_a, ids_b])][order].tolist()
        word_ends = np.cumsum([len(words[i].encode("utf-8", "surrogatepass")) for i in usable])
        counts = [np.searchsorted(x, word_ends, "right") for x in (end_a, end_b, end_a[a[linked]])]
        counts.append(group_a[counts[0] - 1] + 1)
        before = np.zeros((4, 1), np.int64)
        ends = np.array(counts)
        sizes = np.diff(ends, axis=1, prepend=before)
        text = np.append(0, ends[0] + ends[1]).tolist()
        link = np.append(0, ends[2] * 8).tolist()
        for n, (i, a, b, groups) in enumerate(zip(usable, *sizes[[0, 1, 3]].tolist(), strict=True)):
            results[i] = a, b, groups, links[link[n] : link[n + 1]], "".join(written[text[n] : text[n + 1]])
        return results

    def align_texts(self, texts: list[str | None]) -> list[tuple]:
        """For each text: tokens of A and B, groups, links, checksum of the groups; zeros where it can't be aligned."""
        words = [[x for x in pieces(" " + t) if x] if t and self.by_word else [" " + t] if t else [] for t in texts]
        return [joined(found) for found in self.known.of(words)]


def joined(words: list[tuple]) -> tuple:
    """One result for the words of a text."""
    if not words:
        return 0, 0, 0, b"", ""
    a, b, groups, links, texts = zip(*words, strict=True)
    if min(a) < 0:
        return 0, 0, 0, b"", ""
    return sum(a), sum(b), sum(groups), b"".join(links), hashlib.sha256("".join(texts)[:-1].encode()).hexdigest()


@lru_cache(maxsize=1)
def aligner_of(path_a: str, path_b: str) -> Aligner:
    """One aligner for all tasks of a worker, so that they share what it remembers."""
    return Aligner(path_a, path_b)


def align_documents(docs: DataFrame, path_a: str, path_b: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document with its tokens, groups and links between two vocabularies.

    `n_links` counts the document's links. A link's weight is how often its two ids are linked in all `docs`;
    `count_sum` adds up the weights, and `n_best` counts the links whose weight is the highest that their B id
    has. `groups_sha256` is the checksum of the groups, written as `a1,a2|b1;a3|b2,b3` in decimal ids. A text
    that is NULL, empty, or not given back by the tokens' bytes has zeros and ''. Rows with equal or NULL ids
    stay apart; other columns of `docs` are ignored.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(path_a, path_b)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                a, b, groups, links, checksums = zip(*aligner.align_texts(part.column(1).to_pylist()), strict=True)
                offsets = np.cumsum([0, *map(len, links)]) // 8
                codes = np.frombuffer(b"".join(links), np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0), "n_a": pa.array(a, pa.int64()), "n_b": pa.array(b, pa.int64()),
                    "n_groups": pa.array(groups, pa.int64()),
                    "links": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(codes)),
                    "groups_sha256": pa.array(checksums, pa.string()),
                })

    schema = "doc_id long, n_a long, n_b long, n_groups long, links array<long>, groups_sha256 string"
    size_b = SentencePieceProcessor(model_file=path_b).get_piece_size()
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    # Rows are numbered after the checkpoint, so a repeated task numbers them alike.
    found = checkpointed(texts.mapInArrow(aligned, schema)).withColumn("row", F.monotonically_increasing_id())
    links = found.select("row", F.explode("links").alias("pair"))
    counts = links.groupBy("pair").agg(F.count("*").alias("weight")).withColumn("id_b", F.col("pair") % size_b)
    top = F.max("weight").over(Window.partitionBy("id_b"))
    weights = checkpointed(counts.select(F.col("pair").alias("linked"), "weight", (F.col("weight") == top).alias("best")))
    sums = (
        attach(links, weights, F.col("pair") == F.col("linked"), "inner", BROADCAST_PAIRS)
        .groupBy(F.col("row").alias("of_row"))
        .agg(F.count_if("best").alias("n_best"), F.sum("weight").alias("count_sum"))
    )
    zero = F.lit(0).cast("long")
    documents = found.withColumn("n_links", F.size("links").cast("long")).drop("links")  # so that links stay where they are
    return documents.join(sums, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )
