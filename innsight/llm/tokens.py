"""Token ids of a corpus in binary files, with document boundaries in Elias-Fano form.

A file holds the ids of many documents one after the other. Where each document ends is a rising sequence of
n numbers up to u; Elias-Fano stores it in about 2 + log2(u / n) bits a number: the low bits of each number
packed side by side, and the high bits as a bit vector in which number i sets bit (high part + i). Sampled
positions of set bits let any boundary be read without the others.

File layout, little-endian: the ids; the documents' ids (int64); the boundaries' low bits, high bits and
samples (each padded to 8 bytes); a footer of 8 uint64: magic, bytes per id, ids, documents, documents with a
NULL id (they come first), low bits per boundary, words of high bits, samples.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from innsight.llm.frames import checkpointed

MAGIC = 0x314B4F54
#: Every so many set bits of the high part, one position is stored.
SAMPLED = 256
#: Ids of pieces of text that a worker remembers, at most; then it starts afresh.
#: More take memory from the tasks that follow and save no time: rare pieces seldom come back.
REMEMBERED = 250_000
#: Pieces encoded in one call of the library.
TOGETHER = 10_000
#: Bytes of text whose pieces are looked up together.
PART = 1 << 22
#: Marks that often follow a word.
MARKS = ".,;:!?"
#: Any white space, with the separators U+001C to U+001F.
WHITE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


@dataclass
class Boundaries:
    """A rising sequence of whole numbers in Elias-Fano form."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Boundaries:
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros((int(ones[-1]) // 64 + 1) * 64 if count else 0, np.uint8)
        high[ones] = 1
        return cls(count, low_bits, padded_bits(low.astype(np.uint8).ravel()), padded_bits(high), ones[::SAMPLED].astype(np.uint64))

    def __getitem__(self, i: int) -> int:
        """Number i, from the sample before it and the few words of high bits after that."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        word, missing = divmod(int(self.samples[i // SAMPLED]), 64)
        bits = int(self.high[word]) >> missing << missing
        missing = i % SAMPLED
        while (ones := bits.bit_count()) <= missing:
            missing -= ones
            word += 1
            bits = int(self.high[word])
        for _ in range(missing):
            bits &= bits - 1
        high = word * 64 + (bits & -bits).bit_length() - 1 - i
        at, shift = divmod(i * self.low_bits, 64)
        pair = int(self.low[at]) | (int(self.low[at + 1]) << 64 if at + 1 < len(self.low) else 0) if self.low_bits else 0
        return high << self.low_bits | pair >> shift & (1 << self.low_bits) - 1


def padded_bits(bits: np.ndarray) -> np.ndarray:
    """0s and 1s packed into 64-bit words, the first in the lowest bit."""
    packed = np.packbits(bits, bitorder="little")
    return np.frombuffer(packed.tobytes().ljust(-(-len(packed) // 8) * 8, b"\0"), "<u8")


class Encoder:
    """Token ids of texts, by a `tokenizers` file.

    The byte-level pattern joins a space to the word behind it and never to what stands before it, so a text may be
    cut before a space unless white space stands on both sides of it. Each different piece of many texts is encoded
    once, and frequent ones are remembered. Names of special tokens inside a text are encoded as the library does by
    default.
    """

    def __init__(self, path: str, end_id: int):
        # Spark runs one task per core; threads of the library would only wait for each other on short pieces.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.kind).tobytes()
        # For single words of ASCII letters, which need no pattern to find them.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = CharDelimiterSplit(" ")
        self.known: dict[str, bytes] = {}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        before = self.tokenizer.pre_tokenizer
        plain = self.tokenizer.normalizer is None and "ByteLevel(add_prefix_space=False" in str(before)
        # Texts that must be encoded as a whole: with a space between white space or a special token, or all of them.
        self.whole = "|".join([f"{WHITE} (?:{WHITE}|$)", *map(re.escape, filter(None, special))]) if plain else ""
        # Tokens that begin with a space, which byte-level vocabularies write as U+0120.
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def joined(self, tokenizer: Tokenizer, pieces: list[str], space: str) -> Iterator[bytes]:
        """The ids of `pieces`, many from one call, as each begins with the only space in it; `space` is written for it."""
        for part in (pieces[i : i + TOGETHER] for i in range(0, len(pieces), TOGETHER)):
            text = "".join(part).replace(" ", space)
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)
            starts, data = (np.flatnonzero(self.opens[ids]) * self.kind.itemsize).tolist(), ids.tobytes()
            yield from map(data.__getitem__, map(slice, starts, [*starts[1:], len(data)]))

    def look_up(self, pieces: list[str]) -> list[bytes]:
        """The ids of different `pieces`, each of which begins with a space."""
        ids = list(map(self.known.get, pieces))
        new = [x for x, found in zip(pieces, ids, strict=True) if found is None]
        # Marks behind a letter or digit are words of their own, so the word before them is encoded once for all.
        stems = [x.rstrip(MARKS) for x in new]
        stems = [s if "0" <= s[-1] < "\u0250" and s[-1].isalnum() else x for s, x in zip(stems, new, strict=True)]
        unknown = set(stems) - self.known.keys()
        plain = [x for x in unknown if x.isascii() and x[1:].isalpha()]
        ends_white = [x for x in unknown if x[-1].isspace()]
        others = list(unknown.difference(plain, ends_white))
        found = dict(zip(plain, self.joined(self.words, plain, " \u0120"), strict=True))
        found.update(zip(others, self.joined(self.tokenizer, others, " "), strict=True))
        found.update((x, self.ids(x).tobytes()) for x in ends_white)
        marks = {x: self.ids(x).tobytes() for x in {x[len(s) :] for s, x in zip(stems, new, strict=True)}}
        own = [(found.get(s) or self.known[s]) + marks[x[len(s) :]] for s, x in zip(stems, new, strict=True)]
        if len(self.known) + len(own) > REMEMBERED:
            self.known = {}
        self.known.update(zip(new, own, strict=True))
        rest = iter(own)
        return [next(rest) if x is None else x for x in ids]

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all `texts` behind each other, the end id after each text, and how many each text has."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, self.whole)
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words = split.flatten().dictionary_encode()
        # No space stands before the first piece of a text, which may be all of it.
        firsts = pc.if_else(whole, texts, pc.list_element(split, 0)).to_pylist()
        pieces = pc.binary_join_element_wise("", words.dictionary, " ").to_numpy(zero_copy_only=False).tolist()
        ids = [*self.look_up(pieces), *(self.ids(x).tobytes() for x in firsts), self.end]
        counts = pc.list_value_length(split).to_numpy()
        starts = np.cumsum(counts) - counts
        pieces = words.indices.to_numpy().copy()
        pieces[starts] = len(words.dictionary) + np.arange(len(texts))
        pieces = np.insert(pieces, starts + counts, len(ids) - 1)
        sizes = np.array(list(map(len, ids))) // self.kind.itemsize
        own = sizes[pieces]
        shift = (np.cumsum(sizes) - sizes)[pieces] - (np.cumsum(own) - own)
        data = np.frombuffer(b"".join(ids), self.kind)[np.repeat(shift, own) + np.arange(own.sum())]
        return data, np.add.reduceat(own, starts + np.arange(len(texts)))

    def encode(self, text: str | None) -> bytes:
        """The ids of `text` and the end id; only the end id for a NULL or empty text."""
        return self.encode_all(pa.array([text], pa.string()))[0].tobytes()


def parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """`batch` in parts with about PART bytes of text in `column`; a longer text is a part of its own."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy().astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // PART
    edges = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), batch.num_rows]
    for start, end in pairwise(edges):
        yield batch.slice(start, end - start)


@lru_cache(maxsize=1)
def encoder_of(path: str, end_id: int) -> Encoder:
    """One encoder for all tasks of a worker, so that they share what it remembers."""
    return Encoder(path, end_id)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Write the token ids of all `docs` to new files in `folder`, in ascending order of id, NULL ids first.

    Returns one row per file: `file`, `part` (its place in the order), `documents`, `tokens`, `start` (tokens of
    all files before). `folder` may be local or any URI that pyarrow opens; all executors must reach it, and
    `tokenizer_path` too. Rows with equal ids follow each other in the order of their texts' hashes. Each
    attempt of a task writes a file of its
    own, and only finished ones are in the result, so lost executors and repeated tasks do no harm.
    """
    end_id, root = int(end_id), folder.rstrip("/")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, context = encoder_of(tokenizer_path, end_id), TaskContext.get()
        store, path = fs.FileSystem.from_uri(root)
        store.create_dir(path, recursive=True)
        name = f"tokens-{context.partitionId():06d}-{context.taskAttemptId()}.bin"
        sizes, keys, nulls = [], [], 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for part in (x for batch in batches for x in parts(batch, 1)):
                ids, counts = encoder.encode_all(part.column(1))
                sizes += counts.tolist()
                nulls += part.column(0).null_count
                keys += part.column(0).fill_null(0).to_pylist()
                out.write(ids.tobytes())
            ends = np.cumsum(np.array(sizes, np.uint64))
            total, marks = int(ends[-1]) if sizes else 0, Boundaries.of(ends)
            out.write(b"\0" * (-total * encoder.kind.itemsize % 8))
            for part in (np.array(keys, "<i8"), marks.low, marks.high, marks.samples):
                out.write(part.tobytes())
            footer = [MAGIC, encoder.kind.itemsize, total, len(sizes), nulls, marks.low_bits, len(marks.high), len(marks.samples)]
            out.write(np.array(footer, "<u8").tobytes())
        yield pa.RecordBatch.from_pydict({"file": [name], "part": [context.partitionId()], "documents": [len(sizes)], "tokens": [total]})

    keys = [F.col("id").asc_nulls_first(), F.col("tie")]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange(*keys).sortWithinPartitions(*keys)
    files = rows.drop("tie").mapInArrow(written, "file string, part long, documents long, tokens long")
    # One row per file, so that a single task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return checkpointed(files).withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """The documents in `files` (as `write_tokens` returns them): `doc_id`, `start`, `ids`.

    `start` counts the ids of all documents before; `ids` are little-endian unsigned 32-bit integers, the end
    id included.
    """
    root = folder.rstrip("/")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(root)
        for batch in batches:
            for file in batch.to_pylist():
                with store.open_input_file(f"{path}/{file['file']}") as f:
                    yield from documents(f, file["start"])

    # One file a task: each file is about one partition's worth of text.
    spread = files.select("file", "start").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def documents(file: pa.NativeFile, start: int, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The documents of one open file, in batches; `start` is added to their places."""
    size = file.size()
    magic, width, total, count, nulls, low_bits, words, samples = np.frombuffer(file.read_at(64, size - 64), "<u8").tolist()
    if magic != MAGIC:
        raise ValueError("not a token file")
    ids_end = -(-total * width // 8) * 8
    tail = np.frombuffer(file.read_at(size - 64 - ids_end, ids_end), "<u8")
    keys, low, high, sample = np.split(tail, np.cumsum([count, -(-count * low_bits // 64), words]))
    marks = Boundaries(count, low_bits, low, high, sample[:samples])
    at = 0
    for first in range(0, count, rows):
        found = range(first, min(first + rows, count))
        ends = [marks[i] for i in found]
        ids = np.frombuffer(file.read_at((ends[-1] - at) * width, at * width), f"<u{width}").astype("<u4")
        starts = [at, *ends[:-1]]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array([None if i < nulls else int(keys[i].view("<i8")) for i in found], pa.int64()),
            "start": pa.array([start + s for s in starts], pa.int64()),
            "ids": pa.array([ids[a - at : b - at].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
        })
        at = ends[-1]


def default_tokenizer() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
