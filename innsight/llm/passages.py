"""Remove passages of 50 bytes or more that an earlier document already has.

Every 50-byte string of a text is the head of a suffix. Suffixes are dealt out by their anchor, the 20-byte string
inside the head with the lowest hash: equal heads have equal anchors, wherever they stand. Neighbouring heads
mostly share an anchor and travel as one stretch.

Each task keeps a logarithmic family of suffix arrays for its anchors. Documents arrive in order of id. A batch
is sorted into an array of its own and merge-scanned against the levels for heads that are known; what is new
becomes a level, and levels of similar size are merged, so that few levels exist at any time. Only the first
copy of each head is kept. Only matches of at least 50 bytes count, so the arrays order suffixes by a hash of
their heads: any order that puts equal heads together will do.

Whole stretches are looked up first. Where an anchor occurs with different stretches (at the edges of copied
passages), their heads are looked up one by one in a second pass over these places alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.frames import checkpointed
from innsight.llm.words import FACTOR, SLICE, mixed, powers

#: Bytes of the shortest passage removed, and of an anchor.
PASSAGE, ANCHOR = 50, 20
#: Most heads in a stretch; longer runs (of text that repeats itself) are cut.
LONGEST = 32
#: Rows that a task sorts into one array.
BATCH = 1 << 17
#: Rounds in which stretches are looked up, each for its share of the anchors. The texts are cut again in each, and
#: only one round's stretches, which take more room than the texts, are on disk at a time.
ROUNDS = 3
#: Stands for the id of rows without one: after all others.
LAST = 2**63 - 1

VALUES = np.random.default_rng(19).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def scales() -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse, as long as a slice of text."""
    inverse = np.full(SLICE + 2 * PASSAGE, pow(int(FACTOR), -1, 2**64), np.uint64)
    inverse[0] = 1
    return powers(len(inverse)), np.multiply.accumulate(inverse)


def window_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Hashes of all strings of each of the `lengths` in `data`, which is at most a slice."""
    up, down = scales()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * up[: len(data)], out=sums[1:])
    return [mixed((sums[n:] - sums[:-n]) * down[: len(data) - n + 1]) for n in lengths]


def stretches(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a text: anchors, hashes, starts and numbers of heads of its stretches."""
    for at in range(0, max(0, len(data) - PASSAGE + 1), SLICE):
        anchors, heads = window_hashes(data[at : at + SLICE + PASSAGE - 1], ANCHOR, PASSAGE)
        width, low = 1, anchors
        while 2 * width <= PASSAGE - ANCHOR + 1:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        rest = PASSAGE - ANCHOR + 1 - width
        low = np.minimum(low[: len(heads)], low[rest : rest + len(heads)])
        starts = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        sizes = np.diff(np.append(starts, len(low)))
        if sizes.max() > LONGEST:
            parts = -(-sizes // LONGEST)
            first = np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(starts, parts) + LONGEST * (np.arange(parts.sum()) - first)
            sizes = np.diff(np.append(starts, len(low)))
        # Order matters in a stretch, so each head's hash is scaled by its place.
        place = np.arange(len(low)) - np.repeat(starts, sizes)
        whole = np.add.reduceat(heads * scales()[0][place + 1], starts)
        yield low[starts].view(np.int64), mixed(whole + sizes.astype(np.uint64)).view(np.int64), starts + at, sizes


class SuffixArrays:
    """A logarithmic family of sorted arrays: each head known so far, the first document with it, and a payload."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, heads: np.ndarray, documents: np.ndarray, payload: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Enter a batch; return the first document of each of its heads, and which rows were kept.

        Later batches must have later documents.
        """
        own, at, back = np.unique(heads, return_index=True, return_inverse=True)
        first, new = documents[at], np.ones(len(own), bool)
        for level in self.levels:
            found = np.minimum(np.searchsorted(level[0], own), len(level[0]) - 1)
            known = level[0][found] == own
            first = np.where(known, level[1][found], first)
            new &= ~known
        if new.any():
            self.levels.append(np.stack([own[new], first[new], *(x[at][new] for x in payload)]))
        while len(self.levels) > 1 and self.levels[-2].shape[1] < 2 * self.levels[-1].shape[1]:
            both = np.concatenate([self.levels.pop(), self.levels.pop()], axis=1)
            self.levels.append(both[:, np.argsort(both[0], kind="stable")])
        kept = np.zeros(len(heads), bool)
        kept[at[new]] = True
        return first[back], kept

    def all(self) -> np.ndarray:
        return np.concatenate(self.levels, axis=1) if self.levels else np.empty((4, 0), np.int64)


def pack(starts: np.ndarray, sizes: np.ndarray, mark: np.ndarray | int) -> np.ndarray:
    """Start (31 bits), number of heads (6 bits) and `mark` (26 bits), which tells texts of equal id apart."""
    return (starts << 32) | (sizes << 26) | mark


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of `batches` as arrays of about BATCH rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BATCH:
            yield [pa.chunked_array(c).to_numpy() for c in zip(*(b.columns for b in held), strict=True)]
            held, rows = [], 0
    if rows:
        yield [pa.chunked_array(c).to_numpy() for c in zip(*(b.columns for b in held), strict=True)]


def cut_texts(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
    """Stretches of texts (id, mark, bytes) whose anchors have their `turn`, as (anchor, stretch, id, place).

    A stretch that an earlier document of the batch has is settled here: it goes out with a negative place and
    its own hash as anchor, so that no frequent passage meets in one task.
    """
    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for key, mark, text in zip(*part.to_pydict().values(), strict=True):
                for found in stretches(np.frombuffer(text, np.uint8)):
                    own = found[0].view(np.uint64) % np.uint64(ROUNDS) == turn
                    anchors, whole, starts, sizes = (x[own] for x in found)
                    for column, values in zip(columns, (anchors, whole, np.full(len(starts), key), pack(starts, sizes, mark)), strict=True):
                        column.append(values)
            if any(map(len, columns[0])):
                anchors, whole, keys, places = map(np.concatenate, columns)
                order = np.lexsort((keys, whole))
                fresh = np.append(True, np.diff(whole[order]) != 0)
                first = np.empty_like(keys)
                first[order] = keys[order][np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
                settled = keys > first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (np.where(settled, whole ^ keys, anchors), whole, keys, np.where(settled, ~places, places))],
                    ["anchor", "stretch", "id", "place"],
                )


def look_up_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places that earlier documents have (`anchor` NULL), and those to look up head by head.

    The latter are all places of a stretch in the first document with it, where other documents have other
    stretches with its anchor.
    """
    index, repeats = SuffixArrays(), []
    for anchors, whole, keys, places in grouped(batches):
        settled = places < 0
        known = settled.copy()
        open_ = ~settled
        if open_.any():
            rows = np.stack([keys[open_], anchors[open_], places[open_]])
            first, kept = index.add(whole[open_], rows[0], rows[1:])
            known[open_] = first < rows[0]
            repeats.append(rows[:, (first == rows[0]) & ~kept])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[known]), pa.array(np.where(settled, ~places, places)[known]), pa.nulls(int(known.sum()), pa.int64())],
            ["id", "place", "anchor"],
        )
    keys, anchors, places = np.concatenate([index.all()[1:], *repeats], axis=1)
    order = np.lexsort((keys, anchors))
    keys, anchors, places = keys[order], anchors[order], places[order]
    firsts = np.flatnonzero(np.append(True, np.diff(anchors) != 0)) if len(keys) else np.empty(0, int)
    lasts = np.append(firsts[1:], len(keys))[: len(firsts)] - 1
    mixed_up = np.repeat(keys[firsts] != keys[lasts], lasts - firsts + 1)
    for i in range(0, int(mixed_up.sum()), BATCH):
        rows = np.flatnonzero(mixed_up)[i : i + BATCH]
        yield pa.RecordBatch.from_arrays([pa.array(x[rows]) for x in (keys, places, anchors)], ["id", "place", "anchor"])


def cut_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes at the open places of texts (id, bytes, places, anchors), to look up head by head."""
    for batch in batches:
        for key, text, places, anchors in zip(*batch.columns, strict=True):
            places, data = places.values.to_numpy(), text.as_buffer()
            pieces = [data[p >> 32 : (p >> 32) + (p >> 26 & 63) + PASSAGE - 1].to_pybytes() for p in places.tolist()]
            yield pa.RecordBatch.from_arrays(
                [anchors.values, pa.array(np.full(len(places), key.as_py())), pa.array(places), pa.array(pieces, pa.binary())],
                ["anchor", "id", "place", "piece"],
            )


def look_up_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the single heads that earlier documents have."""
    index = SuffixArrays()
    for _, keys, places, pieces in grouped(batches):
        for at in range(0, len(keys), 8192):
            key, place = keys[at : at + 8192], places[at : at + 8192]
            data = np.frombuffer(b"".join(pieces[at : at + 8192]), np.uint8)
            sizes = place >> 26 & 63
            ends = np.cumsum(sizes + PASSAGE - 1)
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            heads = window_hashes(data, PASSAGE)[0][np.repeat(ends - sizes - PASSAGE + 1, sizes) + within].view(np.int64)
            documents = np.repeat(key, sizes)
            known = index.add(heads, documents, (documents, documents))[0] < documents
            single = pack(np.repeat(place >> 32, sizes) + within, 1, np.repeat(place & (1 << 26) - 1, sizes))
            yield pa.RecordBatch.from_arrays([pa.array(documents[known]), pa.array(single[known])], ["id", "place"])


def merged_runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends, in bytes, of the maximal runs covered by the heads at `places`."""
    if not len(places):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = np.sort(places)
    starts, ends = places >> 32, np.maximum.accumulate((places >> 32) + (places >> 26 & 63) + PASSAGE - 1)
    fresh = np.append(True, starts[1:] > ends[:-1])
    return starts[fresh], ends[np.append(np.flatnonzero(fresh)[1:] - 1, len(ends) - 1)]


def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of places (the last column) as arrays of the starts and ends of the bytes to remove."""
    for batch in batches:
        runs = [merged_runs(x.values.to_numpy()) for x in batch.column(2)]
        lists = [pa.array([r[i] for r in runs], pa.list_(pa.int64())) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *lists], ["run_id", "run_mark", "starts", "ends"])


def remove_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of each text without the bytes of passages that documents with smaller ids have.

    Returns one row per row of `docs`: `doc_id`, `n_bytes`, `n_removed`, `n_spans` (maximal removed runs) and
    `kept` (the remaining bytes, joined). Texts are taken as UTF-8 bytes and judged as they came in. NULL texts are
    empty; rows with a NULL id come after all others. Rows with equal ids do not match each other. A text may
    have up to 2 GB.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    mark = F.xxhash64(text).bitwiseAND(F.lit((1 << 26) - 1))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), mark.alias("mark"))
    rows = rows.withColumn("id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)))

    def in_order(df: DataFrame) -> DataFrame:
        return df.repartition("anchor").sortWithinPartitions("id")

    def round_of(turn: int) -> DataFrame:
        cut = rows.select("id", "mark", "text").mapInArrow(
            lambda batches: cut_texts(batches, turn), "anchor long, stretch long, id long, place long"
        )
        return checkpointed(in_order(cut).mapInArrow(look_up_stretches, "id long, place long, anchor long"))

    looked_up = reduce(DataFrame.union, map(round_of, range(ROUNDS)))
    text_mark = F.col("place").bitwiseAND(F.lit((1 << 26) - 1))
    by_text = looked_up.groupBy("id", text_mark.alias("mark")).agg(
        F.collect_list(F.when(F.col("anchor").isNull(), F.col("place"))).alias("known"),
        # Copies of a row have the same places, and each copy is joined to all of them.
        F.collect_set(F.when(F.col("anchor").isNotNull(), F.struct("place", "anchor"))).alias("open"),
    )
    by_text = checkpointed(by_text)

    def same_text(key: str, own: str) -> Column:
        return (F.col("id") == F.col(key)) & (F.col("mark") == F.col(own))

    open_places = by_text.where(F.size("open") > 0).select(F.col("id").alias("open_id"), F.col("mark").alias("open_mark"), "open")
    # Lists of places can be as long as the texts, so they are never broadcast by their number.
    opened = rows.select("id", "mark", "text").join(open_places, same_text("open_id", "open_mark"))
    pieces = opened.select("id", "text", "open.place", "open.anchor").mapInArrow(
        cut_places, "anchor long, id long, place long, piece binary"
    )
    heads = in_order(pieces).mapInArrow(look_up_heads, "id long, place long").groupBy("id", text_mark.alias("mark"))
    known = by_text.select("id", "mark", "known").union(heads.agg(F.collect_list("place")))
    runs = known.groupBy("id", "mark").agg(F.flatten(F.collect_list("known")).alias("known")).where(F.size("known") > 0)
    runs = checkpointed(runs.mapInArrow(join_runs, "run_id long, run_mark long, starts array<long>, ends array<long>"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for data, starts, ends in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                data = data.as_py()
                starts, ends = starts.as_py() or [], ends.as_py() or []
                kept.append(b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True)))
                removed.append(len(data) - len(kept[-1]))
                spans.append(len(starts))
            sizes = [len(k) + r for k, r in zip(kept, removed, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.join(runs, same_text("run_id", "run_mark"), "left").select("doc_id", "text", "starts", "ends")
    return found.mapInArrow(keep, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
