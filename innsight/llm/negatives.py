"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are integer inner products, so they and their ties are exact. Few of them are computed where vectors
form groups: each row belongs to the nearest of some reference directions and stores its angle to it. Rows
sorted by that angle are cut into windows. By the triangle inequality an anchor's own angle to the reference
bounds its angle to every row of a window, and with the norms its scores; only windows whose bounds meet the
scores in question are scored. On vectors without any groups the bounds exclude little.

Anchors and rows meet in blocks of bounded size, each in one task, joined by block numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.frames import checkpointed

#: Components become whole numbers of this part of 1.
SCALE = 256
#: Number of reference directions, and of rows that they are chosen from.
REFERENCES, REFERENCE_SAMPLE = 16, 1000
#: Rows and anchors that one task holds, at most, and rows in a window.
ROWS, ANCHORS, WINDOW = 65_536, 16_384, 512
#: Anchors scored against a window at once.
AT_ONCE = 1024
#: Longer vectors take no part: their scores might not fit into 64 bits.
LONGEST = 2.0**27

VECTOR = "id long, label long, asks boolean, vector array<int>, cell int, angle double"


def whole_vectors(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors of a batch of `id`, `label`, `vector`, by length: their places and whole components."""
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False), nan=-1).astype(np.int64)
    lengths[batch.column("label").is_null().to_numpy(zero_copy_only=False)] = -1
    lengths[batch.column("id").is_null().to_numpy(zero_copy_only=False)] = -1
    for length in np.unique(lengths[lengths >= 0]):
        places = np.flatnonzero(lengths == length)
        parts = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False)
        found = np.floor(SCALE * parts.astype(float)).reshape(len(places), length)
        usable = np.isfinite(found).all(1)
        usable[usable] = np.linalg.norm(found[usable], axis=1) < LONGEST
        yield places[usable], found[usable]


def angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each unit direction; a right angle for a vector of zeros."""
    vectors = vectors.astype(float)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ directions.T / np.where(norms == 0, 1, norms), -1, 1))


def spread_directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors far from each other: each is the row with the largest angle to all chosen before."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.ones((1, vectors.shape[1])) / max(1, vectors.shape[1]) ** 0.5
    chosen = [0]
    nearest = units @ units[0]
    while len(chosen) < min(REFERENCES, len(units)) and nearest.min() < 0.999:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


@dataclass
class Windows:
    """Rows of equal length in windows of the same cell and neighbouring angles, with bounds for scores against them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cells: np.ndarray
    angle: tuple[np.ndarray, np.ndarray]
    norm: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, by_label: bool) -> Windows:
        """`by_label` also keeps the labels of a window equal."""
        cells, angle, ids, labels = (table.column(c).to_numpy() for c in ("cell", "angle", "id", "label"))
        groups = labels if by_label else np.zeros_like(labels)
        order = np.lexsort((ids, angle, cells, groups))
        cells, angle, groups = cells[order], angle[order], groups[order]
        vectors = dense(table)[order]
        norms = np.linalg.norm(vectors.astype(float), axis=1)
        first = np.flatnonzero(np.diff(cells, prepend=-1) | np.diff(groups, prepend=groups[:1] - 1))
        starts = np.concatenate([np.arange(a, b, WINDOW) for a, b in zip(first, [*first[1:], len(cells)], strict=True)])
        ends = np.append(starts[1:], len(cells))
        norm = np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts)
        return cls(ids[order], labels[order], vectors, starts, ends, cells[starts], (angle[starts], angle[ends - 1]), norm)

    def bounds(self, vectors: np.ndarray, directions: np.ndarray, which: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each of `vectors` can have with a row of each of `which` windows."""
        own = angles(vectors, directions)[:, self.cells[which]]
        near, far = (x[which] for x in self.angle)
        least = np.maximum(0, np.maximum(own - far, near - own))
        most = np.where(own + far <= np.pi, own + far, np.where(own + near >= np.pi, 2 * np.pi - own - near, np.pi))
        short, long = (np.linalg.norm(vectors.astype(float), axis=1)[:, None] * n[which] for n in self.norm)
        low, high = np.cos(most), np.cos(least)
        # Angles are exact to some 1e-8; the margin covers what that and rounding can do to a score.
        margin = 1 + 1e-6 * long
        return np.where(low < 0, long, short) * low - margin, np.where(high < 0, short, long) * high + margin


def dense(table: pa.Table) -> np.ndarray:
    """The vectors of a table as a matrix, in the smallest type that adds up scores without rounding."""
    flat = table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    longest = np.linalg.norm(flat.astype(float), axis=1).max(initial=0)
    return flat.astype(np.float32 if longest < 2**12 else np.float64 if longest < 2**26 else np.int64)


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    kinds = anchors.dtype, rows.dtype
    kind = np.int64 if np.int64 in kinds else np.promote_types(*kinds)
    return (anchors.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def leading(groups: np.ndarray, values: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest values of each group, ties by id, in that order."""
    order = np.lexsort((ids, -values, groups))
    ranked = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < count]


def nearest_rows(
    rows: Windows, windows: np.ndarray, places: np.ndarray, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray, count: int
) -> list[np.ndarray]:
    """The `count` best-scored rows in `windows` for each vector: its place, the scores and the rows' ids."""
    top = rows.bounds(vectors, directions, windows)[1]
    best = [np.empty(0, np.int64)] * 3
    needed = np.full(len(ids), -np.inf)  # score of the last of the best rows so far
    # Windows that may hold the highest scores come first, so that others can be passed over.
    for w in np.argsort(-top.max(0)):
        a = np.flatnonzero(top[:, w] >= needed)
        span = slice(rows.starts[windows[w]], rows.ends[windows[w]])
        found = scores(vectors[a], rows.vectors[span])
        at, row = np.nonzero((found >= needed[a, None]) & (ids[a, None] != rows.ids[span]))
        new = a[at], found[at, row], rows.ids[span][row]
        best = [np.concatenate(x) for x in zip(best, new, strict=True)]
        kept = leading(*best, count)
        best = [x[kept] for x in best]
        last = np.flatnonzero(np.diff(best[0], append=-1))
        full = last[last + 1 - np.searchsorted(best[0], best[0][last]) == count]
        needed[best[0][full]] = best[1][full]
    return [places[best[0]], *best[1:]]


def positives_in(rows: Windows, anchors: pa.Table, directions: np.ndarray, count: int) -> pa.Table:
    """The `count` best rows of its own label for each anchor."""
    ids, labels, vectors = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), dense(anchors)
    parts = [[np.empty(0, np.int64)] * 3]
    of_window = rows.labels[rows.starts]  # ascending
    order = np.argsort(labels, kind="stable")
    for asking in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        first, end = (np.searchsorted(of_window, labels[asking[0]], side) for side in ("left", "right"))
        for a in np.array_split(asking, -(-len(asking) // AT_ONCE)):
            parts.append(nearest_rows(rows, np.arange(first, end), a, ids[a], vectors[a], directions, count))
    best = [np.concatenate(x) for x in zip(*parts, strict=True)]
    return pa.table({"anchor_id": ids[best[0]], "score": best[1], "id": best[2]})


def negatives_in(rows: Windows, anchors: pa.Table, directions: np.ndarray, count: int, share: tuple[int, int]) -> pa.Table:
    """For each anchor and positive, the `count` best rows of other labels in the share of the positive's score."""
    ids, labels, vectors = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), dense(anchors)
    lists = anchors.column("positives").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    width = int(sizes.max(initial=0))
    flat = lists.flatten()
    slot = np.arange(width) < sizes[:, None]
    positive, score = np.zeros((2, len(ids), width), np.int64)
    positive[slot], score[slot] = flat.field("id").to_numpy(), flat.field("score").to_numpy()
    # A negative's score s meets low * score <= 100 * s <= high * score; both limits as whole scores.
    low = np.where(slot, -(-share[0] * score // 100), 1)
    high = np.where(slot, share[1] * score // 100, 0)
    least, most = np.where(low <= high, low, 2**62).min(1), np.where(low <= high, high, -(2**62)).max(1)
    under, over = rows.bounds(vectors, directions, slice(None))
    meets = (under <= most[:, None]) & (over >= least[:, None])
    best = [np.empty(0, np.int64)] * 3
    for w in range(len(rows.starts)):
        span, a = slice(rows.starts[w], rows.ends[w]), np.flatnonzero(meets[:, w])
        for a in np.array_split(a, -(-len(a) // AT_ONCE)) if len(a) else []:
            found = scores(vectors[a], rows.vectors[span])
            within = (found >= least[a, None]) & (found <= most[a, None]) & (labels[a, None] != rows.labels[span])
            at, row = np.nonzero(within)
            anchor, value, other = a[at], found[at, row], rows.ids[span][row]
            for k in range(width):
                fits = np.flatnonzero((value >= low[anchor, k]) & (value <= high[anchor, k]))
                new = anchor[fits] * width + k, value[fits], other[fits]
                new = [x[leading(*new, count)] for x in new]
                best = [np.concatenate(x) for x in zip(best, new, strict=True)]
        if len(best[0]) > 4 * count * width * len(ids) or w == len(rows.starts) - 1:
            best = [x[leading(*best, count)] for x in best]
    anchor, k = np.divmod(best[0], max(width, 1))
    return pa.table({
        "anchor_id": ids[anchor], "place": k, "positive_id": positive[anchor, k], "positive_score": score[anchor, k],
        "negative_id": best[2], "negative_score": best[1],
    })


def indexed(rows: DataFrame) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Usable rows as whole vectors with their nearest reference and angle to it, and the references by vector length."""
    sample = rows.where(F.size("vector") >= 0).orderBy(F.xxhash64("id"), "id").limit(REFERENCE_SAMPLE).toArrow()
    references = {v.shape[1]: spread_directions(v) for _, v in whole_vectors(sample) if len(v)}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, vectors in whole_vectors(batch):
                length = vectors.shape[1]
                turned = angles(vectors, references.get(length, spread_directions(np.zeros((1, length)))))
                offsets = np.arange(len(places) + 1, dtype=np.int32) * length
                kept = batch.take(pa.array(places))
                yield pa.RecordBatch.from_pydict({
                    "id": kept.column("id"), "label": kept.column("label"), "asks": kept.column("asks"),
                    "vector": pa.ListArray.from_arrays(pa.array(offsets), pa.array(vectors.astype(np.int32).ravel())),
                    "cell": pa.array(turned.argmin(1).astype(np.int32)), "angle": pa.array(turned.min(1)),
                })

    return checkpointed(rows.mapInArrow(place, VECTOR)), references


def mine_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    share: tuple[int, int] = (50, 95),
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """Up to `negatives` hard negatives for each anchor and each of its up to `positives` positives.

    Anchors are the rows where `is_anchor` holds. An anchor's positives are the best-scored other rows of its
    label. Negatives have another label and a score between the two percentages of `share` of the positive's
    score; the best come first, ties by smaller id. A positive without any has no row.

    Rows with a NULL id, label or vector, or with a component that is NULL or not finite, take no part, nor do
    vectors too long for 64-bit scores. Vectors of different lengths are never compared. Rows with the
    anchor's id are the anchor itself; other repeated rows count each.
    """
    columns = [F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), is_anchor.alias("asks")]
    index, references = indexed(rows.select(*columns, F.col(vector_column).cast("array<double>").alias("vector")))
    # One anchor for each id, also where rows are repeated. The alias makes its id another column than the rows' own,
    # without which Spark drops one of them when only some columns of the result are asked for.
    anchor = F.min(F.struct("label", "vector", "cell", "angle")).alias("anchor")
    anchors = checkpointed(index.where("asks").groupBy(F.col("id").alias("id")).agg(anchor).select("id", "anchor.*"))
    total, asked = index.count(), anchors.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-total // ROWS), min(cores, -(-total // 4096)), 1)
    groups = max(-(-asked // ANCHORS), 1)
    block = ["length", "part", "group"]

    def blocks(found: DataFrame, own: str, count: int, others: str, copies: int):
        """`found` dealt into `count` equal blocks, each copied for all blocks of the other side."""
        # Row numbers of a checkpointed table: a repeated task gives the same ones.
        dealt = found.withColumn(own, F.monotonically_increasing_id() % count).withColumn("length", F.size("vector"))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))
        return dealt.withColumn(others, every).groupBy(*block)

    row_blocks = blocks(index.drop("asks"), "part", parts, "group", groups)

    def search(find, by_label: bool, schema: str):
        empty = pa.schema([(f.split()[0], pa.int64()) for f in schema.split(", ")]).empty_table()

        def in_block(key: tuple, own: pa.Table, asking: pa.Table) -> pa.Table:
            if not own.num_rows or not asking.num_rows:
                return empty
            length = key[0].as_py()
            directions = references.get(length, spread_directions(np.zeros((1, length))))
            return find(Windows.of(own, by_label), asking, directions)

        return in_block

    def best(found: DataFrame, keys: list[str], value: str, name: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(value), name)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    schema = "anchor_id long, score long, id long"
    nearest = row_blocks.cogroup(blocks(anchors, "group", groups, "part", parts)).applyInArrow(
        search(lambda r, a, d: positives_in(r, a, d, positives), True, schema), schema
    )
    nearest = best(nearest, ["anchor_id"], "score", "id", positives)
    nearest = nearest.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    asking = checkpointed(anchors.join(nearest, F.col("id") == F.col("anchor_id")).drop("anchor_id"))
    schema = "anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = row_blocks.cogroup(blocks(asking, "group", groups, "part", parts)).applyInArrow(
        search(lambda r, a, d: negatives_in(r, a, d, negatives, share), False, schema), schema
    )
    ranked = best(found, ["anchor_id", "place"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
