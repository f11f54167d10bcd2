"""Hard negatives against brute force, with groups of near vectors, ties, repeated rows and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, vector int"


def vectors(kind: str) -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = []
    for i in range(700):
        near = {"groups": 0.2, "spread": 3.0, "ties": 0.0, "large": 0.5}[kind]
        v = centres[rng.integers(6)] * (rng.integers(1, 4) if kind == "groups" else 1) + rng.normal(size=12) * near
        rows.append((i, int(rng.integers(4)), (v * (3e3 if kind == "large" else 1)).astype(np.float32).tolist(), "x", 1))
    odd = [(701, None, rows[0][2]), (None, 1, rows[0][2]), (702, 1, None), (703, 1, [float("nan")] * 12), (704, 1, [float("inf")] * 12),
           (705, 1, [None] * 12), (700, 1, []), (750, 1, [1.0, 2.0]), (751, 1, [1.0, 2.0]), (752, 2, [1.0, 1.0]), (800, 1, [0.0] * 12), (801, 1, [1e30] * 12)]
    return rows + [(*r, "x", 1) for r in odd] + rows[60:70]


def brute_force(rows: list[tuple]) -> list[tuple]:
    whole = []
    for i, label, v, *_ in rows:
        if None not in (i, label, v) and all(x is not None and np.isfinite(x) and abs(x) < 1e20 for x in v):
            whole.append((i, label, np.floor(256 * np.array(v, float)).astype(np.int64)))
    found = []
    for i, label, v in {r[0]: r for r in whole if r[0] % 50 == 0}.values():
        scored = sorted((-int(v @ w), j, other) for j, other, w in whole if j != i and len(w) == len(v))
        for p, positive, _ in [r for r in scored if r[2] == label][:5]:
            fits = [(-n, j) for n, j, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            found += [(i, positive, k, j, -p, n) for k, (n, j) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("kind", ["groups", "spread", "ties", "large"])
def test_negatives_equal_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(negatives, "WINDOW", 16)
    monkeypatch.setattr(negatives, "ROWS", 300)
    monkeypatch.setattr(negatives, "ANCHORS", 8)
    rows = vectors(kind)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    mined = negatives.mine_negatives(table, F.col("vec_id") % 50 == 0)
    found = sorted(map(tuple, mined.collect()))
    assert found == brute_force(rows) and found
    assert mined.count() == len(found)


def test_no_rows_have_no_negatives(spark):
    assert negatives.mine_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).count() == 0


def test_windows_out_of_reach_are_not_scored(monkeypatch):
    """Of two far groups of vectors only the near one is scored."""
    rng = np.random.default_rng(1)
    near, far = (np.floor(256 * (np.eye(8)[i] * 4 + rng.normal(size=(512, 8)) * 0.05)) for i in (0, 1))
    rows = np.concatenate([near, -far])
    directions = np.eye(8)[:2] * [[1], [-1]]
    turned = negatives.angles(rows, directions)
    import pyarrow as pa

    table = pa.table({"id": np.arange(1024), "label": np.ones(1024, np.int64), "cell": turned.argmin(1).astype(np.int32), "angle": turned.min(1),
                      "vector": pa.array(list(rows.astype(np.int32)), pa.list_(pa.int32()))})
    windows = negatives.Windows.of(table, by_label=False)
    low, high = windows.bounds(near[:5], directions, slice(None))
    exact = near[:5] @ windows.vectors.astype(float).T
    for w, (a, b) in enumerate(zip(windows.starts, windows.ends)):
        assert (low[:, w] <= exact[:, a:b].min(1)).all() and (high[:, w] >= exact[:, a:b].max(1)).all()
    assert (high[:, windows.cells == 1] < 0.5 * exact.max()).all() and (high[:, windows.cells == 0] > 0.5 * exact.max()).all()
