"""Totals, stay labels, segments and the stay report against a plain-Python recomputation.

Rows are generated from a fixed seed and mix valid stays of every length
with broken dates, NULL and negative children counts, NULL hotels and
repeated rows.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from innsight import operators as ops
from innsight.schemas import STAY_COLUMNS, STAY_TIE_ORDER
from rows import bookings

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?")
BROKEN = ["", "n/a", "31/12/2021", "2021-02-30", "0000-00-00", "2021-1-5", None]


def parse(text):
    if text is None or not DATE.fullmatch(text) or text[:4] == "0000":  # year 0 is not a calendar year
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def label(n):
    if n is None:
        return "err_data"
    if n == 1:
        return "short_stay"
    if 2 <= n <= 7:
        return "standard_stay"
    if 8 <= n <= 14:
        return "standard_extended_stay"
    if 15 <= n <= 28:
        return "long_stay"
    return "err_data"


def generate(seed, n=600):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        ci = dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(400))
        stay = rng.choice([-3, 0, 1, 2, 5, 7, 8, 11, 14, 15, 20, 28, 29, 45, 300])
        ci_text = ci.isoformat() + rng.choice(["", "", "", " 14:00:00"])
        co_text = (ci + dt.timedelta(days=stay)).isoformat()
        if rng.random() < 0.08:
            ci_text = rng.choice(BROKEN)
        if rng.random() < 0.05:
            co_text = rng.choice(BROKEN)
        hotel = rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, None])
        children = rng.choice([0, 0, 0, 1, 2, 3, -1, None])
        row = (i, hotel, ci_text, co_text, children)
        out.append(row)
        if rng.random() < 0.05:
            out.append(row)
    return out


def nights_of(row):
    ci, co = parse(row[2]), parse(row[3])
    return None if ci is None or co is None else (co - ci).days


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_against_python(spark, seed):
    data = generate(seed)
    df = bookings(spark, data)

    totals = defaultdict(lambda: None)
    for r in data:
        key = None if r[1] is None else str(r[1])
        n = nights_of(r)
        totals.setdefault(key, None)
        if n is not None:
            totals[key] = (totals[key] or 0) + n
    assert {r.hotel_id: r.days_spent for r in ops.hotel_total_days(df).collect()} == dict(totals)

    types = [(r[0], r[1], nights_of(r), label(nights_of(r))) for r in data]
    assert sorted(map(tuple, ops.booking_stay_types(df).collect()), key=repr) == sorted(types, key=repr)

    for flag in (True, False):
        want = Counter((r[1], label(nights_of(r))) for r in data
                       if r[4] is not None and ((r[4] != 0) == flag))
        got = Counter(tuple(r) for r in ops.classified_stays(df, flag).collect())
        assert got == want

    counts = defaultdict(Counter)
    for r in data:
        if r[1] is not None:
            counts[r[1]][label(nights_of(r))] += 1
    want_report = {}
    for hotel, c in counts.items():
        top = max(c[s] for s in STAY_TIE_ORDER)
        best = next(s for s in STAY_TIE_ORDER if c[s] == top)
        want_report[hotel] = tuple(c[s] for s in STAY_COLUMNS) + (best,)
    got_report = {r.hotel_id: tuple(r)[1:] for r in ops.stay_report(ops.booking_stay_types(df)).collect()}
    assert got_report == want_report

    lookup = {r.hotel_id for r in ops.lookup_stay_report(
        ops.stay_report(ops.booking_stay_types(df)), labels=None, hotel_ids=[1, 2]).collect()}
    assert lookup == {1, 2} & set(want_report)


@pytest.mark.parametrize("seed", [4, 5])
def test_counting_by_nights_equals_counting_labels(spark, seed):
    df = bookings(spark, generate(seed))
    by_labels = ops.stay_report(ops.booking_stay_types(df))
    by_nights = ops.booking_stay_report(df)
    assert sorted(map(tuple, by_labels.collect())) == sorted(map(tuple, by_nights.collect()))

    labelled = ops.segmented_stays(df).selectExpr(
        "CASE WHEN with_children THEN 'with_children' ELSE 'no_children' END AS segment", "hotel_id", "stay_type"
    )
    seg_labels = ops.stay_report(labelled, keys=("segment", "hotel_id"))
    seg_nights = ops.segment_stay_report(df)
    assert sorted(map(tuple, seg_labels.collect())) == sorted(map(tuple, seg_nights.collect()))


def near_dates(seed, n=3000):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y, m, d = rng.choice([2021, 2024, 0, 1999, 10000]), rng.randrange(0, 14), rng.randrange(0, 33)
        base = f"{y:04d}-{m:02d}-{d:02d}"
        shape = rng.randrange(8)
        if shape == 1:
            base += f" {rng.randrange(0, 26):02d}:{rng.randrange(0, 61):02d}:{rng.randrange(0, 61):02d}"
        elif shape == 2:
            base = f"{y}-{m}-{d}"
        elif shape == 3:
            base = f"{d:02d}/{m:02d}/{y:04d}"
        elif shape == 4:
            base = rng.choice([" ", "", "T10:00:00", "\n", "x"]) + base
        elif shape == 5:
            base += rng.choice([" ", "T10:00:00", " 10:00", "\n", "Z"])
        out.append(base)
    return out


@pytest.mark.parametrize("seed", [7, 8])
def test_booking_date_against_python(spark, seed):
    from innsight.functions import booking_date

    texts = near_dates(seed)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", booking_date("t").alias("d")).collect()}
    assert got == {i: parse(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("seed", [9])
def test_mean_reading_against_python(spark, seed):
    from innsight.functions import mean_celsius
    from innsight.schemas import WEATHER_READING
    from pyspark.sql import types as T

    rng = random.Random(seed)
    arrays = []
    for _ in range(500):
        kind = rng.randrange(6)
        if kind == 0:
            arrays.append(None)
        elif kind == 1:
            arrays.append([])
        else:
            arr = []
            for j in range(rng.randrange(1, 40)):
                if rng.random() < 0.02:
                    arr.append(None)
                else:
                    c = None if rng.random() < 0.02 else round(rng.uniform(-30, 45), 1)
                    arr.append((f"2024-01-{j % 28 + 1:02d}", c, None if c is None else c * 1.8 + 32))
            arrays.append(arr)
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("w", T.ArrayType(WEATHER_READING))])
    df = spark.createDataFrame(list(enumerate(arrays)), schema)
    got = {r.i: r.m for r in df.select("i", mean_celsius("w").alias("m")).collect()}

    def expected(arr):
        if not arr or any(r is None or r[1] is None for r in arr):
            return None
        total = 0.0
        for r in arr:
            total += r[1]
        return total / len(arr)

    assert got == {i: expected(a) for i, a in enumerate(arrays)}
