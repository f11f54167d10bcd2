"""Idle periods, peaks, monthly demand and document versions against plain-Python recomputation."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

import rows
from innsight import operators as ops
from innsight.schemas import TOPIC_RECORD_SCHEMA

DAY = dt.timedelta(days=1)


def generate(seed: int) -> list[tuple]:
    """Stays of few hotels over a few weeks, with repeated rows and booking ids sent again with other dates."""
    rng, out = random.Random(seed), []
    for i in range(150):
        first = dt.date(2023, 12, 20) + DAY * rng.randrange(60)
        last = first + DAY * rng.choice([-1, 0, 1, 1, 2, 3, 5, 28, 29])
        text = rng.choice([first.isoformat(), first.isoformat() + " 14:00:00", first.isoformat(), "2023-02-30", None])
        out.append((rng.choice([i, i, i // 2]), rng.choice([1, 1, 1, 2, 3, 4, 5, None]), text, last.isoformat(), 0))
    return out + out[:20]


def nights_of(stays: list[tuple]) -> list[tuple]:
    found = []
    for booking, hotel, first, last, _ in stays:
        if hotel is None or first in (None, "2023-02-30"):
            continue
        first, last = dt.date.fromisoformat(first[:10]), dt.date.fromisoformat(last)
        if 1 <= (last - first).days <= 28:
            found += [(hotel, first + DAY * i, booking) for i in range((last - first).days)]
    return found


@pytest.mark.parametrize("seed", range(4))
def test_occupancy_reports(spark, seed):
    stays = generate(seed)
    table, nights = rows.bookings(spark, stays), nights_of(stays)
    per_night = Counter((hotel, night) for hotel, night, _ in set(nights))
    by_hotel = defaultdict(dict)
    for (hotel, night), bookings in per_night.items():
        by_hotel[hotel][night] = bookings
    peaks, idle = set(), set()
    for hotel, counts in by_hotel.items():
        top = max(counts.values())
        peaks.add((hotel, top, min(n for n in counts if counts[n] == top), sum(c == top for c in counts.values())))
        busy = sorted(counts)
        idle |= {(hotel, a + DAY, b - DAY, (b - a).days - 1) for a, b in zip(busy, busy[1:]) if b - a > DAY}
    assert set(map(tuple, ops.hotel_peak_occupancy(table).collect())) == peaks
    assert set(map(tuple, ops.hotel_idle_periods(table).collect())) == idle

    monthly = Counter((hotel, night.replace(day=1)) for hotel, night, _ in nights)
    ranks = {(h, m): 1 + sum(other > n for (_, m2), other in monthly.items() if m2 == m) for (h, m), n in monthly.items()}
    found = ops.monthly_hotel_demand(table, rows.messages(spark, [])).collect()
    assert {(r.hotel_id, r.month): (r.nights, r.month_rank) for r in found} == {k: (n, ranks[k]) for k, n in monthly.items()}
    assert len(found) == len(monthly)


def sent(spark, documents: list[tuple]):
    """Topic records from ``(hour, partition, offset, text)``; hours count from 2024-01-01 in UTC."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    records = [(None, None if t is None else t.encode(), "t", p, o, start + dt.timedelta(hours=h), 0) for h, p, o, t in documents]
    return spark.createDataFrame(records, TOPIC_RECORD_SCHEMA).repartition(3)


def document(hotel: str, name: str, **fields) -> str:
    return json.dumps({"id": hotel, "name": name, **fields})


def test_the_latest_usable_document_wins(spark):
    feed = [
        (5, 0, 1, document("7", "old")), (9, 0, 2, document("007", "lower partition")), (9, 1, 0, document("7", "lower offset")),
        (9, 1, 1, document("07", "latest", city="Ulm")), (10, 0, 3, '{"id": "7", "name": "cut'), (11, 0, 4, None),
        (12, 0, 5, json.dumps({"ID": "7", "name": "no id"})), (1, 0, 6, document("H7", "letter")), (1, 0, 7, document("h7", "small letter")),
        (1, 0, 8, document("0", "zero")), (2, 0, 9, document("00", "zero again")),
    ]
    found = {r.id: r for r in ops.current_hotels(sent(spark, feed)).collect()}
    assert {i: r.name for i, r in found.items()} == {"07": "latest", "H7": "letter", "h7": "small letter", "00": "zero again"}
    assert found["07"].city == "Ulm" and found["07"].address is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_a_booking_gets_the_document_valid_at_check_in(spark, zone):
    feed = [
        (23, 0, 1, document("7", "first")), (26, 0, 2, document("7", "second, morning")), (40, 0, 3, document("7", "second, evening")),
        (40, 0, 2, document("07", "same time, earlier offset")), (100, 0, 4, document("7", "fifth")), (1, 0, 5, document("x", "no number")),
    ]
    stays = [(1, 7, "2023-06-01", None), (2, 7, "2024-01-01", ""), (3, 7, "2024-01-02 10:00:00", ""), (4, 7, "2024-01-04", ""),
             (5, 7, "2024-01-05", ""), (6, 7, "n/a", ""), (7, 8, "2024-01-05", ""), (8, None, "2024-01-05", ""), (5, 7, "2024-01-05", "")]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = ops.bookings_with_hotel_version(rows.bookings(spark, [(*s, 0) for s in stays]), sent(spark, feed)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted((r.id, r.name) for r in found) == [
        (1, "first"), (2, "first"), (3, "second, evening"), (4, "second, evening"), (5, "fifth"), (5, "fifth"), (6, "first"), (7, None), (8, None),
    ]


def test_monthly_mean_takes_the_readings_of_that_month(spark):
    readings = [("2024-01-30", 1.0), ("2024-01-31 10:00:00", 3.0), ("2024-02-01", 8.0), ("2024-02-02", None), ("2024-13-01", 99.0), (None, 99.0)]
    feed = [(1, 0, 1, document("7", "a", avgWeathers=[{"date": d, "tmp_c": c} for d, c in readings])), (1, 0, 2, document("8", "b"))]
    stays = [(1, 7, "2024-01-31", "2024-02-03", 0), (2, 7, "2024-03-01", "2024-03-02", 0), (3, 8, "2024-01-01", "2024-01-02", 0)]
    found = ops.monthly_hotel_demand(rows.bookings(spark, stays), sent(spark, feed)).collect()
    assert sorted((r.hotel_id, r.month.month, r.nights, r.avg_weather_celsius) for r in found) == [
        (7, 1, 1, 2.0), (7, 2, 2, None), (7, 3, 1, None), (8, 1, 1, None),
    ]
