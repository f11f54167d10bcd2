"""Builders of small booking and hotel-message tables for tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from innsight.schemas import BOOKING_SCHEMA, TOPIC_RECORD_SCHEMA


def bookings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Bookings from ``(id, hotel_id, srch_ci, srch_co, srch_children_cnt)`` tuples; other columns NULL."""
    full = []
    for booking_id, hotel_id, ci, co, children in rows:
        r = [None] * len(BOOKING_SCHEMA.fields)
        r[0], r[12], r[13], r[15], r[19] = booking_id, ci, co, children, hotel_id
        full.append(tuple(r))
    return spark.createDataFrame(full, BOOKING_SCHEMA)


def hotel_doc(hotel_id, temps_c=(), temps_f=None, **fields) -> str:
    """A hotel JSON document with one reading per temperature."""
    temps_f = temps_f if temps_f is not None else [None if t is None else t * 9 / 5 + 32 for t in temps_c]
    doc = {"id": hotel_id, "name": f"Hotel {hotel_id}", "address": "1 Main St", "city": "Town", "country": "XX",
           "hash": "abcd"}
    doc.update(fields)
    doc["avgWeathers"] = [
        {"date": f"2024-05-{i + 1:02d}", "tmp_c": c, "tmp_f": f} for i, (c, f) in enumerate(zip(temps_c, temps_f))
    ]
    return json.dumps(doc)


def messages(spark: SparkSession, payloads: list) -> DataFrame:
    """Topic records carrying the given payloads (text, bytes or None), one partition, offsets from 0."""
    import datetime as dt

    ts = dt.datetime(2024, 1, 1)
    rows = []
    for offset, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append((None, value, "hotels", 0, offset, ts, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
