"""Decoding hotel documents and deriving hotel attributes.

Hotels arrive as UTF-8 JSON in a binary topic payload.  Decoding uses Spark's
JSON reader against the fixed hotel schema, so a NULL payload or broken text
yields all-NULL fields instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.schemas import HOTEL_SCHEMA


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str = "value") -> Column:
    """Topic payload bytes as UTF-8 text."""
    return _col(value).cast("string")


def decode_hotel(value: Column | str = "value") -> Column:
    """Parse a hotel payload into a struct of the seven hotel fields.

    Field names are case-sensitive and unknown fields are ignored.  A NULL
    payload gives a NULL struct and text that is not a complete JSON object
    (for example a truncated document) gives a NULL struct too, rather than
    the fields read before the break; both expand to all-NULL columns.
    """
    text = payload_text(value)
    return F.when(is_json_object(text), F.from_json(text, HOTEL_SCHEMA))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one well-formed JSON object and nothing else, False otherwise (NULL for NULL).

    Spark's parser stops after the first value and takes strings in single quotes.
    Inside an array the text must be followed by the next element, so anything
    after the object shows.  That element is a hash of the text itself: no text
    can close the array early and supply the element too.  A single quote may
    only stand inside a string.
    """
    t = _col(text)
    mark = F.hex(F.xxhash64(t))
    followed = F.get_json_object(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')), "$[1]") == mark
    outside = F.regexp_replace(t, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    strict = ~F.contains(t, F.lit("'")) | ~F.contains(outside, F.lit("'"))
    one = t.rlike(r"\A\s*\{") & F.coalesce(followed, F.lit(False)) & strict
    return F.when(t.isNull(), F.lit(None).cast("boolean")).otherwise(one)


def mean_reading(readings: Column | str, field: str) -> Column:
    """Unweighted, unrounded mean of one reading field across the whole array.

    NULL when the array is NULL or empty, or when any reading (or its field)
    is NULL, so one bad reading never skews the mean silently.
    """
    arr = _col(readings)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, r: acc + r[field])
    unusable = arr.isNull() | (F.size(arr) == 0) | F.exists(arr, lambda r: r[field].isNull())
    return F.when(unusable, F.lit(None).cast("double")).otherwise(total / F.size(arr))


def mean_celsius(readings: Column | str = "avgWeathers") -> Column:
    """Mean of the stored Celsius readings."""
    return mean_reading(readings, "tmp_c")


def mean_fahrenheit(readings: Column | str = "avgWeathers") -> Column:
    """Mean of the stored Fahrenheit readings (not converted from Celsius)."""
    return mean_reading(readings, "tmp_f")


def hotel_id_as_integer(hotel_id: Column | str) -> Column:
    """A hotel id text read as a 64-bit integer: digits only, leading zeros allowed; else NULL."""
    t = _col(hotel_id)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint"))


def hotel_id_text(hotel_id: Column | str = "hotel_id") -> Column:
    """A booking's integer hotel id as decimal text, the key hotels are matched on by text."""
    return _col(hotel_id).cast("string")
