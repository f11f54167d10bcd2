"""Data-quality checks and quarantines over bookings and hotel messages.

Each check names rows or keys that would silently change a report: stays
that cannot be classified, hotels nobody can join, records that decode to
nothing, ids sent with conflicting documents and bookings delivered twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions import decode_hotel, hotel_id_as_integer, is_json_object, nights, payload_text, stay_nights_conditions
from innsight.operators.hotels import hotels_from_messages
from innsight.operators.popularity import hotel_total_days
from innsight.schemas import BOOKING_COLUMNS, LONGEST_STAY, POPULARITY_THRESHOLD, STAY_COLUMNS

# Reasons a stay cannot be classified.
UNREADABLE_DATE = "unreadable_date"
NON_POSITIVE = "non_positive"
TOO_LONG = "too_long"

# Kinds of rows in a later drop of booking files.
RESEND = "resend"
LATE = "late"
NEW = "new"
UNDATED = "undated"

# Layout of a booking's date_time.
BOOKED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Reasons a topic record yields no usable hotel.
EMPTY = "empty"
MALFORMED = "malformed"
NO_ID = "no_id"


def stay_problem(n: Column) -> Column:
    """Why a stay of ``n`` nights cannot be classified; NULL when it can."""
    return (
        F.when(n.isNull(), F.lit(UNREADABLE_DATE))
        .when(n <= 0, F.lit(NON_POSITIVE))
        .when(n > LONGEST_STAY, F.lit(TOO_LONG))
    )


def err_data_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings whose stay cannot be classified, with the reason."""
    problem = stay_problem(nights("srch_ci", "srch_co"))
    return bookings.select("id", "hotel_id", "srch_ci", "srch_co", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def feed_hotel_ids(messages: DataFrame) -> DataFrame:
    """The non-NULL ``id`` field of every decodable hotel record (repeats kept)."""
    return messages.select(decode_hotel("value")["id"].alias("id")).where(F.col("id").isNotNull())


def unknown_hotel_bookings(bookings: DataFrame, messages: DataFrame) -> DataFrame:
    """Booked hotel ids that match no hotel of the feed, with their booking counts.

    Bookings are first reduced to one row per hotel (map-side combined, so a
    hot hotel is cheap), then anti-joined with the distinct integer hotel ids.
    """
    per_hotel = (
        bookings.where(F.col("hotel_id").isNotNull()).groupBy("hotel_id").agg(F.count(F.lit(1)).alias("bookings"))
    )
    known = (
        feed_hotel_ids(messages).select(hotel_id_as_integer("id").alias("hotel_key")).where(F.col("hotel_key").isNotNull()).distinct()
    )
    return per_hotel.join(known, per_hotel["hotel_id"] == known["hotel_key"], "left_anti")


def popular_hotels_no_details(
    bookings: DataFrame, messages: DataFrame, threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Popular hotels (at or above the threshold, or with a NULL total) that the feed does not know by id text."""
    totals = hotel_total_days(bookings).where(
        F.col("hotel_id").isNotNull() & ((F.col("days_spent") >= F.lit(threshold)) | F.col("days_spent").isNull())
    )
    known = feed_hotel_ids(messages).distinct()
    return totals.join(known, totals["hotel_id"] == known["id"], "left_anti")


def malformed_hotel_messages(messages: DataFrame) -> DataFrame:
    """Topic records that yield no usable hotel: empty payload, broken JSON, or no ``id``."""
    text = payload_text("value")
    problem = (
        F.when(F.col("value").isNull(), F.lit(EMPTY))
        .when(~is_json_object(text), F.lit(MALFORMED))
        .when(decode_hotel("value")["id"].isNull(), F.lit(NO_ID))
    )
    return messages.select("partition", "offset", problem.alias("problem")).where(F.col("problem").isNotNull())


def conflicting_hotel_messages(messages: DataFrame) -> DataFrame:
    """Hotel ids sent with two or more different documents, with the number of versions."""
    return (
        hotels_from_messages(messages, join_key="doc_id")
        .where(F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def duplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Booking ids delivered in several rows: row count and number of distinct versions.

    Versions are told apart by a 64-bit hash of all columns and of which are
    NULL, so only ids, hashes and counts are shuffled.  Hashes are compared
    within one id only, where two versions agree by chance once in 2**64.
    Exact re-sends collapse map-side, so even a booking copied a huge number
    of times reaches the shuffle as one row per task.
    """
    version = F.xxhash64(*BOOKING_COLUMNS, *[F.col(c).isNull() for c in BOOKING_COLUMNS])
    versions = bookings.groupBy("id", version.alias("version")).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("id")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def noncanonical_hotel_ids(messages: DataFrame) -> DataFrame:
    """Feed hotel ids that are not plain integer text, with their integer reading if any."""
    ids = feed_hotel_ids(messages).distinct().select("id", hotel_id_as_integer("id").alias("as_integer"))
    return ids.where(F.col("as_integer").isNull() | (F.col("as_integer").cast("string") != F.col("id")))


def with_arrival_kind(arrivals: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``kind`` and ``lag_days`` to every row of a later booking drop, keeping its columns.

    ``resend``: its id is already among the processed bookings (it counts
    again in every report).  Otherwise ``late`` when it was booked before the
    newest processed booking, ``new`` when not, ``undated`` when its
    ``date_time`` is unreadable.  ``lag_days`` is how many days before that
    newest booking a late row was booked.

    The newest booking time is one scalar aggregate, projected once; re-sends
    are found by joining the distinct processed ids that the drop holds, so
    nothing is collected and no pairs are formed.
    """
    booked_at = F.try_to_timestamp(F.col("date_time"), F.lit(BOOKED_AT_FORMAT))
    newest = bookings.select(F.max(F.try_to_timestamp(F.col("date_time"), F.lit(BOOKED_AT_FORMAT)))).scalar()
    seen = bookings.select("id").join(arrivals.select("id"), "id", "left_semi").distinct().withColumn("resend", F.lit(True))
    rows = arrivals.withColumn("booked_at", booked_at).withColumn("newest", newest).join(seen, "id", "left")
    late = F.col("booked_at") < F.col("newest")
    kind = (
        F.when(F.col("resend"), F.lit(RESEND))
        .when(F.col("booked_at").isNull(), F.lit(UNDATED))
        .when(late, F.lit(LATE))
        .otherwise(F.lit(NEW))
    )
    lag = F.when(F.col("resend").isNull() & late, F.datediff(F.to_date("newest"), F.to_date("booked_at")))
    return rows.withColumn("kind", kind).withColumn("lag_days", lag).drop("booked_at", "newest", "resend")


def booking_arrival_kinds(arrivals: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each row of a later booking drop with its kind against the processed bookings (see ``with_arrival_kind``)."""
    return with_arrival_kind(arrivals, bookings).select("id", "hotel_id", "date_time", "kind", "lag_days")


def arrival_impact(arrivals: DataFrame, bookings: DataFrame) -> DataFrame:
    """What a later booking drop adds to each hotel's reports, split by the kind of arrival.

    Per hotel and kind: the rows, the nights they add to the hotel's total
    and the stays they add to each stay counter.  Re-sends add to the
    reports exactly like new bookings, which is what this makes visible.
    NULL hotel ids are dropped.
    """
    conds = stay_nights_conditions("nights")
    return (
        with_arrival_kind(arrivals.where(F.col("hotel_id").isNotNull()), bookings)
        .select("hotel_id", "kind", nights("srch_ci", "srch_co").alias("nights"))
        .groupBy("hotel_id", "kind")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum(F.col("nights").cast("bigint")).alias("days_spent"),
            *[F.count_if(conds[s]).alias(s) for s in STAY_COLUMNS],
        )
    )
