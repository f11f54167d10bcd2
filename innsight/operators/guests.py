"""How guests come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import booking_date


def guest_retention(bookings: DataFrame) -> DataFrame:
    """Per first month and number of months later: the guests who booked then, and their share of the first month's.

    A guest is a ``user_id`` and its first month the earliest it booked in.
    Rows without a guest or a readable ``date_time`` are left out; months in
    which nobody came back have no row.

    Bookings are first reduced to one row per guest and month, so a guest with
    a large share of all bookings has no more rows than there are months.
    """
    month = F.trunc(booking_date("date_time"), "month")
    active = bookings.select("user_id", month.alias("month")).where("user_id IS NOT NULL AND month IS NOT NULL").distinct()
    since = active.withColumn("first_month", F.min("month").over(Window.partitionBy("user_id")))
    later = F.months_between("month", "first_month").cast("int")
    counts = since.groupBy("first_month", later.alias("months_later")).agg(F.count("*").alias("guests"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("guests"))).over(Window.partitionBy("first_month"))
    return counts.withColumn("share", F.col("guests") / everyone)
