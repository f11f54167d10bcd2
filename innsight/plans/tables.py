"""Every report and check as a query over a folder of tables.

A table folder holds ``bookings.parquet``, ``booking_arrivals.parquet`` and
``hotel_messages.parquet`` (topic records exported with their metadata).
Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight import operators as ops
from innsight.plans import batch_job
from innsight.schemas import BOOKING_COLUMNS
from innsight.sources.topic import read_topic_records


def bookings_table(spark: SparkSession, tables_dir: str, name: str = "bookings") -> DataFrame:
    """A bookings table of the folder, in file column order."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*BOOKING_COLUMNS)


def hotel_messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported hotel topic records of the folder."""
    return read_topic_records(spark, f"{tables_dir}/hotel_messages.parquet")


def _climate(spark: SparkSession, tables_dir: str, key: str | None = "hotel_key") -> DataFrame:
    return ops.climate_from_messages(hotel_messages_table(spark, tables_dir), key=key)


def booking_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking's id, hotel id as text and nights: the input to the per-hotel totals."""
    return ops.booking_nights(bookings_table(spark, tables_dir))


def booking_stay_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking with its nights and stay label, whatever its children count."""
    return ops.booking_stay_types(bookings_table(spark, tables_dir))


def hotel_total_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total nights booked per hotel (hotel id as text; the NULL hotel is one group)."""
    return ops.hotel_total_days(bookings_table(spark, tables_dir))


def unpopular_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels whose total is strictly below 2200 nights; NULL totals are not judged."""
    return ops.unpopular_hotels(ops.hotel_total_days(bookings_table(spark, tables_dir)))


def popular_hotel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hotel totals minus the unpopular hotels: 2200 nights or more, NULL totals and the NULL hotel."""
    return ops.popular_hotel_totals(ops.hotel_total_days(bookings_table(spark, tables_dir)))


def hotel_totals_with_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hotel total with each hotel document whose id text matches, raw readings included."""
    totals = ops.hotel_total_days(bookings_table(spark, tables_dir))
    hotels = ops.hotels_from_messages(hotel_messages_table(spark, tables_dir), join_key="doc_id")
    return ops.attach_hotel_details(totals, hotels, join_key="doc_id")


def stays_with_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (hotel_id, stay_type) row per booking with a non-zero children count."""
    return ops.classified_stays(bookings_table(spark, tables_dir), with_children=True)


def stays_no_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (hotel_id, stay_type) row per booking with no children."""
    return ops.classified_stays(bookings_table(spark, tables_dir), with_children=False)


def stay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay-type counts and most popular stay per hotel over all bookings."""
    return ops.booking_stay_report(bookings_table(spark, tables_dir))


def stay_report_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels whose most popular stay among guests without children is err_data or short_stay."""
    no_children = bookings_table(spark, tables_dir).where("srch_children_cnt = 0")
    return ops.lookup_stay_report(ops.booking_stay_report(no_children))


def segment_stay_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per children segment (with, without, unassigned) and stay type."""
    return ops.segment_stay_mix(bookings_table(spark, tables_dir))


def hotel_messages_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded into the seven hotel fields; undecodable records are all NULL."""
    return ops.decode_hotel_messages(hotel_messages_table(spark, tables_dir))


def hotels_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct decoded hotels over all seven fields, reading order included."""
    return ops.hotels_from_messages(hotel_messages_table(spark, tables_dir))


def hotel_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct hotel: id, location and mean Celsius temperature."""
    return _climate(spark, tables_dir, key=None)


def hotel_climate_fahrenheit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct hotel: id, location and mean of the stored Fahrenheit readings."""
    return ops.hotel_climate_fahrenheit(ops.hotels_from_messages(hotel_messages_table(spark, tables_dir)))


def cool_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hotels with a mean temperature below 20 °C."""
    return ops.cool_hotels(_climate(spark, tables_dir, key=None))


def report_with_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay report for guests with children joined to every hotel matching by integer id."""
    return ops.report_with_children(bookings_table(spark, tables_dir), _climate(spark, tables_dir))


def report_no_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay report for guests without children joined to matching hotels below 20 °C."""
    return ops.report_no_children(bookings_table(spark, tables_dir), _climate(spark, tables_dir))


def popular_hotels_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popular hotel totals with location and mean temperature instead of raw readings."""
    climate = ops.climate_from_messages(hotel_messages_table(spark, tables_dir), text_key="doc_id")
    return ops.popular_hotels_climate_from(bookings_table(spark, tables_dir), climate, join_key="doc_id")


def hotel_stay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booked hotel and matching hotel: nights, bookings, stay counts, top stay and climate."""
    return ops.hotel_stay_profile(bookings_table(spark, tables_dir), _climate(spark, tables_dir))


def popular_hotels_no_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popular hotels the hotel feed does not know by id text: a check of the batch job."""
    return ops.popular_hotels_no_details(bookings_table(spark, tables_dir), hotel_messages_table(spark, tables_dir))


def popular_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job's result on the folder's tables: popular hotels with their documents."""
    return batch_job.popular_hotels(bookings_table(spark, tables_dir), hotel_messages_table(spark, tables_dir))


def hotel_topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported hotel topic, one row per record with its metadata."""
    return hotel_messages_table(spark, tables_dir)


def err_data_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose stay cannot be classified, with the reason."""
    return ops.err_data_bookings(bookings_table(spark, tables_dir))


def unknown_hotel_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked hotel ids that match no hotel of the feed, with their booking counts."""
    return ops.unknown_hotel_bookings(bookings_table(spark, tables_dir), hotel_messages_table(spark, tables_dir))


def malformed_hotel_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that yield no usable hotel: empty, broken JSON or no id."""
    return ops.malformed_hotel_messages(hotel_messages_table(spark, tables_dir))


def conflicting_hotel_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel ids sent with more than one different document, with the number of versions."""
    return ops.conflicting_hotel_messages(hotel_messages_table(spark, tables_dir))


def duplicate_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking ids delivered in several rows, with row and version counts."""
    return ops.duplicate_bookings(bookings_table(spark, tables_dir))


def children_unassigned_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings in neither children segment because the count is missing."""
    return ops.children_unassigned_bookings(bookings_table(spark, tables_dir))


def noncanonical_hotel_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed hotel ids that are not plain integer text, with their integer reading."""
    return ops.noncanonical_hotel_ids(hotel_messages_table(spark, tables_dir))


def segment_stay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay counts and most popular stay per children segment and hotel."""
    return ops.segment_stay_report(bookings_table(spark, tables_dir))


def hotel_weather_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct hotel document: readings, NULL readings, distinct days and the span covered."""
    return ops.weather_coverage(ops.hotels_from_messages(hotel_messages_table(spark, tables_dir)))


def booking_arrival_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of booking_arrivals as re-sends, late, new or undated against the processed bookings."""
    arrivals = bookings_table(spark, tables_dir, "booking_arrivals")
    return ops.booking_arrival_kinds(arrivals, bookings_table(spark, tables_dir))


def arrival_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel and arrival kind: rows, nights and stays of each type that booking_arrivals adds."""
    arrivals = bookings_table(spark, tables_dir, "booking_arrivals")
    return ops.arrival_impact(arrivals, bookings_table(spark, tables_dir))


def hotel_climate_by_stay_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booking and matching hotel document: mean temperature of the stay's days next to the mean of all readings."""
    return ops.climate_by_stay_dates(bookings_table(spark, tables_dir), hotel_messages_table(spark, tables_dir))


def current_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest usable document of each hotel, so that hotels sent in several versions do not multiply rows."""
    return ops.current_hotels(hotel_messages_table(spark, tables_dir))


def bookings_with_hotel_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings of both drops with the hotel document that was valid on the check-in day."""
    both = bookings_table(spark, tables_dir).unionByName(bookings_table(spark, tables_dir, "booking_arrivals"))
    return ops.bookings_with_hotel_version(both, hotel_messages_table(spark, tables_dir))


def hotel_idle_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of nights between each hotel's first and last booked night that no stay occupies."""
    return ops.hotel_idle_periods(bookings_table(spark, tables_dir))


def hotel_peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most bookings each hotel had on one night, the first such night and their number."""
    return ops.hotel_peak_occupancy(bookings_table(spark, tables_dir))


def monthly_hotel_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nights booked per hotel and month, the rank in that month and the month's mean temperature."""
    return ops.monthly_hotel_demand(bookings_table(spark, tables_dir), hotel_messages_table(spark, tables_dir))


def destination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels, bookings, nights and most popular stay of every city, every country and overall."""
    return ops.destination_report(bookings_table(spark, tables_dir), hotel_messages_table(spark, tables_dir))


def demand_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings in the house with and without children by country and temperature, next to all hotel nights as warm."""
    return ops.demand_by_temperature(bookings_table(spark, tables_dir), hotel_messages_table(spark, tables_dir))


def guest_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the guests who first booked in a month, how many booked in each later month."""
    return ops.guest_retention(bookings_table(spark, tables_dir))
