"""Schemas, stay labels and thresholds shared by every job.

Bookings arrive as files with a fixed 20-column layout; hotels arrive as JSON
documents on a topic.  The stay labels double as report column names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Booking search record, in file column order.
BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("site_name", T.IntegerType()),
        T.StructField("posa_continent", T.IntegerType()),
        T.StructField("user_location_country", T.IntegerType()),
        T.StructField("user_location_region", T.IntegerType()),
        T.StructField("user_location_city", T.IntegerType()),
        T.StructField("orig_destination_distance", T.DoubleType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("is_mobile", T.IntegerType()),
        T.StructField("is_package", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("srch_ci", T.StringType()),
        T.StructField("srch_co", T.StringType()),
        T.StructField("srch_adults_cnt", T.IntegerType()),
        T.StructField("srch_children_cnt", T.IntegerType()),
        T.StructField("srch_rm_cnt", T.IntegerType()),
        T.StructField("srch_destination_id", T.IntegerType()),
        T.StructField("srch_destination_type_id", T.IntegerType()),
        T.StructField("hotel_id", T.LongType()),
    ]
)

BOOKING_COLUMNS = [f.name for f in BOOKING_SCHEMA.fields]

# One daily weather reading inside a hotel document.
WEATHER_READING = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("tmp_c", T.DoubleType()),
        T.StructField("tmp_f", T.DoubleType()),
    ]
)

# Hotel document on the weather topic; field names are matched case-sensitively.
HOTEL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("avgWeathers", T.ArrayType(WEATHER_READING)),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("hash", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

HOTEL_COLUMNS = [f.name for f in HOTEL_SCHEMA.fields]

# A record as a bounded topic read returns it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

TOPIC_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]

# Topic that carries hotel documents with their weather.
HOTEL_TOPIC = "hotel-weather-feed"

# Stay labels, by nights: 1 short, 2-7 standard, 8-14 extended, 15-28 long, else error.
STANDARD_STAY = "standard_stay"
EXTENDED_STAY = "standard_extended_stay"
SHORT_STAY = "short_stay"
LONG_STAY = "long_stay"
ERR_DATA = "err_data"

# Nights (inclusive ranges) of each stay label; any other value, NULL included, is err_data.
STAY_NIGHTS = [
    (SHORT_STAY, 1, 1),
    (STANDARD_STAY, 2, 7),
    (EXTENDED_STAY, 8, 14),
    (LONG_STAY, 15, 28),
]

# Stays of 1 to this many nights are real; longer ones are err_data and occupy no room.
LONGEST_STAY = max(high for _, _, high in STAY_NIGHTS)

# Report column order of the five counters.
STAY_COLUMNS = [STANDARD_STAY, EXTENDED_STAY, SHORT_STAY, LONG_STAY, ERR_DATA]

# Order that breaks ties between equal counters when picking the most popular stay.
STAY_TIE_ORDER = [STANDARD_STAY, EXTENDED_STAY, LONG_STAY, SHORT_STAY, ERR_DATA]

# Children segments of a booking.
WITH_CHILDREN = "with_children"
NO_CHILDREN = "no_children"
UNASSIGNED = "unassigned"

# Hotels with fewer nights booked than this are unpopular.
POPULARITY_THRESHOLD = 2200

# Hotels with a mean temperature strictly below this (°C) count as cool.
COOL_LIMIT_CELSIUS = 20.0

CLIMATE_COLUMNS = ["hotel_id", "country", "city", "address", "avg_weather_celsius"]
