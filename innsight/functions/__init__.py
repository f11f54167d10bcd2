"""Column expressions: dates, stays, children segments and hotel attributes."""

from innsight.functions.dates import booking_date, booking_time, nights, utc_date
from innsight.functions.hotels import (
    decode_hotel,
    hotel_id_as_integer,
    hotel_id_text,
    is_json_object,
    mean_celsius,
    mean_fahrenheit,
    mean_reading,
    payload_text,
)
from innsight.functions.stays import (
    children_segment,
    has_children,
    most_popular_stay,
    stay_nights_conditions,
    stay_type,
)

__all__ = [
    "booking_date",
    "booking_time",
    "children_segment",
    "decode_hotel",
    "has_children",
    "hotel_id_as_integer",
    "hotel_id_text",
    "is_json_object",
    "mean_celsius",
    "mean_fahrenheit",
    "mean_reading",
    "most_popular_stay",
    "nights",
    "payload_text",
    "stay_nights_conditions",
    "stay_type",
    "utc_date",
]
