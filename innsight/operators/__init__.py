"""DataFrame-to-DataFrame operators over bookings and hotel messages."""

from innsight.operators.bookings import (
    booking_nights,
    booking_stay_types,
    children_unassigned_bookings,
    classified_stays,
    segment_stay_mix,
    segmented_stays,
    with_nights,
)
from innsight.operators.clean import clean_bookings
from innsight.operators.destinations import demand_by_temperature, destination_report
from innsight.operators.guests import guest_retention
from innsight.operators.hotel_versions import bookings_with_hotel_version, current_hotels
from innsight.operators.hotels import (
    climate_from_messages,
    cool_hotels,
    decode_hotel_messages,
    distinct_hotels,
    hotel_climate,
    hotel_climate_fahrenheit,
    hotels_from_messages,
    weather_coverage,
    with_integer_key,
)
from innsight.operators.occupancy import (
    hotel_idle_periods,
    hotel_peak_occupancy,
    monthly_hotel_demand,
    occupied_nights,
)
from innsight.operators.percentiles import booking_measures, booking_percentiles, summarise_measures
from innsight.operators.popularity import (
    attach_hotel_details,
    exclude_hotels,
    hotel_total_days,
    popular_hotel_totals,
    unpopular_hotels,
)
from innsight.operators.quality import (
    arrival_impact,
    booking_arrival_kinds,
    conflicting_hotel_messages,
    duplicate_bookings,
    err_data_bookings,
    malformed_hotel_messages,
    noncanonical_hotel_ids,
    popular_hotels_no_details,
    unknown_hotel_bookings,
)
from innsight.operators.reports import (
    enriched_stay_report,
    hotel_stay_profile,
    join_climate,
    popular_hotels_climate,
    popular_hotels_climate_from,
    report_no_children,
    report_with_children,
)
from innsight.operators.stay_climate import climate_by_stay_dates
from innsight.operators.stay_report import (
    booking_stay_report,
    lookup_stay_report,
    segment_stay_report,
    stay_report,
)

__all__ = [
    "arrival_impact",
    "attach_hotel_details",
    "booking_arrival_kinds",
    "booking_measures",
    "booking_nights",
    "booking_percentiles",
    "booking_stay_report",
    "booking_stay_types",
    "bookings_with_hotel_version",
    "children_unassigned_bookings",
    "classified_stays",
    "clean_bookings",
    "climate_by_stay_dates",
    "climate_from_messages",
    "conflicting_hotel_messages",
    "cool_hotels",
    "current_hotels",
    "decode_hotel_messages",
    "demand_by_temperature",
    "destination_report",
    "distinct_hotels",
    "duplicate_bookings",
    "enriched_stay_report",
    "err_data_bookings",
    "exclude_hotels",
    "guest_retention",
    "hotel_climate",
    "hotel_climate_fahrenheit",
    "hotel_idle_periods",
    "hotel_peak_occupancy",
    "hotel_stay_profile",
    "hotel_total_days",
    "hotels_from_messages",
    "join_climate",
    "lookup_stay_report",
    "malformed_hotel_messages",
    "monthly_hotel_demand",
    "noncanonical_hotel_ids",
    "occupied_nights",
    "popular_hotel_totals",
    "popular_hotels_climate",
    "popular_hotels_climate_from",
    "popular_hotels_no_details",
    "report_no_children",
    "report_with_children",
    "segment_stay_mix",
    "segment_stay_report",
    "segmented_stays",
    "stay_report",
    "summarise_measures",
    "unknown_hotel_bookings",
    "unpopular_hotels",
    "weather_coverage",
    "with_integer_key",
    "with_nights",
]
