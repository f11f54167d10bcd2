"""Sources: booking files (batch and stream) and the hotel topic."""

from innsight.sources.files import read_bookings, read_bookings_stream
from innsight.sources.formats import AVRO_CLASS, resolve_format
from innsight.sources.topic import read_topic, read_topic_records, topic_reader_options

__all__ = [
    "AVRO_CLASS",
    "read_bookings",
    "read_bookings_stream",
    "read_topic",
    "read_topic_records",
    "resolve_format",
    "topic_reader_options",
]
