"""Sources: the bounded topic read, exported topic records and format names."""

from __future__ import annotations

from innsight.schemas import TOPIC_RECORD_SCHEMA
from innsight.sources import AVRO_CLASS, read_topic_records, resolve_format, topic_reader_options
from rows import messages


def test_topic_read_is_bounded_from_earliest():
    opts = topic_reader_options("broker:9092", "hotel-weather-feed")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "hotel-weather-feed",
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }


def test_exported_records_keep_every_record(spark, tmp_path):
    payloads = ['{"id": "1"}', '{"id": "1"}', None]  # identical payloads at different offsets stay apart
    messages(spark, payloads).write.parquet(str(tmp_path / "topic"))
    back = read_topic_records(spark, str(tmp_path / "topic"))
    assert back.schema == TOPIC_RECORD_SCHEMA
    assert sorted(r.offset for r in back.collect()) == [0, 1, 2]


def test_format_names():
    assert resolve_format("avro") == AVRO_CLASS
    assert resolve_format("AVRO") == AVRO_CLASS
    assert resolve_format("parquet") == "parquet"
