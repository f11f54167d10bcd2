"""Streaming jobs: emission modes, restarts, sinks and agreement with the batch reports."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from innsight import operators as ops
from innsight.plans import streaming_job
from innsight.plans.tables import bookings_table, hotel_messages_table
from innsight.schemas import BOOKING_COLUMNS
from innsight.sources import AVRO_CLASS, read_bookings
from innsight.streaming import drain, replace_each_batch
from rows import bookings, hotel_doc, messages

ONE_FILE = {"max_files_per_trigger": 1}


def add_file(df, folder: Path) -> None:
    df.coalesce(1).write.format(AVRO_CLASS).mode("append").save(str(folder))


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture()
def hotel_msgs(spark):
    return messages(spark, [hotel_doc(str(h), [10.0 + h]) for h in (1, 2, 3)])


def test_complete_keeps_all_hotels_update_keeps_last_batch(spark, tmp_path, hotel_msgs):
    src = tmp_path / "in"
    add_file(bookings(spark, [(1, 1, "2024-01-01", "2024-01-03", 0), (2, 2, "2024-01-01", "2024-01-03", 0)]), src)
    for mode in ("complete", "update"):
        streaming_job.run_stay_reports(
            spark, str(src), hotel_msgs, str(tmp_path / mode / "out"), str(tmp_path / mode / "ckpt"),
            output_mode=mode, **ONE_FILE,
        )
    add_file(bookings(spark, [(3, 1, "2024-01-01", "2024-01-03", 0), (4, 3, "2024-01-01", "2024-01-03", 0)]), src)
    for mode in ("complete", "update"):
        streaming_job.run_stay_reports(
            spark, str(src), hotel_msgs, str(tmp_path / mode / "out"), str(tmp_path / mode / "ckpt"),
            output_mode=mode, **ONE_FILE,
        )
    complete = spark.read.parquet(str(tmp_path / "complete" / "out" / "no_children"))
    update = spark.read.parquet(str(tmp_path / "update" / "out" / "no_children"))
    assert sorted(r.hotel_id for r in complete.collect()) == [1, 2, 3]
    assert sorted(r.hotel_id for r in update.collect()) == [1, 3]
    assert {r.hotel_id: r.standard_stay for r in complete.collect()} == {1: 2, 2: 1, 3: 1}


def test_restart_counts_every_file_once_and_matches_batch(spark, tmp_path, data_root):
    sf = str(data_root / "sf0.001")
    src = tmp_path / "in"
    add_file(bookings_table(spark, sf), src)
    msgs = hotel_messages_table(spark, sf)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streaming_job.run_stay_reports(spark, str(src), msgs, out, ckpt, **ONE_FILE)
    add_file(bookings_table(spark, sf, "booking_arrivals"), src)
    streaming_job.run_stay_reports(spark, str(src), msgs, out, ckpt, **ONE_FILE)
    streamed = streaming_job.read_stay_reports(spark, out)

    everything = bookings_table(spark, sf).unionByName(bookings_table(spark, sf, "booking_arrivals"))
    climate = ops.hotel_climate(ops.hotels_from_messages(msgs))
    with_c = ops.report_with_children(everything, climate)
    no_c = ops.report_no_children(everything, climate)
    assert rows_of(streamed.where("segment = 'with_children'").drop("segment")) == rows_of(with_c)
    assert rows_of(streamed.where("segment = 'no_children'").drop("segment")) == rows_of(no_c)


def test_batch_job_reads_files_by_glob(spark, tmp_path, data_root):
    from innsight.plans.batch_job import popular_hotels, popular_hotels_job
    from innsight.plans.hotel_source import TopicSource

    sf = data_root / "sf0.001"
    src = tmp_path / "in"
    add_file(bookings_table(spark, str(sf)), src)
    scanned = read_bookings(spark, f"{src}/*.avro")
    assert scanned.columns == BOOKING_COLUMNS and scanned.count() == bookings_table(spark, str(sf)).count()
    job = popular_hotels_job(spark, f"{src}/*.avro", TopicSource(snapshot_path=str(sf / "hotel_messages.parquet")))
    direct = popular_hotels(bookings_table(spark, str(sf)), hotel_messages_table(spark, str(sf)))
    assert rows_of(job) == rows_of(direct)


def test_continuous_trigger_drains_and_stops(spark, tmp_path, data_root):
    sf = str(data_root / "sf0.001")
    src = tmp_path / "in"
    add_file(bookings_table(spark, sf), src)
    msgs = hotel_messages_table(spark, sf)
    streaming_job.run_stay_reports(
        spark, str(src), msgs, str(tmp_path / "out"), str(tmp_path / "ckpt"), trigger={"processingTime": "1 second"}
    )
    assert not [q for q in spark.streams.active if q.isActive]
    climate = ops.hotel_climate(ops.hotels_from_messages(msgs))
    written = spark.read.parquet(str(tmp_path / "out" / "with_children"))
    assert rows_of(written) == rows_of(ops.report_with_children(bookings_table(spark, sf), climate))


def test_a_failing_batch_leaves_the_previous_report(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    checked = F.when(F.col("id") < 0, F.raise_error(F.lit("unusable row"))).otherwise(F.col("id")).alias("id")
    for first, fails in ((1, False), (-1, True)):
        spark.range(first, first + 5, numPartitions=2).write.mode("append").parquet(src)
        rows = spark.readStream.schema("id long").parquet(src).select(checked)
        query = replace_each_batch(rows, out, str(tmp_path / "ckpt"), output_mode="append")
        if fails:
            with pytest.raises(StreamingQueryException, match="unusable row"):
                drain(query)
        else:
            drain(query)
        assert sorted(r.id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4, 5]
