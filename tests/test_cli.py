"""The command-line jobs produce what the library functions return."""

from __future__ import annotations

import pytest

from innsight.cli import main
from innsight.plans import tables
from innsight.plans.tables import bookings_table
from innsight.sources import AVRO_CLASS


def test_popular_hotels_command(spark, tmp_path, data_root):
    sf = data_root / "sf0.001"
    bookings_table(spark, str(sf)).write.format(AVRO_CLASS).save(str(tmp_path / "in"))
    args = ["popular-hotels", "--bookings", f"{tmp_path}/in/*.avro",
            "--topic-snapshot", str(sf / "hotel_messages.parquet"), "--output", str(tmp_path / "out")]
    assert main(args, spark) == 0
    written = spark.read.parquet(str(tmp_path / "out"))
    expected = tables.popular_hotels(spark, str(sf))
    assert sorted(map(repr, written.collect())) == sorted(map(repr, expected.collect()))
    with pytest.raises(Exception):
        main(args, spark)  # an existing output folder is never replaced


def test_stay_reports_command(spark, tmp_path, data_root):
    sf = data_root / "sf0.001"
    bookings_table(spark, str(sf)).write.format(AVRO_CLASS).save(str(tmp_path / "in"))
    args = ["stay-reports", "--bookings", str(tmp_path / "in"), "--topic-snapshot",
            str(sf / "hotel_messages.parquet"), "--output-dir", str(tmp_path / "out"),
            "--checkpoint-dir", str(tmp_path / "ckpt")]
    assert main(args, spark) == 0
    no_children = spark.read.parquet(str(tmp_path / "out" / "no_children"))
    expected = tables.report_no_children(spark, str(sf))
    assert sorted(map(repr, no_children.collect())) == sorted(map(repr, expected.collect()))
