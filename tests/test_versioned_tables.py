"""Versioned tables and the jobs that merge into them: interrupted and repeated writes, restarts, later drops."""

from __future__ import annotations

import shutil
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import rows
from innsight.plans import clean_job, published_reports, recent_bookings
from innsight.plans.hotel_source import TopicSource
from innsight.plans.tables import bookings_table
from innsight.streaming import VersionedTable, combined_rows, drain, merge_each_batch, newest_rows


def ids(df):
    return sorted(r.id for r in df.collect())


def test_a_version_is_readable_until_newer_ones_are_complete(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"), keep=2)
    assert table.latest(spark) is None
    with pytest.raises(ValueError, match="no version yet"):
        table.read(spark)
    for n in range(1, 6):
        assert table.publish(spark.range(n)) == n
    assert [v.version for v in table.versions(spark)] == [4, 5]
    assert ids(table.read(spark)) == [0, 1, 2, 3, 4] and ids(table.read(spark, 4)) == [0, 1, 2, 3]
    fails = F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id")
    with pytest.raises(Exception, match="stopped"):
        table.publish(spark.range(5).select(fails))
    assert ids(table.read(spark)) == [0, 1, 2, 3, 4] and ids(table.read(spark, 4)) == [0, 1, 2, 3]
    assert table.publish(table.read(spark).where("id > 2")) == 6 and ids(table.read(spark)) == [3, 4]
    assert len(list((tmp_path / "t" / "tables").iterdir())) == 3


def test_merge_rules(spark):
    stored = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (None, "n", 3)], "k int, v string, n long")
    changes = spark.createDataFrame([(2, None, 5), (None, "m", 1), (3, "c", 1)], "k int, v string, n long")
    replaced = newest_rows(["k"])(stored, changes).collect()
    assert {r.k: (r.v, r.n) for r in replaced} == {1: ("a", 1), 2: (None, 5), 3: ("c", 1), None: ("m", 1)}
    added = combined_rows(["k"], n=F.sum("n"))(stored, changes).collect()
    assert {r.k: r.n for r in added} == {1: 1, 2: 7, 3: 1, None: 4}


def test_a_repeated_batch_adds_nothing_and_a_new_checkpoint_starts_anew(spark, tmp_path):
    source, table = str(tmp_path / "in"), VersionedTable(str(tmp_path / "t"))

    def run(checkpoint):
        stream = spark.readStream.schema("id long").parquet(source).dropDuplicates(["id"]).select((F.col("id") % 2).alias("k"))
        count = {"n": F.sum("n")}
        drain(merge_each_batch(stream, table, str(tmp_path / checkpoint), combined_rows(["k"], **count),
                               prepare=lambda b: b.groupBy("k").agg(F.count("*").alias("n")), starts_anew=True, output_mode="append"))
        return {r.k: r.n for r in table.read(spark).collect()}

    spark.range(10).write.parquet(source)
    assert run("a") == {0: 5, 1: 5}
    # The batch's commit is lost, as if the job had stopped between the table's version and the end of the batch.
    for kind in ("0", ".0.crc"):
        (tmp_path / "a" / "commits" / kind).unlink()
    assert run("a") == {0: 5, 1: 5} and table.latest(spark).version == 1
    spark.range(8, 13).write.mode("append").parquet(source)
    assert run("a") == {0: 7, 1: 6}
    assert run("b") == {0: 7, 1: 6}
    spark.range(13, 14).write.mode("append").parquet(source)
    with pytest.raises(StreamingQueryException, match="written by another query"):
        run("a")


def drops(spark, folder, name, *tables):
    for table in tables:
        table.write.mode("append").parquet(str(folder / name))
    return str(folder / name)


def test_cleaning_again_replaces_both_tables(spark, tmp_path, data_root):
    export, output = TopicSource(snapshot_path=str(data_root / "odd" / "hotel_messages.parquet")), str(tmp_path / "out")
    table = bookings_table(spark, str(data_root / "odd"))
    good = table.where("hotel_id IS NOT NULL")
    for run, source in enumerate([table, table, good.limit(0)]):
        path = str(tmp_path / f"in{run}")
        source.write.parquet(path)
        clean_job.clean_bookings_job(spark, path, export, output, fmt="parquet")
        parts = [clean_job.read_clean_bookings(spark, output, p) for p in (clean_job.CLEAN, clean_job.QUARANTINE)]
        assert parts[0].where("problem IS NOT NULL").count() == parts[1].where("problem IS NULL").count() == 0
        assert parts[0].count() + parts[1].count() == source.distinct().count()


def test_reports_are_published_once_per_drop_and_after_a_stop(spark, tmp_path):
    messages = rows.messages(spark, [rows.hotel_doc("1", [10.0]), rows.hotel_doc("2", [30.0])])
    folders = [str(tmp_path / x) for x in ("reports", "counts", "progress")]

    def publish(*drop):
        source = drops(spark, tmp_path, "in", *[rows.bookings(spark, d) for d in drop])
        return published_reports.publish_stay_reports(spark, source, messages, *folders, fmt="parquet")

    assert publish([]) == 1
    stays = [(i, 1 + i % 2, "2024-01-01", "2024-01-02", i // 2) for i in range(4)]
    assert publish(stays) == 2 and publish() == 2
    shutil.rmtree(tmp_path / "reports" / "versions" / "2")  # as if the job had stopped before this version was complete
    assert publish() == 2 and publish(stays) == 3
    found = published_reports.read_published_reports(spark, folders[0]).collect()
    assert sorted((r.version, r.segment, r.hotel_id, r.short_stay) for r in found) == [
        (v, s, h, v - 1) for v in (2, 3) for s, h in (("no_children", 1), ("with_children", 1), ("with_children", 2))
    ]


def test_bookings_too_old_to_check_are_set_aside(spark, tmp_path):
    folders = [str(tmp_path / x) for x in ("table", "aside", "progress")]

    def count(*drop):
        booked = [(i, h, "2024-05-01", "2024-05-02", 0) for i, h, _ in drop]
        times = spark.createDataFrame([(i, t) for i, _, t in drop], "id long, date_time string").distinct()
        table = rows.bookings(spark, booked).drop("date_time").join(times, "id").select(*rows.bookings(spark, booked).columns)
        recent_bookings.count_recent_bookings(spark, drops(spark, tmp_path, "in", table), *folders, fmt="parquet")
        found = recent_bookings.read_recent_report(spark, folders[0]).collect()
        return {r.hotel_id: (r.short_stay, r.set_aside) for r in found}

    # Within one drop the age of a row does not matter, and the newest booking may be one without a hotel.
    assert count((1, 7, "2023-01-01 00:00:00"), (2, 7, "2024-03-01 10:00:00"), (2, 7, "2024-03-01 10:00:00"),
                 (3, None, "2024-03-31 10:00:00"), (4, 7, None)) == {7: (2, 1)}
    # 60 days before 2024-03-31 10:00:00 is 2024-01-31 10:00:00, which is still recent enough.
    assert count((2, 7, "2024-03-01 10:00:00"), (5, 7, "2024-01-31 10:00:00"), (6, 7, "2024-01-31 09:59:59"),
                 (7, 8, "2023-01-01 00:00:00"), (8, None, "2023-01-01 00:00:00")) == {7: (3, 2), 8: (0, 1)}
    aside = recent_bookings.read_set_aside(spark, folders[0], folders[1])
    assert sorted((r.id, r.date_time) for r in aside.collect()) == [(4, None), (6, "2024-01-31 09:59:59"), (7, "2023-01-01 00:00:00")]
