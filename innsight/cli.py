"""Command-line entry for the two jobs.

    spark-submit innsight/cli.py popular-hotels --bookings 's3a://b/*.avro' \
        --kafka-servers broker:9092 --output s3a://out/popular
    spark-submit innsight/cli.py stay-reports --bookings s3a://b/incoming \
        --topic-snapshot s3a://exports/hotels --output-dir s3a://out/stays --checkpoint-dir s3a://ckpt/stays

The batch job writes its result to a new folder and refuses an existing one.
The streaming job drains the available booking files and stops, unless
``--interval`` asks for a long-running query.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from innsight.plans.batch_job import popular_hotels_job
from innsight.plans.hotel_source import TopicSource
from innsight.plans.streaming_job import run_stay_reports, start_stay_reports
from innsight.schemas import COOL_LIMIT_CELSIUS, HOTEL_TOPIC, POPULARITY_THRESHOLD
from innsight.sources.formats import resolve_format


def _topic_args(p: argparse.ArgumentParser) -> None:
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka-servers", help="bootstrap servers of the hotel topic")
    src.add_argument("--topic-snapshot", help="folder of records exported from the hotel topic")
    p.add_argument("--topic", default=HOTEL_TOPIC)
    p.add_argument("--snapshot-format", default="parquet")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="innsight", description="Hotel booking and weather jobs on Spark.")
    jobs = p.add_subparsers(dest="job", required=True)

    batch = jobs.add_parser("popular-hotels", help="popular hotels with details and weather")
    batch.add_argument("--bookings", required=True, help="booking files: folder or glob")
    batch.add_argument("--format", default="avro", help="booking file format")
    batch.add_argument("--threshold", type=int, default=POPULARITY_THRESHOLD)
    batch.add_argument("--output", required=True, help="new folder for the result")
    batch.add_argument("--output-format", default="parquet")
    _topic_args(batch)

    stream = jobs.add_parser("stay-reports", help="running stay reports per children segment")
    stream.add_argument("--bookings", required=True, help="folder the booking files arrive in")
    stream.add_argument("--format", default="avro", help="booking file format")
    stream.add_argument("--output-dir", required=True)
    stream.add_argument("--checkpoint-dir", required=True)
    stream.add_argument("--mode", choices=["complete", "update"], default="complete")
    stream.add_argument("--cool-limit", type=float, default=COOL_LIMIT_CELSIUS)
    stream.add_argument("--max-files-per-trigger", type=int)
    stream.add_argument("--interval", help="run continuously with this trigger interval, e.g. '1 minute'")
    _topic_args(stream)
    return p


def _topic(args: argparse.Namespace) -> TopicSource:
    return TopicSource(
        bootstrap_servers=args.kafka_servers,
        topic=args.topic,
        snapshot_path=args.topic_snapshot,
        snapshot_format=args.snapshot_format,
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"innsight-{args.job}").getOrCreate()
    if args.job == "popular-hotels":
        result = popular_hotels_job(spark, args.bookings, _topic(args), fmt=args.format, threshold=args.threshold)
        result.write.format(resolve_format(args.output_format)).mode("errorifexists").save(args.output)
        return 0
    options = dict(
        fmt=args.format,
        output_mode=args.mode,
        cool_limit=args.cool_limit,
        max_files_per_trigger=args.max_files_per_trigger,
    )
    messages = _topic(args).read(spark)
    if args.interval:
        start_stay_reports(
            spark, args.bookings, messages, args.output_dir, args.checkpoint_dir,
            trigger={"processingTime": args.interval}, **options,
        )
        spark.streams.awaitAnyTermination()
    else:
        run_stay_reports(spark, args.bookings, messages, args.output_dir, args.checkpoint_dir, **options)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
