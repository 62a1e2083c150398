"""Command line: land a topic as CSV in batch or streaming mode, or write a report.

Examples (run with ``spark-submit``; add the Kafka connector package for Kafka)::

    python -m landfall batch --kafka broker:9092 --topic events --output /landing/batch/events
    python -m landfall stream --kafka broker:9092 --topic events --output /landing/stream/events \\
        --checkpoint /checkpoints/events --wait-s 60
    python -m landfall stream --archive /archive/topic_records --topic events --output ... --checkpoint ... --drain
    python -m landfall report consumer_lag --tables /data/topic_tables --output /reports/lag

Each run prints one JSON line: the run report, or where the report was written.
"""

from __future__ import annotations

import argparse
import json
import signal
import sys

from pyspark.sql import SparkSession

from landfall.operators.snapshot import snapshot_ranges
from landfall.plans import archive_reports, job_config, progress_reports
from landfall.plans.batch_jobs import ingest_batch
from landfall.plans.stream_jobs import ingest_stream, start_capped_stream
from landfall.session import show_reports
from landfall.sinks.csv import DEFAULT_MAX_RECORDS_PER_FILE
from landfall.sources.archive import BucketedArchive, TopicArchive
from landfall.sources.kafka import KafkaTopic
from landfall.streaming.ingest import run_until_stopped

REPORTS = {
    "partition_ingest_metrics": archive_reports.partition_ingest_metrics,
    "offset_gap_report": archive_reports.offset_gap_report,
    "duplicate_record_report": archive_reports.duplicate_record_report,
    "csv_roundtrip_loss_report": archive_reports.csv_roundtrip_loss_report,
    "payload_size_quantiles": archive_reports.payload_size_quantiles,
    "retained_snapshot_as_of": archive_reports.retained_snapshot_as_of,
    "key_skew_report": archive_reports.key_skew_report,
    "timestamp_lateness_report": archive_reports.timestamp_lateness_report,
    "topic_hourly_volume": archive_reports.topic_hourly_volume,
    "resume_offsets": progress_reports.resume_offsets,
    "replay_after_lost_commit": progress_reports.replay_after_lost_commit,
    "data_loss_check": progress_reports.data_loss_check,
    "consumer_lag": progress_reports.consumer_lag,
    "progress_batch_metrics": progress_reports.progress_batch_metrics,
    "checkpoint_commit_latency": progress_reports.checkpoint_commit_latency,
    "ingest_config_check": job_config.ingest_config_check,
    "reused_output_guard": job_config.reused_output_guard,
}


def _source(args: argparse.Namespace):
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic)
    if args.table:
        return BucketedArchive(args.table, args.archive, args.topic, may_repeat=not args.unique)
    return TopicArchive(args.archive, args.topic, may_repeat=not args.unique)


def _run_open_ended(spark: SparkSession, source, args: argparse.Namespace):
    """Run until SIGTERM or SIGINT asks for a stop, then stop the query cleanly."""
    stream = start_capped_stream(
        spark, source, args.output, args.checkpoint, args.max_records_per_batch, keep_whitespace=args.keep_whitespace
    )

    def request_stop(signum, frame) -> None:
        stream.request_stop()

    previous = {sig: signal.signal(sig, request_stop) for sig in (signal.SIGTERM, signal.SIGINT)}
    try:
        return run_until_stopped(stream)
    finally:
        for sig, handler in previous.items():
            signal.signal(sig, handler)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="landfall", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("batch", "stream"):
        c = sub.add_parser(name, help=f"land a topic as CSV ({name})")
        where = c.add_mutually_exclusive_group(required=True)
        where.add_argument("--kafka", help="bootstrap servers of a Kafka cluster")
        where.add_argument("--archive", help="Parquet archive of record envelopes")
        c.add_argument("--table", help="catalog table of a bucketed archive whose folder is --archive")
        c.add_argument("--unique", action="store_true", help="the archive never repeats a record")
        c.add_argument("--topic", required=True)
        c.add_argument("--output", required=True, help="new folder for the CSV files")
        c.add_argument("--keep-whitespace", action="store_true")
        if name == "batch":
            c.add_argument("--offsets", help="broker offset snapshots (Parquet) bounding an archive read")
            c.add_argument("--as-of", help="snapshot time for --offsets (default: now)")
            c.add_argument("--max-records-per-file", type=int, default=DEFAULT_MAX_RECORDS_PER_FILE)
        if name == "stream":
            c.add_argument("--checkpoint", required=True)
            mode = c.add_mutually_exclusive_group()
            mode.add_argument("--wait-s", type=float, default=60.0, help="seconds to run before stopping")
            mode.add_argument("--drain", action="store_true", help="process what is available, then stop")
            mode.add_argument("--open-ended", action="store_true", help="run until stopped or failed")
            c.add_argument("--max-records-per-batch", type=int)
    r = sub.add_parser("report", help="compute a report over a folder of topic tables")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--tables", required=True)
    r.add_argument("--output", required=True, help="new folder for the report, written as Parquet")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    show_reports()
    spark = spark or SparkSession.builder.appName(f"landfall-{args.command}").getOrCreate()
    if args.command == "report":
        REPORTS[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.output)
        print(json.dumps({"report": args.name, "output": args.output}))
        return 0
    source = _source(args)
    if args.command == "batch":
        ranges = None
        if args.offsets:
            ranges = snapshot_ranges(spark.read.parquet(args.offsets), args.as_of, topic=args.topic)
        report = ingest_batch(
            spark,
            source,
            args.output,
            ranges=ranges,
            keep_whitespace=args.keep_whitespace,
            max_records_per_file=args.max_records_per_file,
        )
    elif args.open_ended:
        report = _run_open_ended(spark, source, args)
    else:
        report = ingest_stream(
            spark,
            source,
            args.output,
            args.checkpoint,
            wait_s=args.wait_s,
            drain=args.drain,
            max_records_per_batch=args.max_records_per_batch,
            keep_whitespace=args.keep_whitespace,
        )
    print(json.dumps(report.as_dict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
