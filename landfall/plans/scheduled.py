"""Scheduled batch ingest: every run lands only what was written since the runs before it.

Each run has a numbered folder of its own with three parts: ``ranges``, the offsets it took
and those it found expired; ``landed``, its headerless CSV; and ``report``, what it counted.
A run counts once its report is complete, so one that failed is simply repeated, and what
it left is never read.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall import fs
from landfall.operators.metrics import size_quantiles
from landfall.operators.ranges import records_in_ranges
from landfall.operators.snapshot import snapshot_ranges
from landfall.plans.batch_jobs import ingest_batch
from landfall.plans.duckdb_text import RECORDS_CTE, landed_text_sql, quote
from landfall.plans.tables import DEFAULT_TOPIC, archive, load
from landfall.session import fresh_folder
from landfall.sinks.csv import LANDED_SCHEMA, read_landed
from landfall.sources.archive import TopicArchive, read_archive
from landfall.sources.envelope import ENVELOPE_SCHEMA, RECORD_KEY
from landfall.sources.topic import TopicSource

log = logging.getLogger("landfall")

RANGES_SCHEMA = "topic string, partition int, start_offset bigint, end_offset bigint, expired_from bigint"

REPORT_SCHEMA = "run string, records bigint, tombstones bigint, payload_bytes bigint, size_sketch binary"

# Lost ranges that the log names one by one.
NAMED_LOSSES = 20

# Missing runs that share one reading of the archive. Each of its tasks may write a file for every run.
RUNS_PER_READING = 32

# Files that a task keeps open while it writes to several folders; without it, Spark sorts the task's rows by folder.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def completed_runs(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each completed run under ``root`` by its name, earliest first."""
    names = [name for name in fs.list_names(spark, root) if fs.exists(spark, f"{root}/{name}/report/_SUCCESS")]
    return {name.split("-", 1)[1]: f"{root}/{name}" for name in names}


def taken_offsets(spark: SparkSession, done: dict[str, str]) -> DataFrame:
    """Up to where the completed runs ``done`` took each partition: topic, partition, taken (exclusive)."""
    # Each run hands on the ends of all partitions, so the latest one is enough.
    before = spark.read.schema(RANGES_SCHEMA).parquet(f"{list(done.values())[-1]}/ranges") if done else spark.createDataFrame([], RANGES_SCHEMA)
    return before.select("topic", "partition", F.col("end_offset").alias("taken"))


def land_new_records(spark: SparkSession, source: TopicSource, retained: DataFrame, root: str, run: str) -> None:
    """Land the records within ``retained`` that no earlier run under ``root`` took.

    ``retained`` holds topic, partition, start_offset and end_offset, as ``snapshot_ranges``
    gives them.  Repeating a completed ``run`` does nothing.  Only one run at a time
    may work under ``root``.
    """
    if not re.fullmatch(r"[\w.-]+", run, re.ASCII):
        raise ValueError(f"a run's name consists of letters, digits, '.', '_' and '-', unlike {run!r}")
    done = completed_runs(spark, root)
    if run in done:
        return
    number = 1 + max((int(name.split("-", 1)[0]) for name in fs.list_names(spark, root)), default=0)
    folder = f"{root}/{number:06d}-{run}"
    taken = F.col("taken")
    ranges = retained.join(taken_offsets(spark, done), ["topic", "partition"], "full").select(
        "topic",
        "partition",
        F.greatest("start_offset", taken).alias("start_offset"),
        F.greatest("end_offset", taken).alias("end_offset"),
        F.when(taken < F.col("start_offset"), taken).alias("expired_from"),
    )
    ranges.write.parquet(f"{folder}/ranges")
    ranges = spark.read.schema(RANGES_SCHEMA).parquet(f"{folder}/ranges")
    report = ingest_batch(spark, source, f"{folder}/landed", ranges=ranges.drop("expired_from"), sizes=True)
    counted = (run, report.records, report.tombstones, report.payload_bytes, report.size_sketch)
    spark.createDataFrame([counted], REPORT_SCHEMA).coalesce(1).write.parquet(f"{folder}/report")


def split_by_run(
    spark: SparkSession, source: TopicArchive, offsets: DataFrame, last_moments: dict[str, dt.datetime], taken: DataFrame
) -> dict[str, TopicArchive]:
    """An archive for each run with the payloads that it lands, by one reading of ``source``.

    ``last_moments`` says for each run, earliest first, up to when it takes the snapshots in
    ``offsets``; names sort in the same order.  ``taken`` is what the runs before took, as
    ``taken_offsets`` gives it.  A record falls to the first run that ends beyond it.
    """
    run = F.coalesce(*(F.when(F.col("observed_at") <= F.lit(moment), F.lit(name)) for name, moment in last_moments.items()))
    # A partition without a snapshot since the run before has nothing new.
    latest = offsets.withColumn("run", run).where("run IS NOT NULL").groupBy("topic", "partition", "run").agg(
        F.max_by("log_start_offset", "observed_at").alias("start_offset"), F.max_by("end_offset", "observed_at").alias("end_offset")
    )
    earlier = Window.partitionBy("topic", "partition").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("start_offset", "taken", F.max("end_offset").over(earlier))
    ranges = latest.join(taken, ["topic", "partition"], "left").withColumn("start_offset", start)
    records = records_in_ranges(read_archive(spark, source).select(*RECORD_KEY, "value"), ranges)
    folder = fresh_folder(spark, "by-run")
    open_files = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(RUNS_PER_READING))
    try:
        records.select(*RECORD_KEY, "value", "run").write.partitionBy("run").parquet(folder)
    finally:
        spark.conf.set(OPEN_FILES, open_files)
    archives = {run: replace(source, path=f"{folder}/run={run}") for run in last_moments}
    for archive_of_run in archives.values():
        if not fs.exists(spark, archive_of_run.path):
            spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(archive_of_run.path)
    return archives


def expired_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Offsets that expired after one run and before the next: run, topic, partition, expired_from, expired_to (exclusive)."""
    folders = [f"{folder}/ranges" for folder in completed_runs(spark, root).values()]
    ranges = spark.read.schema(RANGES_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], RANGES_SCHEMA)
    run = _run_name("ranges") if folders else F.lit(None).cast("string")
    return ranges.select(run.alias("run"), "topic", "partition", "expired_from", F.col("start_offset").alias("expired_to")).where("expired_from IS NOT NULL")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """What all completed runs landed: run, value."""
    folders = [f"{folder}/landed" for folder in completed_runs(spark, root).values()]
    if not folders:
        return spark.createDataFrame([], f"run string, {LANDED_SCHEMA}")
    return read_landed(spark, folders).select(_run_name("landed").alias("run"), "value")


def run_sizes(spark: SparkSession, root: str) -> DataFrame:
    """What each completed run counted and its quantiles of payload sizes, and a row with NULL for ``run`` over all of them.

    It reads the runs' reports alone, neither records nor landed files.
    """
    folders = [f"{folder}/report" for folder in completed_runs(spark, root).values()]
    reports = spark.read.schema(REPORT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], REPORT_SCHEMA)
    totals = [F.sum(name).alias(name) for name in ("records", "tombstones", "payload_bytes")]
    return reports.rollup("run").agg(*totals, *size_quantiles(F.col("size_sketch"), {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}))


def _run_name(part: str):
    """The run that a row's file belongs to."""
    return F.regexp_extract("_metadata.file_path", rf"/[0-9]{{6,}}-([^/]+)/{part}/[^/]+$", 1)


def incremental_batch_landing(spark: SparkSession, tables_dir: str, *, topic: str = DEFAULT_TOPIC, root: str | None = None) -> DataFrame:
    """Land a topic by one run for each UTC day with offset snapshots, and read all runs back.

    A day's run covers what the topic retained at the day's end.  No record lands twice, and
    records that expired between two runs are named in the log.  With ``root`` given,
    later calls only make the runs that are still missing.
    """
    root = (root or fresh_folder(spark, "scheduled")).rstrip("/")
    offsets = load(spark, tables_dir, "partition_offsets").where(F.col("topic") == F.lit(topic))
    day_number = F.floor(F.unix_micros("observed_at") / F.lit(86_400_000_000))
    last_moments = {}
    # As many rows as there are days.
    for (day,) in sorted(offsets.select(day_number).distinct().collect()):
        midnight = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        last_moments[f"{midnight:%Y-%m-%d}"] = midnight + dt.timedelta(days=1, microseconds=-1)
    done = completed_runs(spark, root)
    missing = [run for run in last_moments if run not in done]
    for first in range(0, len(missing), RUNS_PER_READING):
        runs = {run: last_moments[run] for run in missing[first : first + RUNS_PER_READING]}
        source = archive(tables_dir, topic)
        taken = taken_offsets(spark, completed_runs(spark, root))
        sources = split_by_run(spark, source, offsets, runs, taken) if len(runs) > 1 else dict.fromkeys(runs, source)
        for run, last_moment in runs.items():
            land_new_records(spark, sources[run], snapshot_ranges(offsets, last_moment), root, run)
    for lost in expired_between_runs(spark, root).orderBy("run", "partition").take(NAMED_LOSSES):
        log.warning("expired before the run of %s: partition %s of %s, offsets %s to %s", lost.run, lost.partition, lost.topic, lost.expired_from, lost.expired_to - 1)
    return read_runs(spark, root).select(F.col("run").cast("date").alias("run_day"), "value")


def scheduled_run_sizes(spark: SparkSession, tables_dir: str, *, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per daily run of a topic, and over all runs: records, tombstones, payload bytes and quantiles of payload sizes.

    Shows whether runs grow and what file sizes to plan for.
    """
    root = fresh_folder(spark, "scheduled")
    incremental_batch_landing(spark, tables_dir, topic=topic, root=root)
    return run_sizes(spark, root)


INCREMENTAL_BATCH_LANDING_SQL = f"""
WITH {RECORDS_CTE},
o AS (SELECT *, CAST(observed_at AS DATE) AS day FROM partition_offsets WHERE topic = {quote(DEFAULT_TOPIC)}),
runs AS (SELECT d.day AS run_day, o."partition", arg_max(o.log_start_offset, o.observed_at) AS retained,
                arg_max(o.end_offset, o.observed_at) AS beyond
         FROM (SELECT DISTINCT day FROM o) d JOIN o ON o.day <= d.day GROUP BY ALL),
fresh AS (SELECT *, coalesce(max(beyond) OVER (PARTITION BY "partition" ORDER BY run_day
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken FROM runs)
SELECT f.run_day, {landed_text_sql('r.value')} AS value
FROM fresh f JOIN records r ON r."partition" = f."partition" AND r."offset" >= greatest(f.retained, f.taken) AND r."offset" < f.beyond
WHERE r.topic = {quote(DEFAULT_TOPIC)} AND r.value IS NOT NULL
"""
