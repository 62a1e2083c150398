"""Configured ingest jobs: validate every job, refuse the invalid ones, run the rest.

``ingest_jobs`` is a small settings table (one row per job).  Validation is a
set of declarative rules evaluated together, so every broken rule of every job
is reported before any job starts.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.metrics import IngestReport
from landfall.operators.ranges import bounded_broadcast, localize
from landfall.operators.snapshot import snapshot_ranges
from landfall.plans.batch_jobs import ingest_batch
from landfall.plans.duckdb_text import RECORDS_CTE, landed_text_sql, snapshot_cte
from landfall.plans.stream_jobs import ingest_stream
from landfall.plans.tables import archive, load
from landfall.session import fresh_folder
from landfall.sinks.csv import read_landed

log = logging.getLogger("landfall")

# Ingest jobs run side by side at most this many at a time.
MAX_CONCURRENT_JOBS = 8

# Names of the validation rules, in the order they are checked.
RULES = (
    "unknown_mode",
    "stream_without_checkpoint",
    "shared_checkpoint",
    "shared_output",
    "not_earliest",
    "bad_wait",
    "bad_batch_cap",
    "unknown_topic",
)


def config_violations(jobs: DataFrame, topics: DataFrame) -> DataFrame:
    """One row (job_name, rule) per rule a job breaks; ``topics`` has one ``topic`` column."""
    ckpt_uses = jobs.where(F.col("checkpoint_dir").isNotNull()).groupBy("checkpoint_dir").agg(
        F.count(F.lit(1)).alias("ckpt_uses")
    )
    out_uses = jobs.groupBy("output_dir").agg(F.count(F.lit(1)).alias("out_uses"))
    known = bounded_broadcast(topics.select("topic").distinct().withColumn("known", F.lit(True)))
    enriched = (
        jobs.join(ckpt_uses, "checkpoint_dir", "left")
        .join(out_uses, "output_dir", "left")
        .join(known, "topic", "left")
    )
    checks = {
        "unknown_mode": ~F.col("mode").isin("batch", "stream"),
        "stream_without_checkpoint": (F.col("mode") == "stream") & F.col("checkpoint_dir").isNull(),
        "shared_checkpoint": F.col("ckpt_uses") > 1,
        "shared_output": F.col("out_uses") > 1,
        "not_earliest": F.col("starting_offsets") != "earliest",
        "bad_wait": F.col("wait_ms").isNotNull() & (F.col("wait_ms") <= 0),
        "bad_batch_cap": F.col("max_records_per_batch").isNotNull() & (F.col("max_records_per_batch") <= 0),
        "unknown_topic": F.col("known").isNull(),
    }
    broken = F.array_compact(F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in RULES]))
    return enriched.select("job_name", F.explode(broken).alias("rule"))


def ingest_config_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (job, rule) pair where a configured ingest job breaks a rule.

    Run before any job starts, so a bad setting (no checkpoint, a shared
    checkpoint or output, a start at 'latest', a wait or cap of zero, a topic
    that does not exist) is reported instead of losing or duplicating data.
    """
    return config_violations(load(spark, tables_dir, "ingest_jobs"), load(spark, tables_dir, "topic_records").select("topic"))


_CONFIG_RULES_CTE = """
topics AS (SELECT DISTINCT topic FROM topic_records),
j AS (SELECT *,
        count(*) FILTER (WHERE checkpoint_dir IS NOT NULL) OVER (PARTITION BY checkpoint_dir) AS ckpt_uses,
        count(*) OVER (PARTITION BY output_dir) AS out_uses,
        topic IN (SELECT topic FROM topics) AS known
      FROM ingest_jobs),
rules AS (
  SELECT job_name, 'unknown_mode' AS rule FROM j WHERE mode NOT IN ('batch', 'stream')
  UNION ALL SELECT job_name, 'stream_without_checkpoint' FROM j WHERE mode = 'stream' AND checkpoint_dir IS NULL
  UNION ALL SELECT job_name, 'shared_checkpoint' FROM j WHERE checkpoint_dir IS NOT NULL AND ckpt_uses > 1
  UNION ALL SELECT job_name, 'shared_output' FROM j WHERE out_uses > 1
  UNION ALL SELECT job_name, 'not_earliest' FROM j WHERE starting_offsets <> 'earliest'
  UNION ALL SELECT job_name, 'bad_wait' FROM j WHERE wait_ms IS NOT NULL AND wait_ms <= 0
  UNION ALL SELECT job_name, 'bad_batch_cap' FROM j WHERE max_records_per_batch IS NOT NULL AND max_records_per_batch <= 0
  UNION ALL SELECT job_name, 'unknown_topic' FROM j WHERE NOT coalesce(known, false)
)"""

INGEST_CONFIG_CHECK_SQL = f"""
WITH {_CONFIG_RULES_CTE}
SELECT job_name, rule FROM rules
"""


def foreign_checkpoints(jobs: DataFrame, progress: DataFrame) -> DataFrame:
    """Stream jobs whose output folder already holds committed batches of another checkpoint.

    A checkpoint C is foreign to stream job J when C is not J's checkpoint and
    C has a committed batch of a query whose job writes J's output folder.
    Columns: job_name, output_dir, foreign_checkpoint, committed_batches.
    """
    committed = progress.where(F.col("committed_at").isNotNull())
    owners = committed.select("checkpoint_dir", "query_name").distinct().join(
        jobs.select(F.col("job_name").alias("query_name"), F.col("output_dir").alias("owned_output")), "query_name"
    )
    batches = committed.groupBy("checkpoint_dir").agg(F.countDistinct("batch_id").alias("committed_batches"))
    streams = jobs.where(F.col("mode") == "stream").select("job_name", "output_dir", F.col("checkpoint_dir").alias("own"))
    pairs = streams.join(owners, streams["output_dir"] == owners["owned_output"]).where(
        F.col("own").isNull() | (F.col("own") != F.col("checkpoint_dir"))
    )
    return (
        pairs.select("job_name", "output_dir", F.col("checkpoint_dir").alias("foreign_checkpoint"))
        .distinct()
        .join(batches.withColumnRenamed("checkpoint_dir", "foreign_checkpoint"), "foreign_checkpoint")
        .select("job_name", "output_dir", "foreign_checkpoint", F.col("committed_batches").cast("bigint"))
    )


def reused_output_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream jobs a start must refuse because their output holds another checkpoint's batches."""
    return foreign_checkpoints(load(spark, tables_dir, "ingest_jobs"), load(spark, tables_dir, "stream_progress"))


_FOREIGN_CTE = """
committed AS (SELECT * FROM stream_progress WHERE committed_at IS NOT NULL),
owners AS (SELECT DISTINCT c.checkpoint_dir, j.output_dir FROM committed c JOIN ingest_jobs j ON j.job_name = c.query_name),
batches AS (SELECT checkpoint_dir, count(DISTINCT batch_id) AS committed_batches FROM committed GROUP BY checkpoint_dir),
foreign_ckpt AS (
  SELECT DISTINCT s.job_name, s.output_dir, o.checkpoint_dir AS foreign_checkpoint, b.committed_batches
  FROM ingest_jobs s JOIN owners o ON o.output_dir = s.output_dir
  JOIN batches b ON b.checkpoint_dir = o.checkpoint_dir
  WHERE s.mode = 'stream' AND (s.checkpoint_dir IS NULL OR s.checkpoint_dir <> o.checkpoint_dir))"""

REUSED_OUTPUT_GUARD_SQL = f"""
WITH {_FOREIGN_CTE}
SELECT job_name, output_dir, foreign_checkpoint, committed_batches FROM foreign_ckpt
"""


def refused_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every job that must not start, with one row per reason (job_name, rule)."""
    jobs = load(spark, tables_dir, "ingest_jobs")
    rules = config_violations(jobs, load(spark, tables_dir, "topic_records").select("topic"))
    foreign = foreign_checkpoints(jobs, load(spark, tables_dir, "stream_progress")).select(
        "job_name", F.lit("foreign_checkpoint_on_output").alias("rule")
    )
    return rules.unionByName(foreign).distinct()


def _under(root: str, path: str) -> str:
    return f"{root.rstrip('/')}/{path.lstrip('/')}"


def _run_valid_jobs(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None, root: str | None
) -> list[tuple[str, str, IngestReport]]:
    """Run every job that breaks no rule; returns each one's name, output folder and report."""
    jobs = load(spark, tables_dir, "ingest_jobs")
    # Job settings are a small table: the refusals are computed once and reused.
    refused = localize(refused_jobs(spark, tables_dir))
    reasons = refused.groupBy("job_name").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    for row in reasons.collect():
        log.warning("refused ingest job %s: %s", row.job_name, ", ".join(row.rules))
    # The settings table is small and does not grow with the data; its valid rows are the work list.
    runnable = jobs.join(refused.select("job_name"), "job_name", "left_anti").orderBy("job_name").collect()
    root = root or fresh_folder(spark, "configured-ingest")

    def run_job(job) -> tuple[str, str, IngestReport]:
        started = dt.datetime.now(dt.timezone.utc)
        output = _under(root, job.output_dir)
        source = archive(tables_dir, job.topic)
        if job.mode == "batch":
            ranges = snapshot_ranges(load(spark, tables_dir, "partition_offsets"), as_of, topic=job.topic)
            report = ingest_batch(spark, source, output, ranges=ranges)
        else:
            report = ingest_stream(
                spark,
                source,
                output,
                _under(root, job.checkpoint_dir),
                drain=True,
                max_records_per_batch=job.max_records_per_batch,
            )
        log.info("ingest job %s started at %s, landed into %s: %s", job.job_name, started.isoformat(), output, report)
        return job.job_name, output, report

    # Jobs are independent Spark jobs writing to separate folders; they run side by side.
    # Every future is awaited, so no stream is left running, and the first failure is raised.
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(run_job, job) for job in runnable]
        return [f.result() for f in futures]


def run_configured_ingest(
    spark: SparkSession,
    tables_dir: str,
    *,
    as_of: dt.datetime | str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Validate all configured jobs, refuse the invalid ones, run the rest, return what they landed.

    Batch jobs land their topic's snapshot at ``as_of`` (default now); stream
    jobs drain every record of their topic and are stopped before this
    returns.  Output and checkpoint folders are the configured ones, placed
    under ``root``: by default a new folder under the session's checkpoint
    directory, so trial runs touch nothing else; ``root="/"`` uses the
    configured folders as they are.  Returns (job_name, value) per landed
    payload.
    """
    result = spark.createDataFrame([], "job_name string, value string")
    for name, output, _ in _run_valid_jobs(spark, tables_dir, as_of, root):
        result = result.unionByName(read_landed(spark, output).select(F.lit(name).alias("job_name"), "value"))
    return result


def ingest_run_report(
    spark: SparkSession,
    tables_dir: str,
    *,
    as_of: dt.datetime | str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Run the configured jobs as ``run_configured_ingest`` does and report on every one of them.

    Refused jobs have ``ran`` false and no counts.  Start and elapsed time of
    each job are logged.
    """
    rows = [
        (name, True, report.records, report.tombstones, read_landed(spark, output).count(), report.payload_bytes)
        for name, output, report in _run_valid_jobs(spark, tables_dir, as_of, root)
    ]
    ran = spark.createDataFrame(
        rows, "job_name string, ran boolean, records long, tombstones long, landed_rows long, payload_bytes long"
    )
    jobs = load(spark, tables_dir, "ingest_jobs").select("job_name", "mode")
    return jobs.join(F.broadcast(ran), "job_name", "left").select(
        "job_name", "mode", F.coalesce("ran", F.lit(False)).alias("ran"), "records", "tombstones", "landed_rows", "payload_bytes"
    )


# What the runnable jobs land: batch jobs their topic's run-time snapshot, stream jobs every record.
CONFIGURED_INGEST_LANDED_SQL = f"""
WITH {RECORDS_CTE}, {snapshot_cte()}, {_CONFIG_RULES_CTE}, {_FOREIGN_CTE},
ok AS (SELECT * FROM ingest_jobs WHERE job_name NOT IN (SELECT job_name FROM rules)
                                  AND job_name NOT IN (SELECT job_name FROM foreign_ckpt))
SELECT ok.job_name, {landed_text_sql('r.value')} AS value
FROM ok JOIN records r ON r.topic = ok.topic
LEFT JOIN snap s ON s.topic = r.topic AND s."partition" = r."partition"
WHERE r.value IS NOT NULL AND (ok.mode = 'stream'
   OR (r."offset" >= s.log_start_offset AND r."offset" < s.end_offset))
"""

# Counts of the same jobs; a refused job has none.
INGEST_RUN_REPORT_SQL = f"""
WITH {RECORDS_CTE}, {snapshot_cte()}, {_CONFIG_RULES_CTE}, {_FOREIGN_CTE},
ok AS (SELECT * FROM ingest_jobs WHERE job_name NOT IN (SELECT job_name FROM rules)
                                  AND job_name NOT IN (SELECT job_name FROM foreign_ckpt)),
c AS (SELECT ok.job_name, count(*) AS records, count(*) FILTER (WHERE r.value IS NULL) AS tombstones,
             count(r.value) AS landed_rows, CAST(coalesce(sum(octet_length(r.value)), 0) AS BIGINT) AS payload_bytes
      FROM ok JOIN records r ON r.topic = ok.topic
      LEFT JOIN snap s ON s.topic = r.topic AND s."partition" = r."partition"
      WHERE ok.mode = 'stream' OR (r."offset" >= s.log_start_offset AND r."offset" < s.end_offset)
      GROUP BY ok.job_name)
SELECT j.job_name, j.mode, ok.job_name IS NOT NULL AS ran,
       CASE WHEN ok.job_name IS NOT NULL THEN coalesce(c.records, 0) END AS records,
       CASE WHEN ok.job_name IS NOT NULL THEN coalesce(c.tombstones, 0) END AS tombstones,
       CASE WHEN ok.job_name IS NOT NULL THEN coalesce(c.landed_rows, 0) END AS landed_rows,
       CASE WHEN ok.job_name IS NOT NULL THEN coalesce(c.payload_bytes, 0) END AS payload_bytes
FROM ingest_jobs j LEFT JOIN ok ON ok.job_name = j.job_name LEFT JOIN c ON c.job_name = j.job_name
"""
