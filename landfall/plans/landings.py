"""Looking after landed folders: file sizes, compaction, and repair after a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import fs
from landfall.functions.payload import landed_text, payload_text
from landfall.operators.ranges import record_columns, records_in_ranges
from landfall.plans.duckdb_text import RECORDS_CTE, landed_text_sql
from landfall.plans.tables import load
from landfall.session import fresh_folder, stored
from landfall.sinks.csv import DEFAULT_MAX_RECORDS_PER_FILE, read_landed, write_csv


def landing_file_layout_report(
    spark: SparkSession, tables_dir: str, *, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE
) -> DataFrame:
    """Per landed folder: its committed files, their sizes, and those above ``max_records_per_file``.

    A landed CSV file whose records span lines is read by one task, so an
    oversized file holds up every later read of its folder.
    """
    files = load(spark, tables_dir, "landed_files").where("committed")
    files = files.select("output_dir", "file_name", "records", "bytes").dropDuplicates(["output_dir", "file_name"])
    oversized = F.col("records") > F.lit(int(max_records_per_file))
    return files.groupBy("output_dir").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("records").alias("records"),
        F.sum("bytes").alias("bytes"),
        F.avg("records").alias("avg_records"),
        F.avg("bytes").alias("avg_bytes"),
        F.max("records").alias("max_records"),
        F.max("bytes").alias("max_bytes"),
        F.count(F.when(oversized, F.lit(1))).alias("oversized_files"),
        F.sum(F.when(oversized, F.col("bytes")).otherwise(F.lit(0))).alias("oversized_bytes"),
    )


LANDING_FILE_LAYOUT_SQL = f"""
WITH f AS (SELECT DISTINCT output_dir, file_name, records, bytes FROM landed_files WHERE committed)
SELECT output_dir, count(*) AS files, CAST(sum(records) AS BIGINT) AS records, CAST(sum(bytes) AS BIGINT) AS bytes,
       sum(records) / count(*) AS avg_records, sum(bytes) / count(*) AS avg_bytes,
       max(records) AS max_records, max(bytes) AS max_bytes,
       count(*) FILTER (WHERE records > {DEFAULT_MAX_RECORDS_PER_FILE}) AS oversized_files,
       CAST(coalesce(sum(bytes) FILTER (WHERE records > {DEFAULT_MAX_RECORDS_PER_FILE}), 0) AS BIGINT) AS oversized_bytes
FROM f GROUP BY output_dir
"""


def compact_landed(
    spark: SparkSession, landed: str, output: str, *, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE
) -> DataFrame:
    """Rewrite the committed rows of a landed folder into few files of a new folder, and read that back.

    No file holds more than ``max_records_per_file`` rows.  The old folder stays
    as it is, and an existing ``output`` is refused.
    """
    # White space is kept both ways: the first landing already trimmed what it trims.
    rows = read_landed(spark, landed, keep_whitespace=True)
    files = max(1, -(-rows.count() // max_records_per_file))
    # An empty payload reads back as NULL, which the writer would leave out.
    text = rows.select(F.coalesce("value", F.lit("")).alias("value")).repartition(files)
    write_csv(text, output, keep_whitespace=True, max_records_per_file=max_records_per_file)
    return read_landed(spark, output, keep_whitespace=True)


def ignored_ranges(progress: DataFrame, jobs: DataFrame) -> DataFrame:
    """Offset ranges that a folder never took because it already held their batch number.

    A landed folder keeps the first committed batch of each number; a stream
    restarted with a new checkpoint counts from 0 again, so its first batches
    are skipped.  Ranges that a kept batch covers are taken out.  Columns:
    output_dir, topic, partition, start_offset, end_offset (never overlapping).
    """
    committed = progress.where(F.col("committed_at").isNotNull()).join(
        jobs.select(F.col("job_name").alias("query_name"), "output_dir"), "query_name"
    )
    kept = committed.groupBy("output_dir", "batch_id").agg(
        F.min(F.struct("committed_at", "checkpoint_dir"))["checkpoint_dir"].alias("kept_checkpoint")
    )
    marked = committed.join(kept, ["output_dir", "batch_id"]).where(F.col("start_offset") < F.col("end_offset"))
    took = (F.col("checkpoint_dir") == F.col("kept_checkpoint")).cast("int")
    # Each range opens at its start and closes at its end; running sums tell what covers the offsets in between.
    edge = lambda offset, step: F.struct(
        F.col(offset).alias("start_offset"), (took * step).alias("kept"), ((1 - took) * step).alias("ignored")
    )
    keys = ["output_dir", "topic", "partition"]
    edges = (
        marked.select(*keys, F.inline(F.array(edge("start_offset", 1), edge("end_offset", -1))))
        .groupBy(*keys, "start_offset")
        .agg(F.sum("kept").alias("kept"), F.sum("ignored").alias("ignored"))
    )
    in_order = Window.partitionBy(*keys).orderBy("start_offset")
    return (
        edges.select(
            *keys,
            "start_offset",
            F.lead("start_offset").over(in_order).alias("end_offset"),
            F.sum("kept").over(in_order).alias("kept"),
            F.sum("ignored").over(in_order).alias("ignored"),
        )
        .where((F.col("ignored") > 0) & (F.col("kept") == 0))
        .drop("kept", "ignored")
    )


def restart_loss_repair(spark: SparkSession, tables_dir: str, *, root: str | None = None) -> DataFrame:
    """Find the records that landed folders lost to a restart with a new checkpoint, and land them again.

    Each damaged folder's lost payloads go, as headerless CSV, into the folder
    of the same name under ``root`` (default: a new folder), which must not
    exist yet; the damaged folders are left alone.  Returns the lost records.
    """
    lost = ignored_ranges(load(spark, tables_dir, "stream_progress"), load(spark, tables_dir, "ingest_jobs"))
    records = load(spark, tables_dir, "topic_records").where(F.col("value").isNotNull())
    found = records_in_ranges(record_columns(records, "value"), lost)
    found = stored(found.select("output_dir", "topic", "partition", "offset", "value").distinct(), "restart-loss")
    root = (root or fresh_folder(spark, "restart-loss-repair")).rstrip("/")
    # There are at most as many folders as configured jobs.
    targets = {row.output_dir: f"{root}/{row.output_dir.lstrip('/')}" for row in found.select("output_dir").distinct().collect()}
    taken = [target for target in targets.values() if fs.exists(spark, target)]
    if taken:
        raise FileExistsError(f"repairs need new folders, but these exist: {taken}")
    for folder, target in targets.items():
        write_csv(found.where(F.col("output_dir") == F.lit(folder)).select(payload_text("value").alias("value")), target)
    return found.withColumn("value", landed_text("value"))


RESTART_LOSS_REPAIR_SQL = f"""
WITH {RECORDS_CTE},
p AS (SELECT j.output_dir, s.* FROM stream_progress s JOIN ingest_jobs j ON j.job_name = s.query_name
      WHERE s.committed_at IS NOT NULL),
m AS (SELECT *, first_value(checkpoint_dir) OVER (PARTITION BY output_dir, batch_id ORDER BY committed_at, checkpoint_dir)
                = checkpoint_dir AS kept FROM p),
hits AS (SELECT m.output_dir, r.topic, r."partition", r."offset", r.value, bool_or(m.kept) AS kept
         FROM m JOIN records r ON r.topic = m.topic AND r."partition" = m."partition"
          AND r."offset" >= m.start_offset AND r."offset" < m.end_offset
         WHERE r.value IS NOT NULL GROUP BY ALL)
SELECT output_dir, topic, "partition", "offset", {landed_text_sql('value')} AS value FROM hits WHERE NOT kept
"""


def landing_completeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream output folder: the records its queries committed, those its files hold, and the difference.

    A folder can lose records without any failure, for example when its stream restarts with a
    new checkpoint.  A record counts once for a folder, however many batches cover it,
    and tombstones, which land no row, do not count.
    """
    jobs = load(spark, tables_dir, "ingest_jobs").select(F.col("job_name").alias("query_name"), "output_dir")
    progress = load(spark, tables_dir, "stream_progress").where(F.col("committed_at").isNotNull()).join(jobs, "query_name")
    committed = progress.select("output_dir", "topic", "partition", "start_offset", "end_offset").distinct()
    records = record_columns(load(spark, tables_dir, "topic_records").where(F.col("value").isNotNull()))
    covered = records_in_ranges(records, committed).select("output_dir", "topic", "partition", "offset").distinct()
    files = load(spark, tables_dir, "landed_files").where("committed").select("output_dir", "file_name", "records")
    landed = files.dropDuplicates(["output_dir", "file_name"]).groupBy("output_dir").agg(F.sum("records").alias("landed"))
    expected = covered.groupBy("output_dir").agg(F.count(F.lit(1)).alias("expected"))
    counted = committed.select("output_dir").distinct().join(expected, "output_dir", "left").join(landed, "output_dir", "left")
    expected_records, landed_records = F.coalesce("expected", F.lit(0)), F.coalesce("landed", F.lit(0))
    return counted.select(
        "output_dir",
        expected_records.cast("bigint").alias("expected_records"),
        landed_records.cast("bigint").alias("landed_records"),
        (expected_records - landed_records).cast("bigint").alias("missing_records"),
    )


LANDING_COMPLETENESS_SQL = """
WITH p AS (SELECT j.output_dir, s.* FROM stream_progress s JOIN ingest_jobs j ON j.job_name = s.query_name
           WHERE s.committed_at IS NOT NULL),
covered AS (SELECT DISTINCT p.output_dir, r.topic, r."partition", r."offset"
            FROM p JOIN topic_records r ON r.topic = p.topic AND r."partition" = p."partition"
             AND r."offset" >= p.start_offset AND r."offset" < p.end_offset WHERE r.value IS NOT NULL),
e AS (SELECT output_dir, count(*) AS n FROM covered GROUP BY output_dir),
l AS (SELECT output_dir, CAST(sum(records) AS BIGINT) AS n
      FROM (SELECT DISTINCT output_dir, file_name, records FROM landed_files WHERE committed) GROUP BY output_dir)
SELECT d.output_dir, coalesce(e.n, 0) AS expected_records, coalesce(l.n, 0) AS landed_records,
       coalesce(e.n, 0) - coalesce(l.n, 0) AS missing_records
FROM (SELECT DISTINCT output_dir FROM p) d
LEFT JOIN e ON e.output_dir = d.output_dir LEFT JOIN l ON l.output_dir = d.output_dir
"""
