"""Batch versus stream: run metrics per mode and checks that both landed the same payloads."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.payload import landed_text
from landfall.operators.compare import compare_multisets, count_values, digest
from landfall.operators.metrics import IngestReport
from landfall.operators.ranges import record_columns, records_in_ranges
from landfall.operators.snapshot import snapshot_ranges
from landfall.plans.batch_jobs import ingest_batch, topic_snapshot
from landfall.plans.duckdb_text import RECORDS_CTE, landed_text_sql, quote, snapshot_cte
from landfall.plans.stream_jobs import start_topic_stream
from landfall.plans.tables import DEFAULT_CHECKPOINT, DEFAULT_TOPIC, archive, load
from landfall.session import fresh_folder
from landfall.sinks.csv import read_landed
from landfall.sources.topic import TopicSource
from landfall.streaming.ingest import drain_available

log = logging.getLogger("landfall")


def compare_modes(
    spark: SparkSession,
    source: TopicSource,
    root: str,
    *,
    ranges: DataFrame | None = None,
) -> tuple[IngestReport, IngestReport, DataFrame]:
    """Land one topic as a batch snapshot and as a drained stream, then compare what each landed.

    Works on any source: a Kafka topic is read from earliest to latest at run
    time, an archive within ``ranges``.  Outputs go to ``root``/batch and
    ``root``/stream; the two runs are independent Spark jobs submitted side by
    side, and the stream is stopped before this returns.  Returns both run
    reports and the one-row comparison of the landed payload multisets.
    """

    def run_batch() -> IngestReport:
        return ingest_batch(spark, source, f"{root}/batch", ranges=ranges)

    def run_stream() -> IngestReport:
        return drain_available(start_topic_stream(spark, source, f"{root}/stream", f"{root}/checkpoint", available_now=True))

    with ThreadPoolExecutor(max_workers=2) as pool:
        batch_future, stream_future = pool.submit(run_batch), pool.submit(run_stream)
        batch, stream = batch_future.result(), stream_future.result()
    log.info("batch run: %s; stream run: %s", batch, stream)
    comparison = compare_multisets(read_landed(spark, f"{root}/batch"), read_landed(spark, f"{root}/stream"))
    return batch, stream, comparison


def run_both_modes(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    *,
    topic: str = DEFAULT_TOPIC,
    as_of: dt.datetime | str | None = None,
) -> tuple[IngestReport, IngestReport, DataFrame]:
    """``compare_modes`` on the archive of ``tables_dir``: the batch side is the snapshot at ``as_of``.

    The stream side drains every archived record of the topic.
    """
    _, ranges = topic_snapshot(spark, tables_dir, topic, as_of)
    return compare_modes(spark, archive(tables_dir, topic), root, ranges=ranges)


def ingest_run_metrics(
    spark: SparkSession,
    tables_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Per mode: records read, tombstones among them and payload bytes, counted during the write."""
    batch, stream, _ = run_both_modes(spark, tables_dir, fresh_folder(spark, "run-metrics"), topic=topic, as_of=as_of)
    rows = [(r.mode, r.records, r.tombstones, r.payload_bytes) for r in (batch, stream)]
    return spark.createDataFrame(rows, "mode string, records bigint, tombstones bigint, payload_bytes bigint")


INGEST_RUN_METRICS_SQL = f"""
WITH {RECORDS_CTE}, {snapshot_cte()},
b AS (SELECT r.* FROM records r JOIN snap s ON r.topic = s.topic AND r."partition" = s."partition"
      AND r."offset" >= s.log_start_offset AND r."offset" < s.end_offset WHERE r.topic = {quote(DEFAULT_TOPIC)}),
st AS (SELECT * FROM records WHERE topic = {quote(DEFAULT_TOPIC)})
SELECT 'batch' AS mode, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes FROM b
UNION ALL
SELECT 'stream', count(*), count(*) FILTER (WHERE value IS NULL), CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) FROM st
"""


def ingest_and_compare_modes(
    spark: SparkSession,
    tables_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Land the topic in both modes into separate folders, then compare the landed payload multisets."""
    _, _, comparison = run_both_modes(spark, tables_dir, fresh_folder(spark, "compare-modes"), topic=topic, as_of=as_of)
    return comparison


def _compare_sql(batch_cte: str, stream_cte: str) -> str:
    return f"""
WITH {RECORDS_CTE}, {snapshot_cte()}, {batch_cte}, {stream_cte},
bc AS (SELECT v, count(*) AS n FROM b GROUP BY v),
sc AS (SELECT v, count(*) AS n FROM st GROUP BY v)
SELECT (SELECT count(*) FROM b) AS batch_rows, (SELECT count(*) FROM st) AS stream_rows,
       CAST(coalesce(sum(greatest(coalesce(bc.n, 0) - coalesce(sc.n, 0), 0)), 0) AS BIGINT) AS only_in_batch,
       CAST(coalesce(sum(greatest(coalesce(sc.n, 0) - coalesce(bc.n, 0), 0)), 0) AS BIGINT) AS only_in_stream
FROM bc FULL JOIN sc ON bc.v IS NOT DISTINCT FROM sc.v
"""


def _snapshot_side(topic_filter: str) -> str:
    return f"""b AS (SELECT {landed_text_sql('r.value')} AS v FROM records r JOIN snap s
      ON r.topic = s.topic AND r."partition" = s."partition"
     AND r."offset" >= s.log_start_offset AND r."offset" < s.end_offset
      WHERE {topic_filter} AND r.value IS NOT NULL)"""


INGEST_AND_COMPARE_MODES_SQL = _compare_sql(
    _snapshot_side(f"r.topic = {quote(DEFAULT_TOPIC)}"),
    f"st AS (SELECT {landed_text_sql('value')} AS v FROM records WHERE topic = {quote(DEFAULT_TOPIC)} AND value IS NOT NULL)",
)


def compare_batch_stream(
    spark: SparkSession,
    tables_dir: str,
    *,
    checkpoint: str = DEFAULT_CHECKPOINT,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Whether a batch snapshot at ``as_of`` and a stream's committed batches hold the same payloads.

    The stream side is what the checkpoint's committed progress rows cover (a
    record in two committed ranges counts twice); the batch side is the
    snapshot of the checkpoint's topic.  Both sides are landed text.
    """
    progress = load(spark, tables_dir, "stream_progress").where(
        (F.col("checkpoint_dir") == F.lit(checkpoint)) & F.col("committed_at").isNotNull()
    )
    topics = (
        load(spark, tables_dir, "stream_progress")
        .where(F.col("checkpoint_dir") == F.lit(checkpoint))
        .select("topic")
        .distinct()
    )
    records = record_columns(load(spark, tables_dir, "topic_records").where(F.col("value").isNotNull()), "value")
    snap = snapshot_ranges(load(spark, tables_dir, "partition_offsets"), as_of).join(topics, "topic")
    # Both sides as one range table, so the archive is scanned and range-joined once.
    sides = snap.select(
        F.lit(1).alias("side"), F.lit(None).cast("bigint").alias("batch_id"), "topic", "partition", "start_offset", "end_offset"
    ).unionByName(progress.select(F.lit(2).alias("side"), "batch_id", "topic", "partition", "start_offset", "end_offset"))
    paired = records_in_ranges(records, sides)
    once = paired.select("side", "batch_id", "topic", "partition", "offset", digest(landed_text("value")).alias("digest")).distinct()
    return count_values(once.select("digest", "side"))


COMPARE_BATCH_STREAM_SQL = _compare_sql(
    _snapshot_side(
        f"r.topic IN (SELECT topic FROM stream_progress WHERE checkpoint_dir = {quote(DEFAULT_CHECKPOINT)})"
    ),
    f"""st AS (SELECT {landed_text_sql('r.value')} AS v FROM stream_progress sp JOIN records r
      ON r.topic = sp.topic AND r."partition" = sp."partition"
     AND r."offset" >= sp.start_offset AND r."offset" < sp.end_offset
      WHERE sp.checkpoint_dir = {quote(DEFAULT_CHECKPOINT)} AND sp.committed_at IS NOT NULL AND r.value IS NOT NULL)""",
)
