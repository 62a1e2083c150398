"""Loading the topic tables from a folder, and the defaults the bundled jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from landfall.sources.archive import TopicArchive
from landfall.sources.envelope import ENVELOPE_SCHEMA

# Topic and streaming checkpoint the bundled jobs use when the caller names none:
# the busiest topic of the sample archive and the checkpoint of its stream job.
DEFAULT_TOPIC = "device-telemetry"
DEFAULT_CHECKPOINT = "/checkpoints/telemetry_to_csv"

# The default wait of a time-bounded stream, in seconds (60,000 ms).
DEFAULT_WAIT_S = 60.0

# The default cap on records per micro-batch of a bounded stream.
DEFAULT_BATCH_CAP = 50_000


# Column names and types of the tables the jobs read.  Reading with a known
# schema skips the job that would otherwise open file footers to infer it.
TABLE_SCHEMAS = {
    "topic_records": ENVELOPE_SCHEMA,
    "partition_offsets": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("log_start_offset", T.LongType()),
            T.StructField("end_offset", T.LongType()),
            T.StructField("observed_at", T.TimestampType()),
        ]
    ),
    "stream_progress": T.StructType(
        [
            T.StructField("query_name", T.StringType()),
            T.StructField("checkpoint_dir", T.StringType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("start_offset", T.LongType()),
            T.StructField("end_offset", T.LongType()),
            T.StructField("planned_at", T.TimestampType()),
            T.StructField("committed_at", T.TimestampType()),
        ]
    ),
    "ingest_jobs": T.StructType(
        [
            T.StructField("job_name", T.StringType()),
            T.StructField("mode", T.StringType()),
            T.StructField("topic", T.StringType()),
            T.StructField("starting_offsets", T.StringType()),
            T.StructField("output_dir", T.StringType()),
            T.StructField("checkpoint_dir", T.StringType()),
            T.StructField("wait_ms", T.LongType()),
            T.StructField("max_records_per_batch", T.LongType()),
        ]
    ),
    "landed_files": T.StructType(
        [
            T.StructField("output_dir", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("committed", T.BooleanType()),
            T.StructField("records", T.LongType()),
            T.StructField("bytes", T.LongType()),
            T.StructField("written_at", T.TimestampType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read lazily (columns and filters are pushed to the scan)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def table_or_load(spark: SparkSession, tables_dir: str, name: str, given: DataFrame | None) -> DataFrame:
    """``given`` when the caller passes a DataFrame (for example a live table), else the folder's table."""
    return load(spark, tables_dir, name) if given is None else given


def archive(tables_dir: str, topic: str) -> TopicArchive:
    """The folder's topic_records table as an archive source for ``topic``."""
    return TopicArchive(table_path(tables_dir, "topic_records"), topic, may_repeat=True)
