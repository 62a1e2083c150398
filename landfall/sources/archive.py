"""A Parquet archive of record envelopes, read as a bounded or an unbounded topic.

The archive is an ordinary Parquet folder (or a single Parquet file) holding the
seven envelope columns.  Spark's file source reads it, so the topic filter is
pushed into the Parquet scan and only the needed columns are read.  An archive
may hold redelivered copies of a record (equal in every column); readers of
this package drop them where the result must hold each record once.
"""

from __future__ import annotations

import hashlib
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from landfall import fs
from landfall.operators.ranges import block_column, offset_bucket, records_in_ranges
from landfall.session import stored
from landfall.sources.envelope import ENVELOPE_SCHEMA, RECORD_KEY, select_envelope


# Spark's file source skips files this much older than the newest one it has seen (7 days by default).
MAX_FILE_AGE = "36500d"

# Archive files that one micro-batch takes unless the caller sets a bound: 1 TiB.
BATCH_BYTES = 1 << 40


# Intervals of offsets that an archive holds, first and last included.
INTERVALS = T.StructType([*(f for f in ENVELOPE_SCHEMA.fields if f.name in ("topic", "partition")), T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])

# Offsets whose runs are found together.
INTERVAL_BUCKET = 1 << 16


@dataclass(frozen=True)
class TopicArchive:
    """Where a topic's archived envelopes live.

    path: a Parquet folder, or a single Parquet file.
    topic: the topic to read; matched exactly (case and white space count).
    may_repeat: the archive can hold copies of a record, so readers deduplicate
        on (topic, partition, offset).
    records_per_file: a known bound on records per file (as written by
        ``write_archive(max_records_per_file=...)``), which lets a stream cap
        its micro-batches by counting files instead of re-staging the archive.
    seen_block: offsets for which a stream remembers in one bitmap what it has read
        (see ``unseen_records``), instead of an entry for each record.  A checkpoint
        keeps the way it began with.
    """

    path: str
    topic: str
    may_repeat: bool = True
    records_per_file: int | None = None
    seen_block: int | None = None

    def folder_and_pattern(self) -> tuple[str, str | None]:
        """Folder to list and file-name pattern to keep, judged from the name alone.

        A streaming file source needs a folder, so a single ``.parquet`` file is
        read as its parent folder restricted to that file name.
        """
        base = posixpath.basename(self.path.rstrip("/"))
        if base.endswith(".parquet"):
            return posixpath.dirname(self.path.rstrip("/")) or ".", base
        return self.path, None


def read_archive(spark: SparkSession, archive: TopicArchive) -> DataFrame:
    """All archived envelopes of the archive's topic, as a bounded table (copies kept)."""
    df = spark.read.schema(ENVELOPE_SCHEMA).parquet(archive.path)
    return select_envelope(df.where(F.col("topic") == F.lit(archive.topic)))


def stream_archive(
    spark: SparkSession,
    archive: TopicArchive,
    *,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The archive's topic as an unbounded table: files present now and files added later.

    Each micro-batch takes new files of the folder, at most ``max_files_per_trigger``
    files or else ``max_bytes_per_trigger`` bytes (default ``BATCH_BYTES``), so the
    first run over a large archive commits its work piece by piece.  Files count as
    new however old their modification time is, so restored or moved ones are read
    too.  Copies are kept; see ``landfall.operators.records``.
    """
    folder, pattern = archive.folder_and_pattern()
    if pattern is not None and fs.is_dir(spark, archive.path):
        folder, pattern = archive.path, None
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if pattern is not None:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    elif max_bytes_per_trigger is None:
        max_bytes_per_trigger = BATCH_BYTES
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    df = reader.parquet(folder)
    return select_envelope(df.where(F.col("topic") == F.lit(archive.topic)))


def write_archive(
    records: DataFrame,
    path: str,
    *,
    max_records_per_file: int | None = None,
    partition_by_topic: bool = False,
) -> None:
    """Write envelopes as a Parquet archive folder; refuses an existing folder.

    ``max_records_per_file`` bounds each file, so a stream over the archive with
    ``max_files_per_trigger=1`` never takes more than that many records in one
    micro-batch.  ``partition_by_topic`` lays the files out in
    ``topic=/partition=`` folders, so reading one topic (or some of its
    partitions) lists and opens only those folders.  No shuffle: each task
    writes its own files.
    """
    writer = records.select(*ENVELOPE_SCHEMA.fieldNames()).write.mode("errorifexists")
    if partition_by_topic:
        writer = writer.partitionBy("topic", "partition")
    if max_records_per_file is not None:
        if max_records_per_file <= 0:
            raise ValueError("max_records_per_file must be positive")
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)


#: Offsets in one block of an archive laid out in blocks.
BLOCK_OFFSETS = 1 << 20


def write_blocks(records: DataFrame, path: str, *, offsets: int = BLOCK_OFFSETS) -> None:
    """Write envelopes as an archive in folders by topic, partition and block of ``offsets`` offsets.

    Joins with offset ranges (``records_in_ranges`` and the reports built on it) read only the
    folders that their ranges touch.  The block's size is part of its folders' names.  One
    task writes each folder, so a hot partition is spread by its blocks.  Refuses an
    existing folder, and records without a topic or with an empty one, which a folder
    cannot name.
    """
    if offsets <= 0:
        raise ValueError("a block holds at least one offset")
    named = F.when(F.col("topic") != "", F.col("topic")).otherwise(F.raise_error(F.lit("records without a topic cannot be laid out in blocks")))
    keys = ["topic", "partition", block_column(offsets)]
    rows = records.select(*ENVELOPE_SCHEMA.fieldNames()).withColumn("topic", named).withColumn(keys[-1], offset_bucket("offset", offsets))
    rows.repartition(*keys).write.mode("errorifexists").partitionBy(*keys).parquet(path)


def read_blocks(spark: SparkSession, path: str, *, offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """An archive written by ``write_blocks`` with the same ``offsets``: envelopes and their block column (copies kept)."""
    schema = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField(block_column(offsets), T.LongType())])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def merged_intervals(intervals: DataFrame) -> DataFrame:
    """Disjoint intervals [first, last] of offsets per topic and partition, from any that may touch or overlap."""
    order = Window.partitionBy("topic", "partition").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached + 1 >= F.col("first"), 0).otherwise(1)
    numbered = intervals.withColumn("opens", opens).withColumn("number", F.sum("opens").over(order))
    return numbered.groupBy("topic", "partition", "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def offset_intervals(records: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Runs of offsets without a gap that ``records`` and the intervals ``held`` cover: topic, partition, first and last.

    Offsets are joined to runs inside buckets first, so no window holds a whole partition.
    """
    keys = ["topic", "partition", "bucket"]
    rows = records.select(*RECORD_KEY, offset_bucket("offset", INTERVAL_BUCKET).alias("bucket")).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("offset"))
    runs = rows.withColumn("run", F.col("offset") - place).groupBy(*keys, "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    runs = runs.select("topic", "partition", "first", "last")
    return merged_intervals(runs if held is None else held.select(*runs.columns).unionByName(runs))


def grow_archive(records: DataFrame, path: str) -> DataFrame:
    """Add to the archive at ``path`` the records it does not hold yet, each once, and read it back.

    The archive takes all topics and is created by the first run.  Next to it, under
    ``path``-held, each run leaves the intervals of offsets that the archive then holds,
    so the next one reads its new rows and these intervals, but no archived record.
    Runs may overlap in what they are given, so a run that failed is simply repeated;
    if it failed between writing records and intervals, the next run takes them from
    the archive's keys.  Only one run at a time may write an archive.
    """
    spark = records.sparkSession
    arrived = records.select(*ENVELOPE_SCHEMA.fieldNames())
    held = held_intervals(spark, path)
    if held is None:
        # All records are new, and the archive is then the copy to take their intervals from.
        arrived.distinct().write.mode("append").parquet(path)
        new = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    else:
        spans = held.select("topic", "partition", "first", (F.col("last") + 1).alias("beyond"))
        # Copies go first: dropping them after a join that sorts would need the memory of both in one task.
        new = stored(records_in_ranges(arrived.distinct(), spans, start="first", end="beyond", how="left_anti"), "new-records")
        if new.isEmpty():
            return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
        new.write.mode("append").parquet(path)
    offset_intervals(new, held).write.parquet(f"{path.rstrip('/')}-held/{_runs(spark, path)}")
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def _runs(spark: SparkSession, path: str) -> str:
    """A name for the archive's present files: their number and a digest of their names."""
    names = [name for name in fs.list_names(spark, path) if not name.startswith(("_", "."))]
    return f"{len(names):08d}-{hashlib.sha256(' '.join(names).encode()).hexdigest()[:16]}"


def held_intervals(spark: SparkSession, path: str) -> DataFrame | None:
    """Intervals of offsets that the archive at ``path`` holds, or None without an archive.

    They are those its last run left, unless files were added since.
    """
    if not fs.exists(spark, path):
        return None
    left = f"{path.rstrip('/')}-held/{_runs(spark, path)}"
    if fs.exists(spark, f"{left}/_SUCCESS"):
        return spark.read.schema(INTERVALS).parquet(left)
    return offset_intervals(spark.read.schema(ENVELOPE_SCHEMA).parquet(path))


@dataclass(frozen=True)
class BucketedArchive:
    """An archive kept as a catalog table bucketed and sorted by record key.

    Copies of a record always land in the same bucket, so dropping them needs
    no shuffle: each bucket is deduplicated where it is read.  ``path`` is the
    table's folder, which streams read with the file source.
    """

    table: str
    path: str
    topic: str
    may_repeat: bool = True


# Records in a bucket of a bucketed archive, about what one task reads well.
RECORDS_PER_BUCKET = 500_000


def write_bucketed_archive(
    records: DataFrame,
    table: str,
    path: str,
    *,
    buckets: int | None = None,
) -> None:
    """Save envelopes as a catalog table bucketed and sorted by (topic, partition, offset).

    Writing shuffles once by record key, into one file for each bucket; without
    ``buckets`` their number follows from the number of records.  Every later landing of the archive
    then drops copies bucket by bucket without a shuffle.  Refuses an
    existing table or folder.
    """
    buckets = int(buckets or records.count() // RECORDS_PER_BUCKET + 1)
    (
        records.select(*ENVELOPE_SCHEMA.fieldNames())
        .repartition(buckets, "topic", "partition", "offset")
        .write.mode("errorifexists")
        .bucketBy(buckets, "topic", "partition", "offset")
        .sortBy("topic", "partition", "offset")
        .option("path", path)
        .saveAsTable(table)
    )


def read_bucketed_archive(spark: SparkSession, archive: BucketedArchive) -> DataFrame:
    """The archive table's records of one topic, with the table's bucketing kept for the reader."""
    df = spark.table(archive.table)
    return select_envelope(df.where(F.col("topic") == F.lit(archive.topic)))
