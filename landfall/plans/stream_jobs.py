"""Streaming ingest: the topic read as an unbounded table and landed as CSV files per micro-batch.

The plan is readStream -> (drop archive copies) -> decode -> file sink, with
one checkpoint per query.  Starting offsets are the earliest ones when the
checkpoint is new (an archive stream starts with every file present; a Kafka
source is given ``startingOffsets=earliest``); later starts resume from the
checkpoint.  Each function here drives the query to a defined end and stops
it before returning, then reads the landed folder back.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from landfall import fs
from landfall.operators.metrics import IngestReport
from landfall.operators.records import decode_payload
from landfall.plans.tables import DEFAULT_BATCH_CAP, DEFAULT_TOPIC, DEFAULT_WAIT_S, archive
from landfall.session import fresh_folder
from landfall.sinks.csv import csv_writer_options, read_landed
from landfall.sources.archive import BucketedArchive, TopicArchive, stream_archive
from landfall.sources.envelope import RECORD_KEY
from landfall.sources.kafka import KafkaTopic
from landfall.sources.topic import TopicSource, stream_topic
from landfall.streaming.guard import checkpoint_batches
from landfall.streaming.ingest import (
    IngestStream,
    drain_available,
    run_time_bounded,
    run_until_stopped,
    start_ingest_stream,
    start_stream_sink,
)

# Staged files that one capped micro-batch takes at most.
FILES_PER_BATCH = 16


def start_topic_stream(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    keep_whitespace: bool = False,
    query_name: str | None = None,
) -> IngestStream:
    """Start the checkpointed topic-to-CSV stream; the caller decides how long it runs."""
    records = stream_topic(spark, source, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
    return start_ingest_stream(
        records, output, checkpoint, available_now=available_now, keep_whitespace=keep_whitespace, query_name=query_name
    )


def ingest_stream(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    checkpoint: str,
    *,
    wait_s: float | None = DEFAULT_WAIT_S,
    drain: bool = False,
    max_records_per_batch: int | None = None,
    keep_whitespace: bool = False,
    query_name: str | None = None,
    staging_dir: str | None = None,
    expired: DataFrame | None = None,
    accept_loss: bool = False,
) -> IngestReport:
    """Land a topic as a checkpointed CSV stream and return what this run read.

    ``drain=True`` processes everything available at start and stops by itself;
    otherwise the stream runs while the caller waits ``wait_s`` seconds, or
    until it is stopped from elsewhere when ``wait_s`` is None.  The query is
    always stopped before this returns and a failure is raised.  An archive
    source capped with ``max_records_per_batch`` is first staged into
    ``staging_dir`` (default: next to the checkpoint).

    ``expired`` lists partitions whose resume point has already expired (for
    example ``progress_reports.resume_below_retention``); if it has rows the
    stream is not started unless ``accept_loss`` is set, as Kafka's
    ``failOnDataLoss`` does for its own offsets.
    """
    if expired is not None:
        from landfall.plans.progress_reports import require_no_data_loss

        require_no_data_loss(expired, accept_loss=accept_loss)
    stream = start_capped_stream(
        spark,
        source,
        output,
        checkpoint,
        max_records_per_batch,
        staging_dir=staging_dir,
        available_now=drain,
        keep_whitespace=keep_whitespace,
        query_name=query_name,
    )
    if drain:
        return drain_available(stream)
    if wait_s is None:
        return run_until_stopped(stream)
    return run_time_bounded(stream, wait_s)


def landed_keys(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Keys of the records that a stream's committed micro-batches landed, from the state that drops copies (None: no commit yet).

    They grow with all that was ever landed, so joins with them merge and never collect them on the driver to broadcast them.
    """
    if not any(name.isdigit() for name in fs.list_names(spark, f"{checkpoint}/commits")):
        return None
    return spark.read.format("statestore").load(checkpoint).select("key.*").select(*RECORD_KEY).hint("merge")


def start_staging(spark: SparkSession, source: TopicArchive, lane: Lane, *, available_now: bool, landed_by: str | None = None) -> IngestStream:
    """Stream the topic's archived records into the lane's files of bounded length.

    Each lane has a checkpoint of its own, so an interrupted run resumes and files archived
    later are staged by the next run.  Files appear once complete; a micro-batch staged
    twice after an interruption leaves copies, which the landing stream drops.  Records
    that the stream with the checkpoint ``landed_by`` has landed are left out; it must
    not run meanwhile.
    """

    def write(rows: DataFrame, _: int) -> None:
        landed = landed_keys(rows.sparkSession, landed_by) if landed_by else None
        if landed is not None:
            # Few tasks leave few files that are not full, and so fewer micro-batches.
            rows = rows.join(landed, list(RECORD_KEY), "left_anti").select(*rows.columns).coalesce(spark.sparkContext.defaultParallelism)
        rows.write.mode("append").option("maxRecordsPerFile", lane.records_per_file).parquet(lane.folder)

    writer = stream_archive(spark, source).writeStream.foreachBatch(write).option("checkpointLocation", lane.checkpoint)
    return IngestStream((writer.trigger(availableNow=True) if available_now else writer).start(), "staging")


@dataclass(frozen=True)
class Lane:
    """A folder of staged records, whose name says how many each of its files holds at most."""

    staging_dir: str
    number: int
    records_per_file: int

    @property
    def folder(self) -> str:
        return f"{self.staging_dir}/lane-{self.number:04d}-{self.records_per_file}"

    @property
    def checkpoint(self) -> str:
        return f"{self.staging_dir}/checkpoint-{self.number:04d}"

    @property
    def partial(self) -> str:
        """A file that says that the lane leaves out records landed before."""
        return f"{self.staging_dir}/partial-{self.number:04d}"

    def archive(self, source: TopicArchive) -> TopicArchive:
        """The lane as a source; a pattern for a path lets a stream replay files it planned elsewhere."""
        path = f"{self.staging_dir}/lane-{self.number:04d}-*"
        return TopicArchive(path, source.topic, records_per_file=self.records_per_file, seen_block=source.seen_block)


def latest_lane(spark: SparkSession, staging_dir: str) -> Lane | None:
    """The lane that runs with this staging folder read last, if any was staged."""
    found = [name.split("-") for name in fs.list_names(spark, staging_dir) if name.startswith("lane-")]
    return max((Lane(staging_dir, int(name[1]), int(name[2])) for name in found), key=lambda lane: lane.number, default=None)


def start_capped_stream(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    checkpoint: str,
    max_records_per_batch: int | None,
    *,
    staging_dir: str | None = None,
    available_now: bool = False,
    keep_whitespace: bool = False,
    query_name: str | None = None,
) -> IngestStream:
    """Start the topic-to-CSV stream with at most so many offsets per micro-batch (None: no cap).

    Every run may have another cap, or none.  An archive whose files may hold more is staged
    first (default: next to the checkpoint) into files of bounded length, and goes on
    being staged while the stream runs.  Later runs keep reading that lane as long as its
    files fit their cap; a much lower one starts a new lane.  A lane that starts after
    the stream takes only records that were not landed yet.  The state that drops copies
    tells which those are, so only a stream without it, from an archive without copies,
    cannot begin to be staged.
    """
    if max_records_per_batch is not None and max_records_per_batch <= 0:
        raise ValueError("max_records_per_batch must be positive")
    lane, files = None, None
    if isinstance(source, KafkaTopic):
        source = replace(source, max_offsets_per_trigger=max_records_per_batch) if max_records_per_batch else source
    else:
        if isinstance(source, BucketedArchive):
            source = TopicArchive(source.path, source.topic, may_repeat=source.may_repeat)
        resumes = bool(checkpoint_batches(spark, checkpoint))
        lane = lane_for(spark, source, max_records_per_batch, (staging_dir or f"{checkpoint}-staged").rstrip("/"), resumes)
        if lane and resumes and not fs.exists(spark, f"{checkpoint}/state"):
            raise ValueError(
                f"checkpoint {checkpoint} was started on an archive without copies and keeps no list of landed records, so its "
                f"micro-batches can only be capped by whole files; use a cap of at least {source.records_per_file or 'a file'} records"
            )
    read = source
    if lane:
        landed_by = None
        # Bitmaps of what was read do not list single records, and a folder that the caller names may serve other streams too.
        if resumes and not source.seen_block and staging_dir is None:
            if not fs.exists(spark, lane.partial) and not fs.exists(spark, lane.folder):
                fs.write_text(spark, lane.partial, checkpoint + "\n")
            # Other lanes have staged what was landed before and go on with new files, so the list of landed records, which grows, is not read.
            landed_by = checkpoint if fs.exists(spark, lane.partial) else None
        drain_available(start_staging(spark, source, lane, available_now=True, landed_by=landed_by))
        read = lane.archive(source)
    if max_records_per_batch is not None and isinstance(read, TopicArchive):
        files = max_records_per_batch // read.records_per_file
    stream = start_topic_stream(
        spark,
        read,
        output,
        checkpoint,
        available_now=available_now,
        max_files_per_trigger=files,
        keep_whitespace=keep_whitespace,
        query_name=query_name,
    )
    if lane and not available_now:
        try:
            stream.feeds.append(start_staging(spark, source, lane, available_now=False).query)
        except BaseException:
            stream.stop()
            raise
    return stream


def lane_for(spark: SparkSession, source: TopicArchive, max_records_per_batch: int | None, staging_dir: str, resumes: bool) -> Lane | None:
    """The lane a run with this cap reads, or None if it reads the archive itself.

    A stream that does not resume a checkpoint needs every record, so it passes over a
    lane that leaves some out.
    """
    lane = latest_lane(spark, staging_dir)
    if lane and not resumes and fs.exists(spark, lane.partial):
        bound = lane.records_per_file if max_records_per_batch is None else -(-max_records_per_batch // FILES_PER_BATCH)
        return Lane(staging_dir, lane.number + 1, bound)
    if max_records_per_batch is None or (lane and lane.records_per_file <= max_records_per_batch):
        return lane
    if lane is None and source.records_per_file and source.records_per_file <= max_records_per_batch:
        return None
    # Several files to a micro-batch give it as many tasks.
    return Lane(staging_dir, lane.number + 1 if lane else 1, -(-max_records_per_batch // FILES_PER_BATCH))


def _folders(spark: SparkSession, label: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    root = fresh_folder(spark, label)
    return output or f"{root}/output", checkpoint or f"{root}/checkpoint"


def topic_scan_stream(
    spark: SparkSession,
    tables_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """The topic as an unbounded table of envelopes, drained into Parquet and read back.

    Starts at the earliest offsets with a new checkpoint; a restart with the
    same checkpoint reads only records it has not committed.
    """
    output, checkpoint = _folders(spark, "topic-scan-stream", output, checkpoint)
    records = stream_topic(spark, archive(tables_dir, topic))
    drain_available(start_stream_sink(records, output, checkpoint, fmt="parquet", available_now=True))
    return spark.read.parquet(output).select(*records.columns)


def csv_sink_stream(
    spark: SparkSession,
    tables_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Append the stream of payload text as headerless CSV files, one set per micro-batch."""
    output, checkpoint = _folders(spark, "csv-sink-stream", output, checkpoint)
    text = decode_payload(stream_topic(spark, archive(tables_dir, topic)))
    drain_available(start_stream_sink(text, output, checkpoint, fmt="csv", options=csv_writer_options(), available_now=True))
    return read_landed(spark, output)


def topic_to_csv_stream(
    spark: SparkSession,
    tables_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    wait_s: float = DEFAULT_WAIT_S,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """The whole streaming job: ingest from the earliest offsets while waiting ``wait_s``, then stop.

    The output folder is claimed for this checkpoint first, so a new
    checkpoint on an output with committed batches is refused.
    """
    output, checkpoint = _folders(spark, "topic-to-csv-stream", output, checkpoint)
    run_time_bounded(start_topic_stream(spark, archive(tables_dir, topic), output, checkpoint), wait_s)
    return read_landed(spark, output)


def stream_time_bounded(
    spark: SparkSession,
    tables_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    wait_s: float = DEFAULT_WAIT_S,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Run the checkpointed stream while the caller waits ``wait_s`` seconds, then stop it.

    With a shorter wait the output holds a subset of the records, none twice,
    and a restart with the same checkpoint completes it.
    """
    return topic_to_csv_stream(spark, tables_dir, topic=topic, wait_s=wait_s, output=output, checkpoint=checkpoint)


def stream_drain_available_now(
    spark: SparkSession,
    tables_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Ingest everything available at start in as many micro-batches as needed, then stop by itself."""
    output, checkpoint = _folders(spark, "stream-drain", output, checkpoint)
    drain_available(start_topic_stream(spark, archive(tables_dir, topic), output, checkpoint, available_now=True))
    return read_landed(spark, output)


def stream_bounded_batches(
    spark: SparkSession,
    tables_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    max_records_per_batch: int = DEFAULT_BATCH_CAP,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Drain the stream with at most ``max_records_per_batch`` offsets per micro-batch.

    The landed rows do not depend on the cap.
    """
    root = fresh_folder(spark, "stream-bounded")
    output, checkpoint = output or f"{root}/output", checkpoint or f"{root}/checkpoint"
    drain_available(start_capped_stream(spark, archive(tables_dir, topic), output, checkpoint, max_records_per_batch, available_now=True))
    return read_landed(spark, output)
