"""The checkpointed topic-to-CSV stream and the three ways it is run.

* time-bounded: ingest while the caller waits a given time, then stop;
* open-ended: ingest until someone stops the query or it fails;
* drain: ingest everything available at start (``availableNow``) in as many
  micro-batches as needed, then stop by itself.

In every case the query is stopped before the function returns, and a query
failure is raised to the caller.  Progress (offsets, sink log, commits) lives in
the query's own checkpoint, so a restart with the same checkpoint resumes from
the last committed batch and replays a planned but uncommitted one without
duplicate output (the file sink skips batch ids it already committed).
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.payload import payload_text
from landfall.operators.metrics import METRIC_NAMES, IngestReport, metrics_from, observe_stream
from landfall.sinks.csv import DEFAULT_MAX_RECORDS_PER_FILE, csv_writer_options
from landfall.streaming.guard import claim_output

# How often blocking waits wake up to collect progress reports.
POLL_SECONDS = 1.0

# Micro-batches whose own metrics are kept; the totals count all of them.
KEPT_BATCHES = 1_000

# Dropping copies from a stream keeps one state entry per record.  This store
# keeps them on disk; Spark's default one holds them all in executor memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Every micro-batch opens and commits each partition of the state, however few
# records it has, so more partitions than cores only make it longer.
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BATCH_SHUFFLE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LEAST_STATE_PARTITIONS = 8

# Streams start one at a time, because they take the session's settings.
_starting = threading.Lock()


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, in at most about one partition per core.

    A query takes the session's settings when it starts, and a checkpoint keeps
    the store and the partitions it began with.  A store that the session names
    and a lower number of shuffle partitions are left as they are.  Tables that
    are shuffled meanwhile keep the session's number of partitions.
    """
    shuffle = int(spark.conf.get(SHUFFLE_PARTITIONS))
    partitions = min(shuffle, max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism))
    wanted = {STATE_STORE: DISK_STATE_STORE, BATCH_SHUFFLE_PARTITIONS: str(shuffle)}
    added = [name for name in wanted if spark.conf.get(name, None) is None]
    for name in added:
        spark.conf.set(name, wanted[name])
    try:
        spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, str(shuffle))
        for name in added:
            spark.conf.unset(name)


class IngestStream:
    """A running streaming ingest query and the metrics of its micro-batches."""

    def __init__(self, query: StreamingQuery, metrics_name: str, mode: str = "stream") -> None:
        self.query = query
        self.metrics_name = metrics_name
        self.mode = mode
        self.started = time.monotonic()
        self.ended: float | None = None
        self._batches: dict[int, dict[str, int]] = {}
        self._totals = dict.fromkeys(METRIC_NAMES, 0)
        # Queries that feed this one and end with it.
        self.feeds: list[StreamingQuery] = []
        self._stop_requested = threading.Event()

    def request_stop(self) -> None:
        """Ask a waiting caller to stop the query at its next wake-up.

        Safe from a signal handler: it only sets a flag, and the thread that
        waits performs the stop.
        """
        self._stop_requested.set()

    def collect_progress(self) -> None:
        """Fold the query's recent progress reports into per-batch metrics."""
        for progress in self.query.recentProgress:
            observed = getattr(progress, "observedMetrics", None) or {}
            row = observed.get(self.metrics_name)
            if row is not None:
                batch = int(progress.batchId)
                if self._batches and batch <= max(self._batches):
                    continue
                values = metrics_from(row.asDict() if hasattr(row, "asDict") else dict(row))
                for name, value in values.items():
                    self._totals[name] += value
                self._batches[batch] = values
                if len(self._batches) > KEPT_BATCHES:
                    del self._batches[min(self._batches)]

    def process_available(self) -> None:
        """Block until everything available now has been processed."""
        with ThreadPoolExecutor(max_workers=1) as pool:
            # Spark keeps a limited number of progress reports, so they are collected meanwhile.
            done = pool.submit(self.query.processAllAvailable)
            while not done.done():
                self.collect_progress()
                wait([done], timeout=POLL_SECONDS)
            done.result()
        self.collect_progress()

    def wait(self, timeout_s: float | None) -> bool:
        """Wait until the query ends or ``timeout_s`` passes; True if it ended.

        A failed query raises here.
        """
        deadline = None if timeout_s is None else time.monotonic() + timeout_s
        while True:
            for feed in self.feeds:
                if feed.exception() is not None:
                    raise feed.exception()
            if self._stop_requested.is_set():
                self.collect_progress()
                return False
            remaining = POLL_SECONDS if deadline is None else min(POLL_SECONDS, deadline - time.monotonic())
            if remaining < 0.001:
                self.collect_progress()
                return False
            if self.query.awaitTermination(remaining):
                self.collect_progress()
                return True
            self.collect_progress()

    def stop(self) -> None:
        """Stop the query (idempotent) and record the end time."""
        try:
            self.query.stop()
            for feed in self.feeds:
                feed.stop()
        finally:
            if self.ended is None:
                self.ended = time.monotonic()
            self.collect_progress()

    @property
    def batches(self) -> dict[int, dict[str, int]]:
        """Metrics of the latest micro-batches, at most ``KEPT_BATCHES``."""
        return dict(self._batches)

    def report(self) -> IngestReport:
        """Totals over the micro-batches this run processed."""
        end = self.ended if self.ended is not None else time.monotonic()
        return IngestReport(self.mode, elapsed_s=end - self.started, **self._totals)

    def __enter__(self) -> IngestStream:
        return self

    def __exit__(self, *exc) -> None:
        self.stop()


def start_stream_sink(
    df: DataFrame,
    output: str,
    checkpoint: str,
    *,
    fmt: str = "csv",
    options: Mapping[str, str] | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
    metrics_name: str | None = None,
) -> IngestStream:
    """Start an append-mode file sink with its own checkpoint, after claiming the output."""
    if not checkpoint:
        raise ValueError("every streaming ingest needs its own checkpoint folder")
    spark = df.sparkSession
    claim_output(spark, output, checkpoint)
    name = metrics_name or f"ingest_{uuid.uuid4().hex[:12]}"
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .options(**dict(options or {}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with _starting, state_settings(spark):
        return IngestStream(writer.start(output), name)


def start_ingest_stream(
    records: DataFrame,
    output: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    processing_time: str | None = None,
    keep_whitespace: bool = False,
    max_records_per_file: int | None = DEFAULT_MAX_RECORDS_PER_FILE,
    query_name: str | None = None,
) -> IngestStream:
    """Start landing a stream of envelopes (one row per record) as headerless CSV.

    Records, tombstones and payload bytes are observed per micro-batch; only
    ``value`` is decoded and written, and a tombstone writes nothing.
    """
    if not records.isStreaming:
        raise ValueError("start_ingest_stream takes a streaming DataFrame")
    name = f"ingest_{uuid.uuid4().hex[:12]}"
    observed = observe_stream(records, name)
    text = observed.select(payload_text("value").alias("value"))
    opts = csv_writer_options(keep_whitespace=keep_whitespace, max_records_per_file=max_records_per_file)
    return start_stream_sink(
        text,
        output,
        checkpoint,
        fmt="csv",
        options=opts,
        available_now=available_now,
        processing_time=processing_time,
        query_name=query_name,
        metrics_name=name,
    )


def run_time_bounded(stream: IngestStream, wait_s: float = 60.0) -> IngestReport:
    """Let the query run while waiting ``wait_s`` seconds, then stop it whatever its state.

    The wait is in seconds (a wait given in milliseconds must be divided by
    1000 first).  The query is stopped also when it fails; the failure is raised.
    """
    if wait_s is None or wait_s <= 0:
        raise ValueError("the wait must be a positive number of seconds")
    try:
        stream.wait(wait_s)
    finally:
        stream.stop()
    return stream.report()


def run_until_stopped(stream: IngestStream) -> IngestReport:
    """Block until the query is stopped (``request_stop`` or a stop from another thread) or fails.

    The query is never left running.
    """
    try:
        stream.wait(None)
    finally:
        stream.stop()
    return stream.report()


def drain_available(stream: IngestStream) -> IngestReport:
    """Wait for an ``availableNow`` query to process its input and stop by itself."""
    return run_until_stopped(stream)

