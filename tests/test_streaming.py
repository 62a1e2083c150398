"""Streaming ingest: drains, caps, restarts, stops, failures, guards and byte equality with batch."""

from __future__ import annotations

import datetime as dt
import glob
import os
import threading

import pytest
from pyspark.errors import StreamingQueryException

from landfall import fs
from landfall.plans import stream_jobs
from landfall.sinks.csv import read_landed, write_csv
from landfall.sources.archive import TopicArchive
from landfall.sources.envelope import ENVELOPE_SCHEMA
from landfall.streaming.guard import OutputInUseError
from landfall.streaming.ingest import STATE_STORE, drain_available, run_time_bounded, run_until_stopped

TS = dt.datetime(2026, 3, 1, 12, 0, 0)

# Payloads made up for these tests, with the awkward cases CSV landing must survive.
TRICKY = [
    b"hello", b"a,b", b'a"b', b'{"k": 69}', b"a\\b", b"a\\,b", b"l1\nl2", b"l1\r\nl2", b"#c",
    "hé世".encode(), b"a\x00b", b"\xc2\xa0x", b"  pad\t", b"tail\n", b"\x01x", b"a\xffb",
    b"", b"   ", None, b"x\ry",
]


def envelopes(spark, rows):
    """Envelope rows (partition, offset, value) of topic 't' as a DataFrame."""
    data = [(b"k", v, "t", p, o, TS, 0) for p, o, v in rows]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def expected_landed(values):
    trim = "".join(chr(c) for c in range(33))
    out = []
    for v in values:
        if v is None:
            continue
        s = v.decode("utf-8", "replace").strip(trim)
        out.append(s or None)
    return sorted(out, key=repr)


def landed(df):
    return sorted((r.value for r in df.collect()), key=repr)


def active_ids(spark):
    return {q.id for q in spark.streams.active}


def test_tricky_payloads_land_like_the_dialect(spark, scratch):
    rows = [(0, i, v) for i, v in enumerate(TRICKY)]
    envelopes(spark, rows).write.parquet(f"{scratch}/src")
    drain_available(
        stream_jobs.start_topic_stream(spark, TopicArchive(f"{scratch}/src", "t"), f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
    )
    assert landed(read_landed(spark, f"{scratch}/out")) == expected_landed(TRICKY)


def test_stream_and_batch_writers_give_the_same_bytes(spark, scratch):
    rows = [(0, i, v) for i, v in enumerate(TRICKY)]
    envelopes(spark, rows).coalesce(1).write.parquet(f"{scratch}/src")
    from landfall.operators.records import decode_payload

    write_csv(decode_payload(spark.read.parquet(f"{scratch}/src")).coalesce(1), f"{scratch}/batch")
    drain_available(
        stream_jobs.start_topic_stream(spark, TopicArchive(f"{scratch}/src", "t"), f"{scratch}/stream", f"{scratch}/ckpt", available_now=True)
    )

    def content(folder):
        local = folder.replace("file:", "")
        parts = sorted(glob.glob(os.path.join(local, "part-*")))
        lines = []
        for p in parts:
            with open(p, "rb") as fh:
                data = fh.read()
            if data:
                assert data.endswith(b"\n")
                lines.extend(data[:-1].split(b"\n"))
        return sorted(lines)

    assert content(f"{scratch}/batch") == content(f"{scratch}/stream")


def test_restart_resumes_and_replays_lost_commit_without_duplicates(spark, scratch):
    first = [(p, o, f"p{p}-o{o}".encode()) for p in range(2) for o in range(0, 50)]
    second = [(p, o, f"p{p}-o{o}".encode()) for p in range(2) for o in range(50, 80)]
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    envelopes(spark, first).repartition(3).write.parquet(src)
    source = TopicArchive(src, "t")
    run1 = drain_available(stream_jobs.start_topic_stream(spark, source, out, ckpt, available_now=True))
    assert run1.records == 100
    # Lose the last commit marker this test's own query wrote, as an interrupted stop would.
    commits = sorted(glob.glob(os.path.join(ckpt.replace("file:", ""), "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), "." + os.path.basename(commits[-1]) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)
    envelopes(spark, second).write.mode("append").parquet(src)
    drain_available(stream_jobs.start_topic_stream(spark, source, out, ckpt, available_now=True))
    values = [r.value for r in read_landed(spark, out).collect()]
    assert sorted(values) == sorted(v.decode() for _, _, v in first + second)


def test_new_checkpoint_on_used_output_is_refused(spark, scratch):
    envelopes(spark, [(0, 1, b"x")]).write.parquet(f"{scratch}/src")
    source = TopicArchive(f"{scratch}/src", "t")
    drain_available(stream_jobs.start_topic_stream(spark, source, f"{scratch}/out", f"{scratch}/ckpt", available_now=True))
    with pytest.raises(OutputInUseError):
        stream_jobs.start_topic_stream(spark, source, f"{scratch}/out", f"{scratch}/other", available_now=True)
    assert not spark.streams.active


def test_batch_output_folder_is_refused_for_a_stream(spark, scratch):
    write_csv(spark.createDataFrame([("x",)], "value string"), f"{scratch}/out")
    envelopes(spark, [(0, 1, b"x")]).write.parquet(f"{scratch}/src")
    with pytest.raises(OutputInUseError):
        stream_jobs.start_topic_stream(spark, TopicArchive(f"{scratch}/src", "t"), f"{scratch}/out", f"{scratch}/ckpt")


def test_time_bounded_run_stops_the_query(spark, scratch):
    envelopes(spark, [(0, i, b"v%d" % i) for i in range(10)]).write.parquet(f"{scratch}/src")
    stream = stream_jobs.start_topic_stream(spark, TopicArchive(f"{scratch}/src", "t"), f"{scratch}/out", f"{scratch}/ckpt")
    report = run_time_bounded(stream, 8.0)
    assert stream.query.id not in active_ids(spark)
    assert report.records == 10 and report.elapsed_s >= 8.0
    assert read_landed(spark, f"{scratch}/out").count() == 10


def test_short_wait_then_restart_completes(spark, scratch):
    rows = [(p, o, b"r%d-%d" % (p, o)) for p in range(4) for o in range(200)]
    envelopes(spark, rows).repartition(8).write.parquet(f"{scratch}/src")
    source = TopicArchive(f"{scratch}/src", "t")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    run_time_bounded(stream_jobs.start_topic_stream(spark, source, out, ckpt, max_files_per_trigger=1), 0.5)
    partial = [r.value for r in read_landed(spark, out).collect()]
    assert len(partial) == len(set(partial))
    drain_available(stream_jobs.start_topic_stream(spark, source, out, ckpt, available_now=True, max_files_per_trigger=1))
    assert read_landed(spark, out).count() == len(rows)


@pytest.mark.parametrize("runner", ["time_bounded", "open_ended"])
def test_failure_reaches_the_caller_and_nothing_stays_active(spark, scratch, runner):
    src = f"{scratch}/src"
    envelopes(spark, [(0, 1, b"x")]).write.parquet(src)
    with open(os.path.join(src.replace("file:", ""), "part-broken.parquet"), "wb") as fh:
        fh.write(b"not parquet at all")  # a corrupt input file, made up for this test
    stream = stream_jobs.start_topic_stream(spark, TopicArchive(src, "t"), f"{scratch}/out", f"{scratch}/ckpt")
    with pytest.raises(StreamingQueryException):
        if runner == "time_bounded":
            run_time_bounded(stream, 60.0)
        else:
            run_until_stopped(stream)
    assert stream.query.id not in active_ids(spark)


def test_open_ended_runs_until_stopped(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    envelopes(spark, [(0, i, b"a%d" % i) for i in range(5)]).write.parquet(src)
    stream = stream_jobs.start_topic_stream(spark, TopicArchive(src, "t"), out, f"{scratch}/ckpt")

    def feed():
        try:
            stream.process_available()
            envelopes(spark, [(0, i, b"a%d" % i) for i in range(5, 9)]).write.mode("append").parquet(src)
            stream.process_available()
        finally:
            stream.query.stop()

    t = threading.Thread(target=feed)
    t.start()
    report = run_until_stopped(stream)
    t.join()
    assert report.records == 9
    assert sorted(r.value for r in read_landed(spark, out).collect()) == sorted("a%d" % i for i in range(9))
    assert not spark.streams.active


def test_stray_files_in_stream_output_are_ignored(spark, scratch):
    from landfall import fs

    envelopes(spark, [(0, 1, b"kept")]).write.parquet(f"{scratch}/src")
    drain_available(
        stream_jobs.start_topic_stream(spark, TopicArchive(f"{scratch}/src", "t"), f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
    )
    fs.write_text(spark, f"{scratch}/out/part-stray.csv", "stray\n")  # a stray file, made up for this test
    assert [r.value for r in read_landed(spark, f"{scratch}/out").collect()] == ["kept"]


def test_copies_in_later_files_land_once(spark, scratch):
    src = f"{scratch}/src"
    envelopes(spark, [(0, 1, b"one"), (0, 2, b"two")]).write.parquet(src)
    stream = stream_jobs.start_topic_stream(spark, TopicArchive(src, "t"), f"{scratch}/out", f"{scratch}/ckpt")
    try:
        stream.process_available()
        envelopes(spark, [(0, 2, b"two"), (0, 3, b"three")]).write.mode("append").parquet(src)
        stream.process_available()
    finally:
        stream.stop()
    assert sorted(r.value for r in read_landed(spark, f"{scratch}/out").collect()) == ["one", "three", "two"]


def test_drain_stops_by_itself_and_resumes_from_the_checkpoint(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    envelopes(spark, [(0, i, b"d%d" % i) for i in range(6)]).write.parquet(src)
    source = TopicArchive(src, "t")
    first = drain_available(stream_jobs.start_topic_stream(spark, source, out, ckpt, available_now=True))
    again = drain_available(stream_jobs.start_topic_stream(spark, source, out, ckpt, available_now=True))
    assert first.records == 6 and again.records == 0
    envelopes(spark, [(0, 6, b"d6")]).write.mode("append").parquet(src)
    third = drain_available(stream_jobs.start_topic_stream(spark, source, out, ckpt, available_now=True))
    assert third.records == 1
    assert read_landed(spark, out).count() == 7
    assert not spark.streams.active


def test_recreated_checkpoint_on_used_output_is_refused(spark, scratch):
    from landfall import fs
    from landfall.streaming.guard import OWNER_FILE, claim_output

    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    # A sink log entry and an owner record made up for this test: the output has a committed
    # batch and names ckpt as its owner, but ckpt itself holds no commits (as if recreated).
    fs.write_text(spark, f"{out}/_spark_metadata/0", "v1\n")
    fs.write_text(spark, f"{out}/{OWNER_FILE}", fs.qualify(spark, ckpt) + "\n")
    with pytest.raises(OutputInUseError):
        claim_output(spark, out, ckpt)


def test_copies_are_dropped_across_batches_bounded_by_bytes_with_state_on_disk(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for start in (0, 4, 8):
        envelopes(spark, [(0, i, b"b%d" % i) for i in range(start, start + 6)]).coalesce(1).write.mode("append").parquet(src)
    stream = stream_jobs.start_topic_stream(spark, TopicArchive(src, "t"), out, ckpt, available_now=True, max_bytes_per_trigger=1)
    report = drain_available(stream)
    assert report.records == 14 and len(stream.batches) >= 3
    assert sorted(r.value for r in read_landed(spark, out).collect()) == sorted(f"b{i}" for i in range(14))
    kept = {os.path.splitext(name)[1] for _, _, names in os.walk(f"{ckpt.removeprefix('file:')}/state/0") for name in names if not name.startswith(".")}
    assert kept & {".zip", ".changelog"} and ".delta" not in kept
    assert spark.conf.get(STATE_STORE, None) is None


def test_state_has_about_one_partition_per_core_however_many_tables_are_shuffled_into(spark, scratch):
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    envelopes(spark, [(0, i, b"b%d" % i) for i in range(6)]).write.parquet(f"{scratch}/src")
    spark.conf.set("spark.sql.shuffle.partitions", "96")
    try:
        stream = stream_jobs.start_capped_stream(spark, TopicArchive(f"{scratch}/src", "t"), f"{scratch}/out", f"{scratch}/ckpt", 3, available_now=True)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "96"
        assert drain_available(stream).records == 6
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    partitions = [name for name in os.listdir(f"{scratch}/ckpt/state/0".removeprefix("file:")) if name.isdigit()]
    assert len(partitions) == max(8, spark.sparkContext.defaultParallelism)
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
