"""Streams over archives that grow, are restored with old dates, or are staged for capped micro-batches."""

from __future__ import annotations

import os
import time

import pytest

from landfall.plans import stream_jobs
from landfall.sinks.csv import read_landed
from landfall.sources.archive import TopicArchive, read_archive
from landfall.sources.envelope import RECORD_KEY
from landfall.streaming.ingest import drain_available, run_until_stopped
from tests.test_streaming import envelopes


def add(spark, folder: str, first: int, last: int) -> None:
    """Archive records made up for the test, one file."""
    envelopes(spark, [(0, i, f"v{i}".encode()) for i in range(first, last)]).coalesce(1).write.mode("append").parquet(folder)


def landed(spark, output: str) -> list[str]:
    return sorted(row.value for row in read_landed(spark, output).collect())


def test_capped_stream_lands_records_archived_after_a_run(spark, scratch):
    source = TopicArchive(f"{scratch}/src", "t")
    add(spark, source.path, 0, 5)
    run = lambda: stream_jobs.ingest_stream(spark, source, f"{scratch}/out", f"{scratch}/ckpt", drain=True, max_records_per_batch=2)
    assert run().records == 5
    add(spark, source.path, 5, 8)
    assert run().records == 3
    assert landed(spark, f"{scratch}/out") == [f"v{i}" for i in range(8)]


def drain(spark, source: TopicArchive, scratch: str, cap: int | None) -> list[int]:
    """Records read by each micro-batch of a run with this cap, copies included."""
    stream = stream_jobs.start_capped_stream(spark, source, f"{scratch}/out", f"{scratch}/ckpt", cap, available_now=True)
    drain_available(stream)
    return [progress.numInputRows for progress in stream.query.recentProgress if progress.numInputRows]


def test_every_run_may_have_another_cap(spark, scratch):
    source = TopicArchive(f"{scratch}/src", "t")
    for n, cap in enumerate([None, 64, 2, 500, None, 33, 64]):
        add(spark, source.path, 40 * n, 40 * n + 45)
        sizes = drain(spark, source, scratch, cap)
        assert sizes and max(sizes) <= (cap or 1000)
        assert landed(spark, f"{scratch}/out") == sorted(f"v{i}" for i in range(40 * n + 45))


def test_a_lower_cap_reads_only_records_that_were_not_landed(spark, scratch):
    source = TopicArchive(f"{scratch}/src", "t")
    for n, (cap, new) in enumerate([(None, 40), (64, 40), (16, 40), (None, 40)]):
        add(spark, source.path, 40 * n, 40 * n + 40)
        # The first records are archived once more.
        add(spark, source.path, 0, 30 if n else 0)
        assert sum(drain(spark, source, scratch, cap)) == new
    assert landed(spark, f"{scratch}/out") == sorted(f"v{i}" for i in range(160))


def test_landed_records_are_left_out_without_a_broadcast(spark, scratch):
    source = TopicArchive(f"{scratch}/src", "t")
    add(spark, source.path, 0, 5)
    drain(spark, source, scratch, None)
    add(spark, source.path, 3, 8)
    rest = read_archive(spark, source).join(stream_jobs.landed_keys(spark, f"{scratch}/ckpt"), list(RECORD_KEY), "left_anti")
    assert sorted(row.offset for row in rest.collect()) == [5, 6, 7]
    # The plan that ran, after its shuffles showed how small both sides are.
    plan = rest._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_lane_from_the_first_run_goes_on_without_the_list_of_landed_records(spark, scratch, monkeypatch):
    source, listed, landed_keys = TopicArchive(f"{scratch}/src", "t"), [], stream_jobs.landed_keys

    def noted(session, checkpoint):
        listed.append(checkpoint)
        return landed_keys(session, checkpoint)

    monkeypatch.setattr(stream_jobs, "landed_keys", noted)
    # Every wave repeats some records of the one before; the last cap needs smaller files, so a new lane.
    for n, (cap, reads_list) in enumerate([(64, False), (64, False), (None, False), (2, True)]):
        add(spark, source.path, 10 * n, 10 * n + 15)
        assert max(drain(spark, source, scratch, cap)) <= (cap or 1000)
        assert bool(listed) == reads_list
        assert landed(spark, f"{scratch}/out") == sorted(f"v{i}" for i in range(10 * n + 15))


def test_a_stream_that_starts_over_lands_what_its_lane_left_out(spark, scratch):
    source = TopicArchive(f"{scratch}/src", "t")
    for n, cap in enumerate((None, 16)):
        add(spark, source.path, 20 * n, 20 * n + 20)
        drain(spark, source, scratch, cap)
    for name in ("ckpt", "out"):
        os.rename(f"{scratch}/{name}".removeprefix("file:"), f"{scratch}/{name}-before".removeprefix("file:"))
    assert sum(drain(spark, source, scratch, None)) == 40
    assert landed(spark, f"{scratch}/out") == sorted(f"v{i}" for i in range(40))


@pytest.mark.parametrize("caps", [[None, None, 3], [1, 100], [200, None]])
def test_a_run_stopped_after_staging_binds_no_later_run(spark, scratch, monkeypatch, caps):
    source = TopicArchive(f"{scratch}/src", "t")
    add(spark, source.path, 0, 112)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(stream_jobs, "start_topic_stream", stop)
        drain(spark, source, scratch, 100)
    for cap in caps:
        sizes = drain(spark, source, scratch, cap)
        assert max(sizes, default=0) <= (cap or 1000)
    assert landed(spark, f"{scratch}/out") == sorted(f"v{i}" for i in range(112))


def test_a_planned_batch_is_replayed_after_the_cap_changed(spark, scratch):
    source = TopicArchive(f"{scratch}/src", "t")
    for cap in (None, 50, 2):
        n = len(os.listdir(source.path.removeprefix("file:"))) if os.path.exists(source.path.removeprefix("file:")) else 0
        add(spark, source.path, 100 * n, 100 * n + 20)
        drain(spark, source, scratch, cap)
        # The last commit is lost, as if the run had been stopped before it.
        commits = f"{scratch}/ckpt/commits".removeprefix("file:")
        last = max(int(name) for name in os.listdir(commits) if name.isdigit())
        for name in (f"{last}", f".{last}.crc"):
            if os.path.exists(f"{commits}/{name}"):
                os.remove(f"{commits}/{name}")
    drain(spark, source, scratch, None)
    rows = landed(spark, f"{scratch}/out")
    assert len(rows) == len(set(rows)) == 60


def test_a_stream_without_a_list_of_landed_records_is_capped_by_whole_files(spark, scratch):
    source = TopicArchive(f"{scratch}/src", "t", may_repeat=False, records_per_file=5)
    add(spark, source.path, 0, 5)
    drain(spark, source, scratch, None)
    add(spark, source.path, 5, 10)
    with pytest.raises(ValueError, match="at least 5 records"):
        drain(spark, source, scratch, 4)
    assert drain(spark, source, scratch, 9) == [5]


def test_interrupted_staging_is_completed(spark, scratch):
    source = TopicArchive(f"{scratch}/src", "t")
    add(spark, source.path, 0, 8)
    stray = f"{scratch}/ckpt-staged/_temporary/0".removeprefix("file:")
    os.makedirs(stray)
    stream_jobs.ingest_stream(spark, source, f"{scratch}/out", f"{scratch}/ckpt", drain=True, max_records_per_batch=3)
    assert landed(spark, f"{scratch}/out") == [f"v{i}" for i in range(8)]


def test_capped_open_ended_stream_follows_the_archive(spark, scratch):
    source = TopicArchive(f"{scratch}/src", "t")
    add(spark, source.path, 0, 3)
    stream = stream_jobs.start_capped_stream(spark, source, f"{scratch}/out", f"{scratch}/ckpt", 2)
    try:
        add(spark, source.path, 3, 6)
        deadline = time.monotonic() + 90
        while len(landed(spark, f"{scratch}/out") if os.path.exists(f"{scratch}/out/_spark_metadata".removeprefix("file:")) else []) < 6:
            assert time.monotonic() < deadline
            time.sleep(0.5)
        stream.request_stop()
        run_until_stopped(stream)
    finally:
        stream.stop()
    assert landed(spark, f"{scratch}/out") == [f"v{i}" for i in range(6)]
    assert not spark.streams.active


def test_a_growing_archive_is_followed_with_about_one_task_per_core(spark, scratch):
    source, shuffled = TopicArchive(f"{scratch}/src", "t"), spark.conf.get("spark.sql.shuffle.partitions")
    tasks = set()
    try:
        # Every task reports its state to the driver, in each micro-batch.
        for n, partitions in enumerate(("72", "96")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            add(spark, source.path, 4 * n, 4 * n + 4)
            stream = stream_jobs.start_capped_stream(spark, source, f"{scratch}/out", f"{scratch}/ckpt", 4, available_now=True)
            assert drain_available(stream).records == 4
            tasks |= {state.numShufflePartitions for progress in stream.query.recentProgress for state in progress.stateOperators}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    assert tasks == {max(8, spark.sparkContext.defaultParallelism)}


def test_files_with_old_dates_are_read(spark, scratch):
    source = TopicArchive(f"{scratch}/src", "t")
    add(spark, source.path, 0, 5)
    run = lambda: drain_available(stream_jobs.start_topic_stream(spark, source, f"{scratch}/out", f"{scratch}/ckpt", available_now=True))
    run()
    local = source.path.removeprefix("file:")
    before = set(os.listdir(local))
    add(spark, source.path, 5, 8)
    old = time.time() - 9 * 86_400
    for name in set(os.listdir(local)) - before:
        os.utime(os.path.join(local, name), (old, old))
    run()
    assert landed(spark, f"{scratch}/out") == [f"v{i}" for i in range(8)]


def test_every_micro_batch_counts(spark, scratch):
    source = TopicArchive(f"{scratch}/src", "t", may_repeat=False, records_per_file=1)
    envelopes(spark, [(0, i, b"x") for i in range(120)]).repartition(1).write.option("maxRecordsPerFile", 1).parquet(source.path)
    stream = stream_jobs.start_topic_stream(spark, source, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    try:
        stream.process_available()
    finally:
        stream.stop()
    assert stream.report().records == 120


def test_bucketed_archive_has_one_file_per_bucket(spark, scratch):
    records = envelopes(spark, [(0, i, b"x") for i in range(400)]).repartition(6)
    from landfall.sources.archive import write_bucketed_archive

    table = "one_file_per_bucket"
    write_bucketed_archive(records, table, f"{scratch}/table", buckets=8)
    try:
        assert len([n for n in os.listdir(f"{scratch}/table".removeprefix("file:")) if n.startswith("part-")]) == 8
    finally:
        spark.sql(f"DROP TABLE {table}")


def test_quantiles_of_a_topic_of_tombstones(spark, scratch):
    from landfall.plans.archive_reports import payload_size_quantiles

    rows = payload_size_quantiles(spark, scratch, records=envelopes(spark, [(0, 1, None), (0, 2, None)])).collect()
    assert [tuple(row) for row in rows] == [("t", 0, None, None, None, None)]


def test_few_replayed_offsets_bound_the_scan(spark, sf001, long_plans):
    from landfall.operators.ranges import records_in_ranges
    from landfall.plans.tables import load

    ranges = spark.createDataFrame([("t", p, 10 * p, 10 * p + 5) for p in range(40)], "topic string, partition int, start_offset long, end_offset long")
    plan = records_in_ranges(load(spark, sf001, "topic_records"), ranges)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,0)" in plan and "LessThan(offset,395)" in plan


def test_an_archive_grows_by_reading_only_what_arrived(spark, scratch):
    from landfall.sources import archive

    path = f"{scratch}/archive"
    wave = lambda *offsets: envelopes(spark, [(p, i, f"{p}-{i}".encode()) for p in (0, 1) for i in offsets])
    held = lambda: sorted((row.partition, row.offset) for row in spark.read.parquet(path).collect())
    archive.grow_archive(wave(0, 1, 2, 7, 9, 9), path)
    assert sorted(map(tuple, archive.held_intervals(spark, path).collect())) == [("t", p, *span) for p in (0, 1) for span in ((0, 2), (7, 7), (9, 9))]
    folder = path.removeprefix("file:")
    old = {name: open(os.path.join(folder, name), "rb").read() for name in os.listdir(folder) if name.endswith(".parquet")}
    for name in old:
        # Deliberately broken files: a run that reads archived records fails.
        os.remove(os.path.join(folder, f".{name}.crc"))
        with open(os.path.join(folder, name), "w") as file:
            file.write("no Parquet file")
    archive.grow_archive(wave(1, 2, 3, 8, 9, 12), path)
    for name, data in old.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(data)
    assert held() == [(p, i) for p in (0, 1) for i in (0, 1, 2, 3, 7, 8, 9, 12)]
    assert sorted(map(tuple, archive.held_intervals(spark, path).collect())) == [("t", p, *span) for p in (0, 1) for span in ((0, 3), (7, 9), (12, 12))]
    # Records written without their intervals, as by a run stopped in between.
    wave(20).write.mode("append").parquet(path)
    archive.grow_archive(wave(12, 20, 21), path)
    assert held() == [(p, i) for p in (0, 1) for i in (0, 1, 2, 3, 7, 8, 9, 12, 20, 21)]


def test_only_new_records_are_set_aside_before_they_join_the_archive(spark, scratch, monkeypatch):
    from landfall.sources import archive

    copied, keep = [], archive.stored

    def stored(df, label):
        kept = keep(df, label)
        copied.append(kept.count())
        return kept

    monkeypatch.setattr(archive, "stored", stored)
    wave = lambda *offsets: envelopes(spark, [(0, i, b"x") for i in offsets])
    for offsets in ((0, 1, 1, 4), (1, 4, 5, 5), (0, 5)):
        archive.grow_archive(wave(*offsets), f"{scratch}/archive")
    assert copied == [1, 0]
    assert sorted(row.offset for row in spark.read.parquet(f"{scratch}/archive").collect()) == [0, 1, 4, 5]


def test_offset_intervals_equal_brute_force(spark, monkeypatch):
    import random

    from landfall.sources import archive

    monkeypatch.setattr(archive, "INTERVAL_BUCKET", 7)
    draw = random.Random(5)
    offsets = {(p, draw.randrange(200)) for p in (0, 1) for _ in range(150)}
    rows = envelopes(spark, [(p, i, b"x") for p, i in offsets] * 2)
    found = archive.offset_intervals(rows).collect()
    assert sorted((row.partition, i) for row in found for i in range(row.first, row.last + 1)) == sorted(offsets)
    assert all((row.partition, row.last + 1) not in offsets for row in found)
