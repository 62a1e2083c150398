"""Reports on small tables made up for these tests, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from landfall.plans import job_config, landings
from landfall.plans.archive_reports import latest_state_snapshot
from landfall.plans.tables import TABLE_SCHEMAS
from landfall.sinks.csv import read_landed, write_csv
from landfall.sources.archive import grow_archive
from tests.test_streaming import envelopes


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 12, minute, tzinfo=dt.timezone.utc)


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def rows_of(df) -> set[tuple]:
    rows = [tuple(row) for row in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture()
def progress(spark):
    """One checkpoint whose last batch was never committed, and one without any commit."""
    return table(
        spark,
        "stream_progress",
        [
            ("a", "/c/a", 0, "t", 0, 0, 5, at(0), at(1)),
            ("a", "/c/a", 0, "t", 1, 0, 2, at(0), at(1)),
            ("a", "/c/a", 1, "t", 0, 5, 9, at(2), None),
            ("b", "/c/b", 0, "t", 0, 3, 6, at(3), None),
        ],
    )


@pytest.fixture()
def records(spark):
    """Offsets 0, 3, 5 (tombstone) and 8 of partition 0, offset 8 twice, and offset 1 of partition 1."""
    return envelopes(spark, [(0, 0, b"xx"), (0, 3, b"yyy"), (0, 5, None), (0, 8, b"z"), (0, 8, b"z"), (1, 1, b"")])


def job(name, mode="stream", topic="t", start="earliest", out=None, ckpt=None, wait=None, cap=None) -> tuple:
    return (name, mode, topic, start, out or f"/out/{name}", ckpt, wait, cap)


def test_config_violations(spark):
    jobs = table(
        spark,
        "ingest_jobs",
        [
            job("good", ckpt="/c/1", wait=1, cap=1),
            job("good batch", mode="batch"),
            job("mode", mode="Batch"),
            job("no checkpoint"),
            job("same checkpoint 1", ckpt="/c/2"),
            job("same checkpoint 2", ckpt="/c/2", out="/out/shared"),
            job("same output", mode="batch", out="/out/shared"),
            job("latest", ckpt="/c/3", start="latest", wait=0, cap=-1),
            job("topic", ckpt="/c/4", topic="T "),
        ],
    )
    topics = spark.createDataFrame([("t",), ("t",)], "topic string")
    assert rows_of(job_config.config_violations(jobs, topics)) == {
        ("mode", "unknown_mode"),
        ("no checkpoint", "stream_without_checkpoint"),
        ("same checkpoint 1", "shared_checkpoint"),
        ("same checkpoint 2", "shared_checkpoint"),
        ("same checkpoint 2", "shared_output"),
        ("same output", "shared_output"),
        ("latest", "not_earliest"),
        ("latest", "bad_wait"),
        ("latest", "bad_batch_cap"),
        ("topic", "unknown_topic"),
    }


def test_foreign_checkpoints(spark):
    jobs = table(spark, "ingest_jobs", [job("a", ckpt="/c/new"), job("b", ckpt="/c/b"), job("c", mode="batch", ckpt="/c/x")])
    log = table(
        spark,
        "stream_progress",
        [
            ("a", "/c/old", 0, "t", 0, 0, 1, at(0), at(1)),
            ("a", "/c/old", 0, "t", 1, 0, 1, at(0), at(1)),
            ("a", "/c/old", 1, "t", 0, 1, 2, at(1), at(2)),
            ("a", "/c/old", 2, "t", 0, 2, 3, at(2), None),
            ("a", "/c/new", 0, "t", 0, 0, 1, at(3), at(4)),
            ("b", "/c/other", 0, "t", 0, 0, 1, at(0), None),
            ("c", "/c/y", 0, "t", 0, 0, 1, at(0), at(1)),
        ],
    )
    assert rows_of(job_config.foreign_checkpoints(jobs, log)) == {("a", "/out/a", "/c/old", 2)}


def test_ranges_ignored_after_a_restart(spark):
    """The new checkpoint's batch 0 repeats a number; of its offsets 2 to 12 the folder holds 0 to 5 and 8 to 10."""
    log = table(
        spark,
        "stream_progress",
        [
            ("a", "/c/old", 0, "t", 0, 0, 5, at(0), at(1)),
            ("a", "/c/new", 0, "t", 0, 2, 12, at(2), at(3)),
            ("a", "/c/new", 1, "t", 0, 8, 10, at(4), at(5)),
            ("a", "/c/new", 2, "t", 0, 12, 20, at(6), None),
            ("unknown", "/c/z", 0, "t", 0, 0, 99, at(0), at(1)),
        ],
    )
    lost = landings.ignored_ranges(log, table(spark, "ingest_jobs", [job("a", ckpt="/c/new")]))
    assert rows_of(lost.select("output_dir", "topic", "partition", "start_offset", "end_offset")) == {
        ("/out/a", "t", 0, 5, 8),
        ("/out/a", "t", 0, 10, 12),
    }


def test_repair_refuses_existing_folders(spark, sf001, scratch):
    found = landings.restart_loss_repair(spark, sf001, root=scratch)
    per_folder = {row.output_dir: row["count"] for row in found.groupBy("output_dir").count().collect()}
    assert per_folder
    for folder, count in per_folder.items():
        assert len(read_landed(spark, f"{scratch}/{folder.lstrip('/')}").collect()) == count
    with pytest.raises(FileExistsError):
        landings.restart_loss_repair(spark, sf001, root=scratch)


def test_latest_state(spark, records):
    """Offset order decides, a tombstone deletes its key, and an empty value or key counts."""
    from pyspark.sql import functions as F

    keyed = lambda key, rows: envelopes(spark, rows).withColumn("key", F.lit(key).cast("binary"))
    changes = (
        keyed("k", [(0, 7, b"new"), (0, 2, None), (0, 1, b"old")])
        .union(keyed("gone", [(0, 3, b"x"), (0, 9, None)]))
        .union(keyed("", [(1, 4, b""), (1, 4, b"")]))
        .union(keyed(None, [(0, 5, b"no key")]))
    )
    state = latest_state_snapshot(spark, "unused", records=changes)
    assert {(r.partition, bytes(r.key), r.offset, bytes(r.value)) for r in state.collect()} == {(0, b"k", 7, b"new"), (1, b"", 4, b"")}


def test_archive_grows_without_repeats(spark, scratch):
    first = envelopes(spark, [(0, 1, b"a"), (0, 1, b"a"), (0, 2, None)])
    grow_archive(first, scratch)
    grow_archive(envelopes(spark, [(0, 2, None), (0, 3, b""), (1, 1, b"b")]), scratch)
    grow_archive(first.limit(0), scratch)
    held = sorted((r.partition, r.offset, r.value and bytes(r.value)) for r in grow_archive(first, scratch).collect())
    assert held == [(0, 1, b"a"), (0, 2, None), (0, 3, bytearray()), (1, 1, b"b")]


def test_compaction_keeps_rows_and_bounds_files(spark, scratch):
    values = [f"v{i}" for i in range(40)] + ["", "", 'a "b", \\c\nd', "same", "same"]
    text = spark.createDataFrame([(v,) for v in values], "value string").repartition(15)
    write_csv(text, f"{scratch}/old")
    before = sorted(r.value or "" for r in read_landed(spark, f"{scratch}/old").collect())
    new = landings.compact_landed(spark, f"{scratch}/old", f"{scratch}/new", max_records_per_file=20)
    assert sorted(r.value or "" for r in new.collect()) == before == sorted(values)
    sizes = [r["count"] for r in new.selectExpr("input_file_name() AS file").groupBy("file").count().collect()]
    assert max(sizes) <= 20 and len(sizes) < 15
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        landings.compact_landed(spark, f"{scratch}/old", f"{scratch}/new")


def test_file_layout(spark, scratch):
    files = [
        ("/o", "f1", True, 10, 100, at(0)),
        ("/o", "f1", True, 10, 100, at(0)),
        ("/o", "f2", True, 11, 90, at(0)),
        ("/o", "f3", False, 99, 999, at(0)),
        ("/o/", "f1", True, 0, 0, at(0)),
        ("/none", "f1", False, 1, 1, at(0)),
    ]
    table(spark, "landed_files", files).write.parquet(f"{scratch}/landed_files.parquet")
    assert rows_of(landings.landing_file_layout_report(spark, scratch, max_records_per_file=10)) == {
        ("/o", 2, 21, 190, 10.5, 95.0, 11, 100, 1, 90),
        ("/o/", 1, 0, 0, 0.0, 0.0, 0, 0, 0, 0),
    }


def test_broadcasts_are_bounded_by_bytes(spark, monkeypatch):
    from landfall.operators import ranges

    wide = spark.range(6_000).selectExpr("id", "repeat('x', 100) AS folder")
    hinted = lambda: "broadcast" in ranges.bounded_broadcast(wide)._jdf.queryExecution().logical().toString().lower()
    assert hinted()
    monkeypatch.setattr(ranges, "BROADCAST_BYTES", 600_000)
    assert not hinted()
