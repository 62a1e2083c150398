"""Scheduled runs, the audit of landed folders and the delay report."""

from __future__ import annotations

import bisect
import datetime as dt

import pytest

from landfall.plans import landings, scheduled
from landfall.plans.tables import DEFAULT_TOPIC, TABLE_SCHEMAS, archive
from landfall.sources import topic
from landfall.sources.archive import TopicArchive, read_archive
from landfall.sources.topic import read_topic
from tests.conftest import tables
from tests.oracle import assert_same
from tests.test_streaming import envelopes


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_runs_land_each_record_once(spark, scale, scratch):
    folder = tables(scale)
    assert_same(scheduled.incremental_batch_landing(spark, folder, root=scratch), folder, scheduled.INCREMENTAL_BATCH_LANDING_SQL)
    before = scheduled.completed_runs(spark, scratch)
    assert_same(scheduled.incremental_batch_landing(spark, folder, root=scratch), folder, scheduled.INCREMENTAL_BATCH_LANDING_SQL)
    assert scheduled.completed_runs(spark, scratch) == before


def test_a_failed_run_is_repeated_and_expired_offsets_are_told(spark, scratch):
    path, root = f"{scratch}/archive", f"{scratch}/runs"
    envelopes(spark, [(0, offset, b"%d" % offset) for offset in range(10)]).write.parquet(path)
    retained = lambda start, end: spark.createDataFrame([("t", 0, start, end)], "topic string, partition int, start_offset long, end_offset long")
    source = TopicArchive(path, "t")
    scheduled.land_new_records(spark, source, retained(0, 3), root, "first")
    # What a run leaves that stops before its CSV is complete.
    retained(0, 9).selectExpr("*", "CAST(NULL AS BIGINT) AS expired_from").write.parquet(f"{root}/000002-second/ranges")
    scheduled.land_new_records(spark, source, retained(5, 7), root, "second")
    scheduled.land_new_records(spark, source, retained(5, 7), root, "second")
    scheduled.land_new_records(spark, source, retained(6, 10), root, "third")
    landed = sorted(tuple(row) for row in scheduled.read_runs(spark, root).collect())
    assert landed == [("first", "0"), ("first", "1"), ("first", "2"), ("second", "5"), ("second", "6"), ("third", "7"), ("third", "8"), ("third", "9")]
    assert [tuple(row) for row in scheduled.expired_between_runs(spark, root).collect()] == [("second", "t", 0, 3, 5)]


def test_missing_runs_share_one_reading_of_the_archive(spark, scratch, monkeypatch):
    records, read = f"{scratch}/topic_records.parquet", []

    def noted(session, source):
        read.append(source.path)
        return read_archive(session, source)

    monkeypatch.setattr(scheduled, "read_archive", noted, raising=False)
    monkeypatch.setattr(topic, "read_archive", noted)

    def observed(day: int, hour: int, start: int, end: int) -> None:
        row = ("t", 0, start, end, dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc))
        spark.createDataFrame([row], TABLE_SCHEMAS["partition_offsets"]).write.mode("append").parquet(f"{scratch}/partition_offsets.parquet")

    def landed() -> list[tuple[int, str | None]]:
        rows = scheduled.incremental_batch_landing(spark, scratch, topic="t", root=f"{scratch}/runs").collect()
        return sorted((row.run_day.day, row.value) for row in rows)

    # Copies, equal payloads, a tombstone and a record without an offset.
    rows = [(0, 0, b"a"), (0, 1, b"a"), (0, 1, b"a"), (0, 2, None), *((0, i, b"%d" % i) for i in range(3, 10)), (0, 3, b"3"), (0, None, b"x")]
    envelopes(spark, rows).write.parquet(records)
    observed(1, 12, 0, 2)
    assert landed() == [(1, "a"), (1, "a")]
    # The first day's run took less than its last snapshot holds, nothing is new on the third, and offsets expire before the fourth.
    for snapshot in ((1, 23, 0, 4), (2, 9, 0, 5), (3, 9, 0, 5), (4, 9, 6, 8), (5, 9, 6, 10)):
        observed(*snapshot)
    read.clear()
    assert landed() == [(1, "a"), (1, "a"), (2, "3"), (2, "4"), (4, "6"), (4, "7"), (5, "8"), (5, "9")]
    # The archive is read once, and what the first run landed is not copied again.
    assert read.count(records) == 1
    copies = [spark.read.parquet(path).count() for path in read if path != records]
    assert copies == [4, 0, 2, 2]
    assert [tuple(row)[3:] for row in scheduled.expired_between_runs(spark, f"{scratch}/runs").collect()] == [(5, 6)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sizes_over_runs_within_two_percent(spark, scale, scratch):
    landed = scheduled.incremental_batch_landing(spark, tables(scale), root=scratch)
    found = {row.run: row for row in scheduled.run_sizes(spark, scratch).collect()}
    total = found.pop(None)
    assert set(found) == set(scheduled.completed_runs(spark, scratch))
    for name in ("records", "tombstones", "payload_bytes"):
        assert total[name] == sum(row[name] for row in found.values())
    assert total.records - total.tombstones == landed.count()
    ranges = [f"{folder}/ranges" for folder in scheduled.completed_runs(spark, scratch).values()]
    rows = read_topic(spark, archive(tables(scale), DEFAULT_TOPIC), ranges=spark.read.parquet(*ranges), columns=["value"])
    sizes = sorted(len(row.value) for row in rows.where("value IS NOT NULL").select("value").collect())
    for share, size in ((0.5, total.p50_bytes), (0.9, total.p90_bytes), (0.99, total.p99_bytes)):
        low, high = bisect.bisect_left(sizes, size), bisect.bisect_right(sizes, size)
        assert low < high and low - 0.02 * len(sizes) - 1 <= share * len(sizes) <= high + 0.02 * len(sizes) + 1


def test_sizes_without_payloads(spark, scratch):
    envelopes(spark, [(0, 0, None)]).write.parquet(f"{scratch}/archive")
    retained = spark.createDataFrame([("t", 0, 0, 1)], "topic string, partition int, start_offset long, end_offset long")
    scheduled.land_new_records(spark, TopicArchive(f"{scratch}/archive", "t"), retained, f"{scratch}/runs", "only")
    rows = {tuple(row) for row in scheduled.run_sizes(spark, f"{scratch}/runs").collect()}
    assert rows == {("only", 1, 1, 0, None, None, None), (None, 1, 1, 0, None, None, None)}


def test_no_runs(spark, scratch):
    assert scheduled.read_runs(spark, scratch).count() == 0
    assert scheduled.expired_between_runs(spark, scratch).count() == 0
    with pytest.raises(ValueError, match="name"):
        scheduled.land_new_records(spark, TopicArchive("unused", "t"), None, scratch, "a/b")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_completeness_audit(spark, scale):
    folder = tables(scale)
    assert_same(landings.landing_completeness_audit(spark, folder), folder, landings.LANDING_COMPLETENESS_SQL)
