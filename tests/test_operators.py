"""Operators against brute-force versions on small rows built here (with odd rows: NULLs, ties, copies)."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from landfall.operators import asof, ranges
from landfall.operators.records import distinct_records
from landfall.plans.tables import load
from landfall.sources.archive import read_blocks, write_blocks

T0 = dt.datetime(2026, 3, 1)


def make_records(spark, seed=3):
    rnd = random.Random(seed)
    rows = []
    for p in range(3):
        for o in rnd.sample(range(0, 400), 150):
            v = None if rnd.random() < 0.05 else bytes([rnd.randrange(256) for _ in range(rnd.randrange(5))])
            rows.append(("t", p, o, v))
            if rnd.random() < 0.05:
                rows.append(("t", p, o, v))  # a redelivered copy
    rows.append(("u", 0, 5, b"other topic"))
    return rows, spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


def make_ranges(spark, seed=4):
    rnd = random.Random(seed)
    rows = []
    for i in range(40):
        p = rnd.randrange(4)
        a = rnd.randrange(-10, 420)
        b = a + rnd.randrange(-3, 120)
        rows.append((i, "t", p, a, b))
    return rows, spark.createDataFrame(rows, "rid int, topic string, partition int, start_offset bigint, end_offset bigint")


def brute_pairs(recs, rngs):
    out = []
    for rid, t, p, a, b in rngs:
        for rt, rp, o, v in recs:
            if rt == t and rp == p and a <= o < b:
                out.append((rid, rt, rp, o, v))
    return sorted(out, key=repr)


@pytest.mark.parametrize("width,broadcast_rows", [(65536, 2_000_000), (7, 2_000_000), (7, None), (1, 0)])
def test_records_in_ranges_equals_brute_force(spark, width, broadcast_rows):
    recs, rdf = make_records(spark)
    rngs, gdf = make_ranges(spark)
    got = ranges.records_in_ranges(rdf, gdf, bucket_width=width, broadcast_rows=broadcast_rows)
    got_rows = sorted(((r.rid, r.topic, r.partition, r.offset, r.value) for r in got.collect()), key=repr)
    assert got_rows == brute_pairs(recs, rngs)


@pytest.mark.parametrize("local_rows,broadcast_rows", [(5_000, 2_000_000), (2, 2_000_000), (2, 0)])
def test_records_outside_all_ranges_equal_brute_force(spark, monkeypatch, local_rows, broadcast_rows):
    monkeypatch.setattr(ranges, "DEFAULT_LOCAL_ROWS", local_rows)
    recs, rdf = make_records(spark)
    rngs, gdf = make_ranges(spark)
    # Rows without a full key lie in no range; copies stay.
    odd = [(None, 0, 5, b"x"), ("t", None, 5, b"x"), ("t", 0, None, b"x"), ("t", 0, None, b"x")]
    got = ranges.records_in_ranges(rdf.union(spark.createDataFrame(odd, rdf.schema)), gdf, broadcast_rows=broadcast_rows, how="left_anti")
    inside = {pair[1:4] for pair in brute_pairs(recs, rngs)}
    assert sorted((tuple(row) for row in got.collect()), key=repr) == sorted([*(row for row in recs if row[:3] not in inside), *odd], key=repr)


@pytest.mark.parametrize("block,width,broadcast_rows", [(100, None, 2_000_000), (64, 16, 2_000_000), (50, 7, None), (1000, 10, 0)])
def test_ranges_of_an_archive_in_blocks_equal_brute_force(spark, scratch, block, width, broadcast_rows):
    recs, rdf = make_records(spark)
    envelopes = rdf.selectExpr("cast(null AS binary) AS key", "value", "topic", "partition", "offset", "current_timestamp() AS timestamp", "0 AS timestampType")
    write_blocks(envelopes, scratch, offsets=block)
    rngs, gdf = make_ranges(spark)
    records = ranges.record_columns(read_blocks(spark, scratch, offsets=block), "value")
    got = ranges.records_in_ranges(records, gdf, bucket_width=width, broadcast_rows=broadcast_rows)
    assert sorted(((r.rid, r.topic, r.partition, r.offset, r.value) for r in got.collect()), key=repr) == brute_pairs(recs, rngs)


def test_topics_and_partitions_reach_the_scan(spark, sf001, long_plans):
    spans = spark.createDataFrame([("t", p, 10 * p, 10 * p + 5) for p in range(3)], "topic string, partition int, start_offset long, end_offset long")
    for broadcast_rows in (2_000_000, None):
        found = ranges.records_in_ranges(load(spark, sf001, "topic_records"), spans, broadcast_rows=broadcast_rows)
        plan = found._jdf.queryExecution().executedPlan().toString()
        pushed = plan[plan.index("PushedFilters") :]
        assert "EqualTo(topic,t)" in pushed and "EqualTo(partition,2)" in pushed and "GreaterThanOrEqual(offset,20)" in pushed


@pytest.mark.parametrize("predicate_ranges", [256, 0])
def test_filter_to_ranges_keeps_each_row_once(spark, predicate_ranges):
    recs, rdf = make_records(spark)
    rngs, gdf = make_ranges(spark)
    got = ranges.filter_to_ranges(rdf, gdf, predicate_ranges=predicate_ranges)
    want = sorted((r for r in recs if any(r[0] == t and r[1] == p and a <= r[2] < b for _, t, p, a, b in rngs)), key=repr)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want


def test_range_record_counts_count_distinct_records(spark):
    recs, rdf = make_records(spark)
    rngs, gdf = make_ranges(spark)
    got = {r.rid: (r.records, r.tombstones, r.payload_bytes) for r in ranges.range_record_counts(rdf, gdf, ["rid"], bucket_width=16).collect()}
    want = {}
    for rid, t, p, a, b in rngs:
        inside = {(rt, rp, o): v for rt, rp, o, v in recs if rt == t and rp == p and a <= o < b}
        if inside:
            want[rid] = (len(inside), sum(v is None for v in inside.values()), sum(len(v or b"") for v in inside.values()))
    assert got == want


@pytest.mark.parametrize("bucket_seconds", [86_400, 60, 1])
def test_asof_latest_equals_brute_force(spark, bucket_seconds):
    rnd = random.Random(5)
    right = []
    for k in range(3):
        for _ in range(30):
            t = T0 + dt.timedelta(seconds=rnd.randrange(0, 600))
            right.append((k, t, rnd.randrange(1000)))
    right.append(right[0])  # an exact repeat, as snapshots can repeat
    left = [(i, rnd.randrange(4), T0 + dt.timedelta(seconds=rnd.randrange(-60, 700))) for i in range(200)]
    left.append((999, 0, right[5][1]))  # equal times: the bound is inclusive
    ldf = spark.createDataFrame(left, "id int, k int, lt timestamp")
    rdf = spark.createDataFrame(right, "k int, rt timestamp, val int")
    got = {r.id: r.val for r in asof.asof_latest(ldf, rdf, by=["k"], left_time="lt", right_time="rt", right_columns=["val"], bucket_seconds=bucket_seconds).collect()}
    for i, k, lt in left:
        cands = [(t, v) for kk, t, v in right if kk == k and t <= lt]
        if not cands:
            assert got[i] is None
        else:
            best_t = max(t for t, _ in cands)
            assert got[i] in {v for t, v in cands if t == best_t}
    assert len(got) == len(left)


def test_distinct_records_drops_only_copies(spark):
    recs, rdf = make_records(spark)
    assert sorted((tuple(r) for r in distinct_records(rdf).collect()), key=repr) == sorted(set(recs), key=repr)


def test_bounded_broadcast_respects_the_limit(spark):
    df = spark.range(10)

    def hinted(d):
        return "broadcast" in d._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(ranges.bounded_broadcast(df, 10))
    assert not hinted(ranges.bounded_broadcast(df, 9))
    small = ranges.collect_bounded(df, 10)
    assert small is not None and len(small) == 10
    assert ranges.collect_bounded(df, 9) is None


def test_localized_timestamps_survive_a_clock_change(spark):
    """Instants in the repeated hour of a daylight-saving change keep their exact value."""
    import os
    import time as _time

    old_tz = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    _time.tzset()
    try:
        df = spark.sql(
            "SELECT timestamp_micros(1636263000000000 + id * 900000000) AS ts, id FROM range(12)"
        )  # 2021-11-07 05:30 UTC onwards, across the New York fall-back hour
        want = [r.m for r in df.select(F.unix_micros("ts").alias("m")).orderBy("id").collect()]
        got = [r.m for r in ranges.localize(df).select(F.unix_micros("ts").alias("m"), "id").orderBy("id").collect()]
        assert got == want
    finally:
        if old_tz is None:
            del os.environ["TZ"]
        else:
            os.environ["TZ"] = old_tz
        _time.tzset()


def test_compare_multisets_equals_counter_arithmetic(spark):
    from collections import Counter

    from landfall.operators.compare import compare_multisets

    rnd = random.Random(11)
    values = [None, "", "a", "b", "a,b", "x" * 50]
    for _ in range(5):
        left = [rnd.choice(values) for _ in range(rnd.randrange(0, 40))]
        right = [rnd.choice(values) for _ in range(rnd.randrange(0, 40))]
        ldf = spark.createDataFrame([(v,) for v in left], "value string")
        rdf = spark.createDataFrame([(v,) for v in right], "value string")
        row = compare_multisets(ldf, rdf).collect()[0]
        lc, rc = Counter(left), Counter(right)
        assert (row.batch_rows, row.stream_rows) == (len(left), len(right))
        assert row.only_in_batch == sum((lc - rc).values())
        assert row.only_in_stream == sum((rc - lc).values())


def shuffled(df) -> str:
    """What the shuffles of a plan carry."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return "".join(part.split("Arguments")[0] for part in re.split(r"\n(?=\(\d+\) )", plan) if re.match(r"\(\d+\) Exchange", part))


def test_equal_sides_shuffle_only_sums_of_buckets(spark, monkeypatch):
    from landfall.operators import compare

    rows = spark.range(20_000).select(F.concat(F.lit("payload "), F.col("id") % 5_000).alias("value"))
    backwards = spark.range(20_000).select(F.concat(F.lit("payload "), (19_999 - F.col("id")) % 5_000).alias("value"))
    seen = []
    bucket_sums = compare.bucket_sums
    monkeypatch.setattr(compare, "bucket_sums", lambda df: seen.append(bucket_sums(df)) or seen[-1])
    same = compare.compare_multisets(rows, backwards)
    assert tuple(same.first()) == (20_000, 20_000, 0, 0) and not shuffled(same)
    assert "sum" in shuffled(seen[0]) and "value" not in shuffled(seen[0]) and "digest" not in shuffled(seen[0])
    changed = rows.withColumn("value", F.when(F.rand(1) < 0, "x").when(F.col("value") == "payload 77", "payload 78").otherwise(F.col("value")))
    found = compare.compare_multisets(rows, changed)
    assert tuple(found.first()) == (20_000, 20_000, 4, 4)
    assert "digest" in shuffled(found) and "value" not in shuffled(found)


def test_comparing_modes_shuffles_no_payload(spark, sf001):
    from landfall.plans.modes import compare_batch_stream

    found = shuffled(compare_batch_stream(spark, sf001))
    assert "digest" in found and "value" not in found


def test_broadcast_beyond_the_local_copy_is_still_size_checked(spark):
    import os

    df = spark.range(6000)

    def hinted(d):
        return "broadcast" in d._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(ranges.bounded_broadcast(df, 10_000))  # above the local copy, proven by a count
    assert not hinted(ranges.bounded_broadcast(df, 5_999))
    assert ranges.localize(df, 10) is df
    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "ingest_jobs.parquet"))
    local = ranges.localize(source, 100)
    plan = local._jdf.queryExecution().analyzed().toString()
    assert "parquet" not in plan.lower()  # rebuilt from the fetched rows, not read again
    assert local.count() == source.count()
