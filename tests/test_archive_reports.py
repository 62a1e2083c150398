"""Archive reports against DuckDB statements, and the quantile report against exact ranks."""

from __future__ import annotations

import bisect

import pytest

from landfall.plans import archive_reports as ar
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (ar.partition_ingest_metrics, ar.PARTITION_INGEST_METRICS_SQL),
    (ar.offset_gap_report, ar.OFFSET_GAP_REPORT_SQL),
    (ar.duplicate_record_report, ar.DUPLICATE_RECORD_REPORT_SQL),
    (ar.csv_roundtrip_loss_report, ar.CSV_ROUNDTRIP_LOSS_REPORT_SQL),
    (ar.retained_snapshot_as_of, ar.RETAINED_SNAPSHOT_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    from tests.conftest import tables

    folder = tables(scale)
    assert_same(job(spark, folder), folder, sql)


def test_gaps_with_tiny_buckets_equal_plain_neighbours(spark, sf001):
    """Buckets of 7 offsets force most neighbours across bucket edges; the result must not change."""
    assert_same(ar.offset_gap_report(spark, sf001, bucket_width=7), sf001, ar.OFFSET_GAP_REPORT_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_size_quantiles_within_one_percent(spark, scale):
    from tests.conftest import tables

    folder = tables(scale)
    got = {r.topic: r for r in ar.payload_size_quantiles(spark, folder).collect()}
    _, rows = duckdb_rows(
        folder,
        'SELECT topic, octet_length(value) FROM (SELECT DISTINCT * FROM topic_records) WHERE value IS NOT NULL',
    )
    lengths: dict[str, list[int]] = {}
    for topic, n in rows:
        lengths.setdefault(topic, []).append(n)
    assert set(got) == set(lengths)
    for topic, values in lengths.items():
        values.sort()
        row = got[topic]
        n = len(values)
        assert row.records == n and row.max_bytes == values[-1]
        for q, v in ((0.5, row.p50_bytes), (0.9, row.p90_bytes), (0.99, row.p99_bytes)):
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            # some rank of an element equal to v lies within 1% of n of the exact rank
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (topic, q, v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_skew_report(spark, scale):
    from tests.conftest import tables

    folder = tables(scale)
    assert_same(ar.key_skew_report(spark, folder), folder, ar.KEY_SKEW_REPORT_SQL)


@pytest.mark.parametrize("width", [65536, 5])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timestamp_lateness_report(spark, scale, width):
    from tests.conftest import tables

    folder = tables(scale)
    assert_same(ar.timestamp_lateness_report(spark, folder, bucket_width=width), folder, ar.TIMESTAMP_LATENESS_REPORT_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_hourly_volume(spark, scale):
    from tests.conftest import tables

    folder = tables(scale)
    assert_same(ar.topic_hourly_volume(spark, folder), folder, ar.TOPIC_HOURLY_VOLUME_SQL)


@pytest.mark.parametrize("as_of", ["2026-03-08 00:00:00", "2026-03-03 07:59:47.5", "2020-01-01 00:00:00"])
def test_retained_snapshot_at_a_given_time(spark, sf001, as_of):
    import datetime as dt

    from landfall.plans.duckdb_text import RECORDS_CTE, snapshot_cte

    sql = ar.RETAINED_SNAPSHOT_AS_OF_SQL.replace(snapshot_cte(), snapshot_cte(f"TIMESTAMPTZ '{as_of}+00'"))
    assert RECORDS_CTE in sql and f"TIMESTAMPTZ '{as_of}+00'" in sql
    aware = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    assert_same(ar.retained_snapshot_as_of(spark, sf001, as_of=aware), sf001, sql)


@pytest.mark.parametrize(
    "job,columns",
    [
        (ar.duplicate_record_report, "struct<topic:string,partition:int,offset:bigint>"),
        (ar.offset_gap_report, "struct<topic:string,partition:int,offset:bigint>"),
        (ar.key_skew_report, "struct<key:binary,topic:string,partition:int,offset:bigint>"),
    ],
    ids=["duplicates", "gaps", "key_skew"],
)
def test_reports_read_only_the_columns_they_need(spark, sf001, job, columns):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert f"ReadSchema: {columns}" in plan
    assert "value:binary" not in plan.split("ReadSchema: ")[1].split("\n")[0]


@pytest.mark.parametrize("job", [ar.offset_gap_report, ar.timestamp_lateness_report], ids=["gaps", "lateness"])
def test_copies_collapse_before_the_bucket_window(spark, sf001, job):
    """An aggregation sits under every window, so repeated rows never reach a window task together."""
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    windows = [i for i, line in enumerate(lines) if "Window [" in line]
    aggregates = [i for i, line in enumerate(lines) if "HashAggregate" in line]
    assert windows and aggregates
    assert all(any(a > w for a in aggregates) for w in windows)


def test_reports_run_on_a_bucketed_archive_without_the_key_shuffle(spark, sf001, scratch):
    import uuid

    from landfall.plans.tables import load
    from landfall.sources.archive import write_bucketed_archive

    table = f"archive_{uuid.uuid4().hex[:8]}"
    write_bucketed_archive(load(spark, sf001, "topic_records"), table, scratch, buckets=8)
    records = spark.table(table)
    dup = ar.duplicate_record_report(spark, sf001, records=records)
    assert "Exchange" not in dup._jdf.queryExecution().executedPlan().toString()
    assert_same(dup, sf001, ar.DUPLICATE_RECORD_REPORT_SQL)
    assert_same(ar.partition_ingest_metrics(spark, sf001, records=records), sf001, ar.PARTITION_INGEST_METRICS_SQL)
    assert_same(ar.offset_gap_report(spark, sf001, records=records), sf001, ar.OFFSET_GAP_REPORT_SQL)
