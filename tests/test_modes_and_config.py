"""Mode comparison, run metrics and configured jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from landfall.plans import job_config as jc
from landfall.plans import modes
from tests.oracle import assert_same

CASES = [
    (jc.ingest_config_check, jc.INGEST_CONFIG_CHECK_SQL),
    (jc.reused_output_guard, jc.REUSED_OUTPUT_GUARD_SQL),
    (modes.compare_batch_stream, modes.COMPARE_BATCH_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    from tests.conftest import tables

    folder = tables(scale)
    assert_same(job(spark, folder), folder, sql)


def test_ingest_run_metrics(spark, sf001):
    assert_same(modes.ingest_run_metrics(spark, sf001), sf001, modes.INGEST_RUN_METRICS_SQL)


def test_ingest_and_compare_modes(spark, sf001):
    assert_same(modes.ingest_and_compare_modes(spark, sf001), sf001, modes.INGEST_AND_COMPARE_MODES_SQL)


def test_run_configured_ingest(spark, sf001):
    assert_same(jc.run_configured_ingest(spark, sf001), sf001, jc.CONFIGURED_INGEST_LANDED_SQL)


def test_refused_jobs_listed_before_any_start(spark, sf001):
    refused = {r.job_name for r in jc.refused_jobs(spark, sf001).collect()}
    assert "notes_to_csv" in refused  # its output holds another checkpoint's batches
    assert "telemetry_snapshot" not in refused


def test_compare_detects_one_lost_and_one_duplicated_row(spark):
    from landfall.operators.compare import compare_multisets

    batch = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "value string")
    stream = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "value string")
    row = compare_multisets(batch, stream).collect()[0]
    assert (row.batch_rows, row.stream_rows, row.only_in_batch, row.only_in_stream) == (4, 4, 1, 1)


def test_configured_capped_stream_job_lands_every_record(spark, sf001, scratch):
    """A table folder with job settings made up for this test: one capped stream, one bad job."""
    from landfall.plans.tables import load, table_path

    for name in ("topic_records", "partition_offsets", "stream_progress"):
        load(spark, sf001, name).write.parquet(table_path(scratch, name))
    jobs = [
        ("notes_capped", "stream", "support-notes", "earliest", "/out/notes", "/ckpt/notes", None, 100),
        ("bad_cap", "stream", "support-notes", "earliest", "/out/bad", "/ckpt/bad", None, 0),
    ]
    spark.createDataFrame(
        jobs,
        "job_name string, mode string, topic string, starting_offsets string, output_dir string, "
        "checkpoint_dir string, wait_ms bigint, max_records_per_batch bigint",
    ).write.parquet(table_path(scratch, "ingest_jobs"))
    assert {(r.job_name, r.rule) for r in jc.ingest_config_check(spark, scratch).collect()} == {("bad_cap", "bad_batch_cap")}
    assert_same(jc.run_configured_ingest(spark, scratch), scratch.replace("file:", ""), jc.CONFIGURED_INGEST_LANDED_SQL)
