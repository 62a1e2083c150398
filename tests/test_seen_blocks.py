"""Streams that remember by bitmaps which records they have read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landfall.operators.records import unseen_records
from landfall.plans.stream_jobs import ingest_stream
from landfall.plans.tables import DEFAULT_TOPIC, load
from landfall.sinks.csv import read_landed
from landfall.sources.archive import TopicArchive
from tests.conftest import tables

BLOCK = 1 << 12


def test_capped_runs_keep_the_bitmaps(spark, sf001, scratch):
    rows = load(spark, sf001, "topic_records").where(F.col("topic") == DEFAULT_TOPIC)
    rows.write.parquet(f"{scratch}/source")
    source = TopicArchive(f"{scratch}/source", DEFAULT_TOPIC, seen_block=BLOCK)
    for cap in (None, 1_000):
        ingest_stream(spark, source, f"{scratch}/out", f"{scratch}/checkpoint", drain=True, max_records_per_batch=cap)
    landed = rows.where("value IS NOT NULL").select("partition", "offset").distinct().count()
    assert read_landed(spark, f"{scratch}/out").count() == landed


def test_blocks_of_whole_bytes(spark, sf001):
    with pytest.raises(ValueError, match="multiple of 8"):
        unseen_records(load(spark, sf001, "topic_records"), 12)
