"""One entry point for both kinds of topic source."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Union

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.ranges import filter_to_ranges
from landfall.operators.records import distinct_records, unseen_records
from landfall.sources.archive import BucketedArchive, TopicArchive, read_archive, read_bucketed_archive, stream_archive
from landfall.sources.envelope import RECORD_KEY
from landfall.sources.kafka import KafkaTopic, read_kafka, stream_kafka

TopicSource = Union[KafkaTopic, TopicArchive, BucketedArchive]


def read_topic(spark: SparkSession, source: TopicSource, *, ranges: DataFrame | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """The topic as a bounded table of envelopes, one row per record.

    For Kafka the connector resolves the earliest retained and the latest
    offsets at run time.  For an archive, ``ranges`` (topic, partition,
    start_offset, end_offset) gives those bounds, usually from
    ``landfall.operators.snapshot.snapshot_ranges``; without it every archived
    record is read.  Archive copies are dropped after the range filter, so the
    deduplicating shuffle only carries records that are kept.  With ``columns``
    only those and the record key are read, shuffled and returned.
    """
    kept = list(dict.fromkeys([*RECORD_KEY, *columns])) if columns else None
    if isinstance(source, KafkaTopic):
        if ranges is not None:
            raise ValueError("Kafka reads take their bounds from starting_offsets and ending_offsets")
        records = read_kafka(spark, source)
        return records.select(*kept) if kept else records
    if isinstance(source, BucketedArchive):
        records = read_bucketed_archive(spark, source)
    else:
        records = read_archive(spark, source)
    if ranges is not None:
        records = filter_to_ranges(records, ranges)
    if kept:
        records = records.select(*kept)
    if source.may_repeat:
        records = distinct_records(records)
    return records


def stream_topic(
    spark: SparkSession,
    source: TopicSource,
    *,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as an unbounded table of envelopes, one row per record."""
    if isinstance(source, KafkaTopic):
        return stream_kafka(spark, source)
    if isinstance(source, BucketedArchive):
        source = TopicArchive(source.path, source.topic, may_repeat=source.may_repeat)
    records = stream_archive(
        spark, source, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger
    )
    if not source.may_repeat:
        return records
    return unseen_records(records, source.seen_block) if source.seen_block else distinct_records(records)
