"""Topic sources: Kafka through Spark's connector, or a Parquet archive of envelopes."""

from landfall.sources.archive import (
    BucketedArchive,
    TopicArchive,
    read_archive,
    read_blocks,
    read_bucketed_archive,
    stream_archive,
    write_archive,
    write_blocks,
    write_bucketed_archive,
)
from landfall.sources.envelope import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, select_envelope
from landfall.sources.kafka import KafkaTopic, kafka_offsets_json, kafka_reader_options, read_kafka, stream_kafka
from landfall.sources.topic import read_topic, stream_topic

__all__ = [
    "BucketedArchive",
    "ENVELOPE_COLUMNS",
    "ENVELOPE_SCHEMA",
    "KafkaTopic",
    "TopicArchive",
    "kafka_offsets_json",
    "kafka_reader_options",
    "read_archive",
    "read_blocks",
    "read_bucketed_archive",
    "read_kafka",
    "read_topic",
    "select_envelope",
    "stream_archive",
    "stream_kafka",
    "stream_topic",
    "write_archive",
    "write_blocks",
    "write_bucketed_archive",
]
