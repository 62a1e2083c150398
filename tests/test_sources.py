"""Source descriptions: Kafka reader options and archive paths."""

from __future__ import annotations

import pytest

from landfall.sources.archive import TopicArchive
from landfall.sources.kafka import KafkaTopic, kafka_reader_options


def test_batch_options_read_earliest_to_latest():
    opts = kafka_reader_options(KafkaTopic("broker:9092", "events"), streaming=False)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
        "failOnDataLoss": "true",
    }


def test_stream_options_start_earliest_and_cap_batches():
    opts = kafka_reader_options(KafkaTopic("b:1", "events", max_offsets_per_trigger=500), streaming=True)
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "500"
    assert "endingOffsets" not in opts


def test_batch_cannot_start_at_latest():
    with pytest.raises(ValueError):
        kafka_reader_options(KafkaTopic("b:1", "t", starting_offsets="latest"), streaming=False)


def test_pass_through_options_win():
    opts = kafka_reader_options(KafkaTopic("b:1", "t", options={"kafka.security.protocol": "SSL"}), streaming=True)
    assert opts["kafka.security.protocol"] == "SSL"


def test_single_file_archive_streams_from_its_folder():
    assert TopicArchive("/data/x/topic_records.parquet", "t").folder_and_pattern() == ("/data/x", "topic_records.parquet")
    assert TopicArchive("/data/archive", "t").folder_and_pattern() == ("/data/archive", None)


class _RecordingReader:
    """Stands in for Spark's reader to capture what a Kafka read asks for."""

    def __init__(self, spark, calls):
        self.spark, self.calls = spark, calls

    def format(self, name):
        self.calls["format"] = name
        return self

    def options(self, **opts):
        self.calls.setdefault("options", {}).update(opts)
        return self

    def load(self):
        from landfall.sources.envelope import ENVELOPE_SCHEMA

        return self.spark.createDataFrame([], ENVELOPE_SCHEMA)


class _SessionWithRecordingReader:
    def __init__(self, spark, calls):
        self.read = _RecordingReader(spark, calls)
        self.readStream = _RecordingReader(spark, calls)


def test_kafka_reads_ask_for_the_connector_with_earliest_offsets(spark):
    from landfall.sources.envelope import ENVELOPE_COLUMNS
    from landfall.sources.kafka import read_kafka, stream_kafka

    calls: dict = {}
    fake = _SessionWithRecordingReader(spark, calls)
    df = read_kafka(fake, KafkaTopic("b:9092", "events"))
    assert calls["format"] == "kafka"
    assert calls["options"]["startingOffsets"] == "earliest" and calls["options"]["endingOffsets"] == "latest"
    assert tuple(df.columns) == ENVELOPE_COLUMNS
    calls.clear()
    stream_kafka(fake, KafkaTopic("b:9092", "events", max_offsets_per_trigger=10))
    assert calls["options"]["maxOffsetsPerTrigger"] == "10" and "endingOffsets" not in calls["options"]


def test_offsets_map_refuses_conflicting_rows(spark):
    from landfall.sources.kafka import kafka_offsets_json

    df = spark.createDataFrame([("t", 0, 5), ("t", 0, 6)], "topic string, partition int, offset bigint")
    with pytest.raises(ValueError):
        kafka_offsets_json(df)


def test_topic_patterns_subscribe_by_pattern():
    opts = kafka_reader_options(KafkaTopic("b:1", "orders-.*", pattern=True), streaming=True)
    assert opts["subscribePattern"] == "orders-.*" and "subscribe" not in opts
