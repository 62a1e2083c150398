"""Kafka topics through Spark's Kafka connector (spark-sql-kafka-0-10).

The connector jar is supplied by the deployment, for example with
``--packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>``.
Kafka never delivers a (topic, partition, offset) twice within one read, so no
deduplication is needed on this path and the batch job stays shuffle-free.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.envelope import select_envelope


@dataclass(frozen=True)
class KafkaTopic:
    """A subscribed Kafka topic.

    starting_offsets: "earliest" (the earliest retained offset) or "latest", or a
        per-partition JSON map.  A stream uses it only when its checkpoint is new.
    ending_offsets: batch reads only; "latest" means the end at run time.
    fail_on_data_loss: fail when needed offsets have expired instead of skipping them.
    max_offsets_per_trigger: cap on offsets per micro-batch (streams only).
    min_partitions: split large offset ranges over more Spark tasks.
    options: further reader options passed through unchanged.
    pattern: ``topic`` is a Java regular expression; every matching topic is
        read (``subscribePattern``), including topics created later by a stream.
    """

    bootstrap_servers: str
    topic: str
    starting_offsets: str = "earliest"
    ending_offsets: str = "latest"
    fail_on_data_loss: bool = True
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    pattern: bool = False


def kafka_reader_options(source: KafkaTopic, *, streaming: bool) -> dict[str, str]:
    """The reader options for a batch or a streaming read of the topic."""
    opts = {
        "kafka.bootstrap.servers": source.bootstrap_servers,
        ("subscribePattern" if source.pattern else "subscribe"): source.topic,
        "startingOffsets": source.starting_offsets,
        "failOnDataLoss": "true" if source.fail_on_data_loss else "false",
    }
    if streaming:
        if source.max_offsets_per_trigger is not None:
            if source.max_offsets_per_trigger <= 0:
                raise ValueError("max_offsets_per_trigger must be positive")
            opts["maxOffsetsPerTrigger"] = str(int(source.max_offsets_per_trigger))
    else:
        if source.starting_offsets == "latest":
            raise ValueError("a batch read cannot start at 'latest'")
        opts["endingOffsets"] = source.ending_offsets
    if source.min_partitions is not None:
        opts["minPartitions"] = str(int(source.min_partitions))
    opts.update({str(k): str(v) for k, v in source.options.items()})
    return opts


def read_kafka(spark: SparkSession, source: KafkaTopic) -> DataFrame:
    """Every retained record from starting to ending offsets, as envelopes."""
    reader = spark.read.format("kafka").options(**kafka_reader_options(source, streaming=False))
    return select_envelope(reader.load())


def stream_kafka(spark: SparkSession, source: KafkaTopic) -> DataFrame:
    """The topic as an unbounded table of envelopes."""
    reader = spark.readStream.format("kafka").options(**kafka_reader_options(source, streaming=True))
    return select_envelope(reader.load())


# Most partitions an offsets map may name; Kafka clusters stay far below this per topic.
MAX_OFFSET_MAP_PARTITIONS = 100_000


def kafka_offsets_json(offsets: DataFrame, column: str = "offset") -> str:
    """A ``startingOffsets`` / ``endingOffsets`` map for the connector from (topic, partition, ``column``) rows.

    For example the committed end offsets of a stream (from its progress log)
    pin a batch read to exactly what the stream has landed, so batch and
    stream can be compared on a live topic.  The table has one row per
    partition, checked against ``MAX_OFFSET_MAP_PARTITIONS`` before it is fetched.
    """
    rows = offsets.select("topic", "partition", column).limit(MAX_OFFSET_MAP_PARTITIONS + 1).collect()
    if len(rows) > MAX_OFFSET_MAP_PARTITIONS:
        raise ValueError("too many partitions for an offsets map")
    mapping: dict[str, dict[str, int]] = {}
    for row in rows:
        partitions = mapping.setdefault(row["topic"], {})
        key = str(int(row["partition"]))
        if key in partitions and partitions[key] != int(row[column]):
            raise ValueError(f"two offsets for {row['topic']} partition {key}")
        partitions[key] = int(row[column])
    return json.dumps(mapping, sort_keys=True)
