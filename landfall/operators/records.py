"""One row per record: dropping redelivered copies from an archive.

An archive can hold the same record (topic, partition, offset) more than once;
the copies are equal in every column.  Deduplication hashes on all three key
columns, so one hot partition is spread over every shuffle partition instead of
landing in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from landfall.sources.envelope import RECORD_KEY


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record (topic, partition, offset).

    Copies of a record are equal in every column, so a table is deduplicated
    with ``distinct()``: a hash aggregation on all columns, hash-partitioned on
    them, which spreads a hot partition over every task and needs no sort
    (a ``first()`` per column over binary payloads would force a sort-based
    aggregation).  On a stream this is a stateful deduplication keyed on the
    record key only, so no row is ever dropped as late; its state grows with
    the number of records, the price of exact once-only output from a source
    with copies.  A Kafka source needs no such step.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(RECORD_KEY))
    return df.distinct()


def unseen_records(records: DataFrame, offsets: int) -> DataFrame:
    """A stream's records without copies, remembered by a bitmap for each block of ``offsets`` offsets.

    ``distinct_records`` keeps a state entry for every record; this keeps one bit, and one
    entry for each block.  In return the rows pass through Python workers, so it pays for
    streams that run long enough for their state to matter.  Offsets start at 0.
    """
    if offsets <= 0 or offsets % 8:
        raise ValueError("a block holds a positive multiple of 8 offsets")
    # As numbers, times do not depend on any time zone on their way through Python.
    stamps = [field.name for field in records.schema if field.dataType.typeName() == "timestamp"]
    rows = records.withColumns({name: F.unix_micros(name) for name in stamps})
    columns, schema = rows.columns, rows.schema

    def unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.frombuffer(state.get[0], np.uint8).copy() if state.exists else np.zeros(offsets // 8, np.uint8)
        for frame in frames:
            frame = frame.drop_duplicates("offset")
            place = frame["offset"].to_numpy() % offsets
            byte, bit = place // 8, (1 << place % 8).astype(np.uint8)
            new = seen[byte] & bit == 0
            np.bitwise_or.at(seen, byte, bit)
            yield frame.loc[new, columns]
        state.update((seen.tobytes(),))

    blocks = rows.withColumn("_block", F.floor(F.col("offset") / F.lit(offsets))).groupBy("topic", "partition", "_block")
    kept = blocks.applyInPandasWithState(unseen, schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return kept.withColumns({name: F.timestamp_micros(name) for name in stamps})


def record_facts(df: DataFrame, *group_keys: str, **facts: Column) -> DataFrame:
    """Collapse copies to one row per record key (and ``group_keys``) keeping small facts.

    Each fact is an expression over one row; copies are equal, so ``first`` of
    any copy is the record's value.  Only the key and the facts cross the
    shuffle, never the payload, and map-side partial aggregation drops most
    copies before it.  ``copies`` holds the number of rows of the record.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    aggs += [F.first(expr, ignorenulls=False).alias(name) for name, expr in facts.items()]
    return df.groupBy(*group_keys, *RECORD_KEY).agg(*aggs)


def decode_payload(df: DataFrame) -> DataFrame:
    """Keep only the payload, as text: one ``value`` string column, on tables and streams.

    Invalid UTF-8 is repaired with U+FFFD instead of failing, tombstones stay
    NULL, and nothing is trimmed or dropped.
    """
    from landfall.functions.payload import payload_text

    return df.select(payload_text("value").alias("value"))
