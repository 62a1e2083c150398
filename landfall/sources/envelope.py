"""The record envelope: the fixed seven-column schema a topic source delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Column names and types of Spark's Kafka source, in the order it delivers them.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)

# (topic, partition, offset) identifies a record.
RECORD_KEY = ("topic", "partition", "offset")


def select_envelope(df: DataFrame) -> DataFrame:
    """Return the seven envelope columns in their canonical order and types.

    Reading a Parquet archive partitioned by topic and partition moves those two
    columns to the end; this puts them back so every source has one shape.
    """
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA.fields])
