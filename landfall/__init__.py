"""landfall: land message-topic records as CSV with Spark, in batch and streaming mode.

A topic is read either from Kafka (the Spark Kafka connector) or from a Parquet
archive of record envelopes.  Payload bytes are decoded to text, written as
headerless CSV, and the same DataFrame pipeline runs as a one-off batch snapshot
or as a checkpointed Structured Streaming query.  Around the ingest itself the
package offers operational reports over the archive, the broker's offset
snapshots and the streaming progress log: data loss, lag, resume points,
replays, duplicate and gap reports, and checks that batch and stream landed the
same data.
"""

from landfall.sources.envelope import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA

__all__ = ["ENVELOPE_COLUMNS", "ENVELOPE_SCHEMA"]
