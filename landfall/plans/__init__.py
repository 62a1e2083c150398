"""End-to-end jobs and reports, each a declarative Spark plan over the topic tables.

Every job here takes ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame.  ``tables_dir`` is a folder holding the Parquet tables
``topic_records`` (the topic archive), ``partition_offsets`` (broker offset
snapshots), ``stream_progress`` (the streaming progress log) and
``ingest_jobs`` (job settings).  Reports can also be handed those tables as
DataFrames (``records=``, ``progress=``, ``offsets=``).
"""
