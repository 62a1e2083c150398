"""Reports over the topic archive itself: what each partition holds and what landing would lose.

All of them aggregate on keys that include the offset first (so a hot
partition spreads over every task), with map-side partial aggregation, and
carry only small per-record facts through the shuffle, never payloads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.payload import landing_loss, payload_length
from landfall.operators.ranges import DEFAULT_BUCKET_WIDTH, localize, offset_bucket, range_record_counts
from landfall.operators.records import record_facts
from landfall.operators.snapshot import latest_offsets
from landfall.plans.duckdb_text import RECORDS_CTE, landed_text_sql, payload_text_sql, snapshot_cte
from landfall.plans.tables import load, table_or_load
from landfall.sources.envelope import RECORD_KEY

def _records(spark: SparkSession, tables_dir: str, records: DataFrame | None) -> DataFrame:
    """The archive to report on: ``records`` if given (any envelope table, such as
    a bucketed archive table), else the folder's topic_records."""
    return load(spark, tables_dir, "topic_records") if records is None else records


# Relative rank error of the payload size quantiles (1 / accuracy).
QUANTILE_ACCURACY = 10_000


def partition_ingest_metrics(spark: SparkSession, tables_dir: str, *, records: DataFrame | None = None) -> DataFrame:
    """Per topic partition: records, repeats, tombstones, NULL keys, bytes, offset range, holes, share.

    The first look at an archive before landing it: how big each partition
    is, how much of it was redelivered or deleted, how much retention or
    compaction removed, and how evenly the topic is spread.
    """
    facts = record_facts(
        _records(spark, tables_dir, records),
        tomb=F.col("value").isNull(),
        null_key=F.col("key").isNull(),
        nbytes=payload_length("value"),
    )
    per_partition = facts.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
        F.count(F.when(F.col("tomb"), F.lit(1))).alias("tombstones"),
        F.count(F.when(F.col("null_key"), F.lit(1))).alias("null_keys"),
        F.sum("nbytes").cast("bigint").alias("payload_bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    topic_total = F.sum("records").over(Window.partitionBy("topic"))
    return per_partition.select(
        "topic",
        "partition",
        "records",
        "repeated_rows",
        "tombstones",
        "null_keys",
        "payload_bytes",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        (F.col("records") / topic_total).cast("double").alias("share"),
    )


PARTITION_INGEST_METRICS_SQL = f"""
WITH grouped AS (
  SELECT topic, "partition", "offset", count(*) AS copies,
         bool_or(value IS NULL) AS tomb, bool_or(key IS NULL) AS null_key,
         max(coalesce(octet_length(value), 0)) AS nbytes
  FROM topic_records GROUP BY topic, "partition", "offset"
), per_partition AS (
  SELECT topic, "partition", count(*) AS records, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
         count(*) FILTER (WHERE tomb) AS tombstones, count(*) FILTER (WHERE null_key) AS null_keys,
         CAST(sum(nbytes) AS BIGINT) AS payload_bytes, min("offset") AS min_offset, max("offset") AS max_offset
  FROM grouped GROUP BY topic, "partition"
)
SELECT topic, "partition", records, repeated_rows, tombstones, null_keys, payload_bytes,
       min_offset, max_offset, max_offset - min_offset + 1 - records AS missing_offsets,
       CAST(records AS DOUBLE) / sum(records) OVER (PARTITION BY topic) AS share
FROM per_partition
"""


def offset_gap_report(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH, records: DataFrame | None = None
) -> DataFrame:
    """Every run of missing offsets between the lowest and highest archived offset of a partition.

    Neighbouring offsets are found inside offset buckets of ``bucket_width``
    (a window per bucket, never per whole partition), and across buckets from
    the buckets' bounds, a summary whose size is the offset span over the width.
    """
    # Copies are collapsed first (map-side partial aggregation), so even a record
    # copied into a third of all rows reaches the bucket window as one row.
    offsets = (
        _records(spark, tables_dir, records)
        .select("topic", "partition", "offset")
        .distinct()
        .withColumn("bucket", offset_bucket("offset", bucket_width))
    )
    bucket = ["topic", "partition", "bucket"]
    in_order = Window.partitionBy(*bucket).orderBy("offset")
    whole = Window.partitionBy(*bucket)
    # One shuffle on the bucket key feeds both the neighbours inside a bucket and
    # the bucket's bounds; the second use reads the same shuffle output.
    marked = offsets.select(
        *bucket,
        "offset",
        F.lag("offset").over(in_order).alias("prev"),
        F.row_number().over(in_order).alias("rn"),
        F.min("offset").over(whole).alias("lo"),
        F.max("offset").over(whole).alias("hi"),
    )
    inner = marked.where(F.col("offset") > F.col("prev") + 1).select(
        "topic", "partition", (F.col("prev") + 1).alias("gap_start"), F.col("offset").alias("gap_end")
    )
    bounds = marked.where(F.col("rn") == 1).select(*bucket, "lo", "hi")
    across = Window.partitionBy("topic", "partition").orderBy("bucket")
    cross = (
        bounds.withColumn("prev_hi", F.lag("hi").over(across))
        .where(F.col("lo") > F.col("prev_hi") + 1)
        .select("topic", "partition", (F.col("prev_hi") + 1).alias("gap_start"), F.col("lo").alias("gap_end"))
    )
    gaps = inner.unionByName(cross)
    return gaps.select("topic", "partition", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start")).alias("missing"))


OFFSET_GAP_REPORT_SQL = """
WITH offs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
nb AS (SELECT topic, "partition", "offset",
              lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM offs)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" AS gap_end, "offset" - prev - 1 AS missing
FROM nb WHERE "offset" > prev + 1
"""


def duplicate_record_report(spark: SparkSession, tables_dir: str, *, records: DataFrame | None = None) -> DataFrame:
    """Records the archive holds more than once, with their number of copies.

    Landing drops the copies; this lists them, to trace redelivery back to the
    producer or archiver that caused it.
    """
    counts = _records(spark, tables_dir, records).groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


DUPLICATE_RECORD_REPORT_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM topic_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""


def csv_roundtrip_loss_report(spark: SparkSession, tables_dir: str, *, records: DataFrame | None = None) -> DataFrame:
    """Quarantine list: records whose payload default CSV landing drops or changes, with the kind of loss.

    The loss kind is computed map-side on every row and only lossy rows are
    deduplicated, so the shuffle is a small fraction of the archive.
    """
    lossy = _records(spark, tables_dir, records).select(*RECORD_KEY, landing_loss("value").alias("loss"))
    return lossy.where(F.col("loss").isNotNull()).distinct()


CSV_ROUNDTRIP_LOSS_REPORT_SQL = f"""
WITH {RECORDS_CTE}, t AS (
  SELECT topic, "partition", "offset", value,
         {payload_text_sql('value')} AS txt, {landed_text_sql('value')} AS landed
  FROM records
)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN landed IS NULL THEN 'becomes_null'
            WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
            ELSE 'trimmed' END AS loss
FROM t
WHERE value IS NULL OR landed IS NULL OR try(decode(value)) IS NULL OR landed <> txt
"""


def payload_size_quantiles(
    spark: SparkSession, tables_dir: str, *, accuracy: int = QUANTILE_ACCURACY, records: DataFrame | None = None
) -> DataFrame:
    """Per topic: payload count, approximate p50/p90/p99 of payload bytes, and the exact maximum.

    A topic of tombstones only has no payloads and NULL sizes.  Quantiles come from mergeable sketches (``percentile_approx``) built in
    every task and merged, so a topic of any size needs no single-task sort.
    Each quantile is an actual payload length within ``1 / accuracy`` of its rank.
    """
    facts = record_facts(
        _records(spark, tables_dir, records),
        nbytes=F.octet_length("value").cast("bigint"),
    )
    q = F.percentile_approx("nbytes", [0.5, 0.9, 0.99], accuracy)
    return facts.groupBy("topic").agg(
        F.count("nbytes").alias("records"),
        q.alias("q"),
        F.max("nbytes").alias("max_bytes"),
    ).select(
        "topic",
        "records",
        F.col("q")[0].cast("bigint").alias("p50_bytes"),
        F.col("q")[1].cast("bigint").alias("p90_bytes"),
        F.col("q")[2].cast("bigint").alias("p99_bytes"),
        "max_bytes",
    )


def retained_snapshot_as_of(
    spark: SparkSession,
    tables_dir: str,
    *,
    as_of: dt.datetime | str | None = None,
    records: DataFrame | None = None,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Per partition: the offset range a batch read at ``as_of`` would cover, with its record counts."""
    snap = localize(latest_offsets(table_or_load(spark, tables_dir, "partition_offsets", offsets), as_of))
    counts = range_record_counts(
        _records(spark, tables_dir, records),
        snap,
        ["topic", "partition"],
        start="log_start_offset",
        end="end_offset",
    )
    joined = snap.join(counts, ["topic", "partition"], "left")
    return joined.select(
        "topic",
        "partition",
        "log_start_offset",
        "end_offset",
        "observed_at",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("tombstones", F.lit(0)).cast("bigint").alias("tombstones"),
    )


RETAINED_SNAPSHOT_AS_OF_SQL = f"""
WITH {RECORDS_CTE}, {snapshot_cte()}
SELECT s.topic, s."partition", s.log_start_offset, s.end_offset, timezone('UTC', s.observed_at) AS observed_at,
       count(r."offset") AS records, count(r."offset") FILTER (WHERE r.value IS NULL) AS tombstones
FROM snap s LEFT JOIN records r
  ON r.topic = s.topic AND r."partition" = s."partition"
 AND r."offset" >= s.log_start_offset AND r."offset" < s.end_offset
GROUP BY ALL
"""


# Salt groups of the first top-k pass; the second pass sees at most salts x k rows per topic.
TOP_KEY_SALTS = 1024


def key_skew_report(
    spark: SparkSession, tables_dir: str, *, top: int = 10, records: DataFrame | None = None
) -> DataFrame:
    """Per topic, the ``top`` keys holding the most records, with their share of the topic.

    A hot key shows where one producer will pile records into one topic
    partition and one Spark task.  NULL keys count as one key; ``key_text`` is
    the key read as UTF-8 (raw-byte keys show U+FFFD).  Ties go to the smaller
    key.  Counting uses map-side partial aggregation, so a hot key costs no
    more than a cold one; the top-k runs first inside hash-salted key groups
    and then over at most ``TOP_KEY_SALTS * top`` rows per topic, so no task
    sorts all keys of a topic.
    """
    records = _records(spark, tables_dir, records).select("topic", "partition", "offset", "key").distinct()
    counts = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    order = [F.col("records").desc(), F.col("key").asc_nulls_last()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("key"), F.lit(TOP_KEY_SALTS)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("topic", "_salt").orderBy(*order))).where(
        F.col("_r") <= top
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order))).where(
        F.col("rank") <= top
    )
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_total"))
    return ranked.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        "records",
        (F.col("records") / F.col("_total")).cast("double").alias("share"),
    )


KEY_SKEW_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records),
c AS (SELECT topic, key, count(*) AS n FROM r GROUP BY topic, key),
t AS (SELECT topic, sum(n) AS total FROM c GROUP BY topic),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, key ASC NULLS LAST) AS rk FROM c)
SELECT ranked.topic, CAST(rk AS INTEGER) AS rank, key, {payload_text_sql('key')} AS key_text,
       n AS records, CAST(n AS DOUBLE) / total AS share
FROM ranked JOIN t ON t.topic = ranked.topic WHERE rk <= 10
"""


def timestamp_lateness_report(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH, records: DataFrame | None = None
) -> DataFrame:
    """Per topic partition: records whose timestamp is earlier than a record at a lower offset.

    ``late_records`` counts records whose timestamp is below the largest
    timestamp of all lower offsets; ``max_lateness_s`` is the largest such
    shortfall in seconds.  Log-append partitions should show none; create-time
    partitions show how far event time runs behind log order, which bounds any
    event-time watermark.  The running maximum is taken per offset bucket and
    combined with a prefix maximum over the buckets' maxima; both come from
    one shuffle on the bucket key, after copies are collapsed.
    """
    # Copies are collapsed first, map-side where possible, so even a record
    # copied into a third of all rows reaches the bucket window as one row.
    records = _records(spark, tables_dir, records).select(
        "topic", "partition", "offset", "timestamp", "timestampType"
    ).distinct()
    keyed = records.withColumn("bucket", offset_bucket("offset", bucket_width))
    bucket = ["topic", "partition", "bucket"]
    in_order = Window.partitionBy(*bucket).orderBy("offset")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    marked = keyed.select(
        *bucket,
        "offset",
        "timestamp",
        "timestampType",
        F.max("timestamp").over(before).alias("in_bucket_max"),
        F.row_number().over(in_order).alias("rn"),
        F.max("timestamp").over(Window.partitionBy(*bucket)).alias("bucket_max"),
    )
    earlier_buckets = Window.partitionBy("topic", "partition").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = marked.where(F.col("rn") == 1).select(
        *bucket, F.max("bucket_max").over(earlier_buckets).alias("carry_max")
    )
    running = marked.join(carry, bucket)
    prior = F.greatest(F.col("in_bucket_max"), F.col("carry_max"))
    lateness = F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))
    return (
        running.withColumn("_late", F.when(lateness > 0, lateness))
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("timestampType").alias("timestamp_type"),
            F.count("_late").alias("late_records"),
            (F.coalesce(F.max("_late"), F.lit(0)) / F.lit(1_000_000)).cast("double").alias("max_lateness_s"),
        )
    )


TIMESTAMP_LATENESS_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", "timestampType" FROM topic_records),
w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r),
l AS (SELECT *, CASE WHEN prior > "timestamp" THEN epoch_us(prior) - epoch_us("timestamp") END AS late FROM w)
SELECT topic, "partition", count(*) AS records, min("timestampType") AS timestamp_type,
       count(late) AS late_records, CAST(coalesce(max(late), 0) AS DOUBLE) / 1000000 AS max_lateness_s
FROM l GROUP BY topic, "partition"
"""


_HOUR_MICROS = 3_600_000_000


def topic_hourly_volume(spark: SparkSession, tables_dir: str, *, records: DataFrame | None = None) -> DataFrame:
    """Per topic and UTC hour of record timestamp: records, tombstones and payload bytes.

    The arrival profile sizes stream triggers and per-batch caps: the busiest
    hour bounds what one micro-batch must absorb after a stop of that length.
    Hours are cut on epoch time, so the session time zone does not matter.
    Copies of a record count once.
    """
    micros = F.unix_micros("timestamp")
    facts = record_facts(
        _records(spark, tables_dir, records),
        hour=F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS))),
        tomb=F.col("value").isNull(),
        nbytes=payload_length("value"),
    )
    return facts.groupBy("topic", F.col("hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("tomb"), F.lit(1))).alias("tombstones"),
        F.sum("nbytes").cast("bigint").alias("payload_bytes"),
    )


TOPIC_HOURLY_VOLUME_SQL = f"""
WITH {RECORDS_CTE}, h AS (
  SELECT topic, make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % {_HOUR_MICROS}) AS hour_start,
         value FROM records)
SELECT topic, hour_start, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes
FROM h GROUP BY topic, hour_start
"""


def latest_state_snapshot(spark: SparkSession, tables_dir: str, *, records: DataFrame | None = None) -> DataFrame:
    """The current state of change topics: each key's latest record in its partition, deleted keys left out.

    The highest offset decides.  Every task first reduces its own rows to one
    per key, so a hot key does not burden the shuffle.
    """
    keyed = table_or_load(spark, tables_dir, "topic_records", records).where(F.col("key").isNotNull())
    latest = keyed.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("latest")
    )
    return latest.where(F.col("latest.value").isNotNull()).select("topic", "partition", "key", "latest.*")


LATEST_STATE_SNAPSHOT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS recency
           FROM topic_records WHERE key IS NOT NULL)
SELECT topic, "partition", key, "offset", timezone('UTC', "timestamp") AS "timestamp", value
FROM r WHERE recency = 1 AND value IS NOT NULL
"""
