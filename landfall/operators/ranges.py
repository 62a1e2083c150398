"""Joining records to offset ranges [start, end) of their topic partition.

Offset ranges come from the broker's retained range, from micro-batches in a
progress log, or from lost ranges.  A plain equi-join on (topic, partition)
would send every record of a partition to one task, and one partition may hold
a third of a topic.  Instead both sides carry an offset bucket,
``offset div bucket_width``: a range is repeated once per bucket it
touches, a record belongs to exactly one bucket, and the join key
(topic, partition, bucket) bounds every join group by ``bucket_width`` offsets.
Each (record, range) pair is produced exactly once.

The range side is small (its rows grow with partitions and batches, not with
records).  It is fetched once when it has at most ``DEFAULT_LOCAL_ROWS`` rows and
broadcast from that copy, so the main job does not recompute it; a larger one
is broadcast when a row count proves it is under a limit; beyond that Spark
shuffles both sides on the bucketed key.  A handful of ranges becomes a plain
filter instead, which Parquet can use to skip row groups.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.session import stored

# Offsets per join bucket: bounds the records of any one join group.
DEFAULT_BUCKET_WIDTH = 1 << 16

# Candidate bucket widths when the width is chosen from the ranges themselves:
# 256 to 1,048,576 offsets, so a join group never holds more than about a
# million offsets of one partition.
BUCKET_WIDTHS = tuple(1 << k for k in range(8, 21, 2))

# Largest number of bucketed range rows sent whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Largest size of a table sent whole to every task, by the lengths of its values.
BROADCAST_BYTES = 64 << 20

# Small tables up to this many rows are fetched once and used from that copy;
# beyond it, rebuilding rows in Python costs more than recomputing the table.
DEFAULT_LOCAL_ROWS = 5_000

# Up to this many ranges, a record filter is a predicate rather than a join;
# a long chain of OR'd ranges evaluates far slower than a hash lookup.
PREDICATE_RANGES = 32

_BUCKET = "_offset_bucket"


def block_column(offsets: int) -> str:
    """Name of the folders of an archive laid out in blocks of so many offsets: ``offset div offsets``."""
    return f"block_{int(offsets)}"


def block_of(records: DataFrame) -> tuple[str, int] | None:
    """The block column of records from an archive laid out in blocks, and its offsets per block."""
    found = [name for name in records.columns if re.fullmatch(r"block_[1-9][0-9]*", name)]
    return (found[0], int(found[0].removeprefix("block_"))) if found else None


def record_columns(records: DataFrame, *columns: str | Column) -> DataFrame:
    """The record key and ``columns``, with the block column where there is one, so that range joins can skip folders."""
    block = block_of(records)
    return records.select("topic", "partition", "offset", *columns, *(block[:1] if block else ()))


def _scan_bounds(bounds: list, start: str, end: str) -> Column:
    """A predicate on records that the scan can use: each partition's lowest and highest offset, or each topic's, or all.

    It keeps every record of the ranges whose extent per partition ``bounds`` lists,
    and as few others as ``PREDICATE_RANGES`` terms allow.
    """
    real = [row for row in bounds if row[start] is not None and row[end] is not None and row[start] < row[end]]

    def terms(*keys: str) -> list[Column]:
        extents: dict[tuple, list[int]] = {}
        for row in real:
            extent = extents.setdefault(tuple(row[key] for key in keys), [row[start], row[end]])
            extent[:] = min(extent[0], row[start]), max(extent[1], row[end])
        within = lambda low, high: (F.col("offset") >= low) & (F.col("offset") < high)
        named = lambda values: [F.col(key.removeprefix("_r_")) == F.lit(value) for key, value in zip(keys, values, strict=True) if value is not None]
        return [reduce(and_, [*named(values), within(*extent)]) for values, extent in extents.items()]

    for keys in (("_r_topic", "_r_partition"), ("_r_topic",), ()):
        found = terms(*keys)
        if len(found) <= PREDICATE_RANGES:
            break
    return reduce(or_, found, F.lit(False)) if len(found) != 1 else found[0]


def collect_bounded(df: DataFrame, max_rows: int) -> list | None:
    """The rows of ``df`` if it has at most ``max_rows`` of them, else None (fetching at most one more)."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def _fetch(df: DataFrame, max_rows: int) -> tuple[list, DataFrame] | None:
    """Rows of ``df`` (at most ``max_rows``) and a DataFrame rebuilt from them, or None if more.

    Timestamps travel as epoch microseconds, so the copy does not depend on
    the Python process's time zone (local times are ambiguous around clock
    changes).
    """
    stamps = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    encoded = df.select(*[F.unix_micros(F.col(c)).alias(c) if c in stamps else F.col(c) for c in df.columns])
    rows = collect_bounded(encoded, max_rows)
    if rows is None:
        return None
    local = df.sparkSession.createDataFrame(rows, encoded.schema)
    return rows, local.select(*[F.timestamp_micros(F.col(c)).alias(c) if c in stamps else F.col(c) for c in df.columns])


def localize(df: DataFrame, max_rows: int = DEFAULT_LOCAL_ROWS) -> DataFrame:
    """``df`` rebuilt from a fetched copy if it has at most ``max_rows`` rows, else ``df`` unchanged.

    For small tables derived from metadata (snapshots, progress summaries) that
    a plan uses more than once: they are computed once, and later stages read
    the fetched copy instead of recomputing their shuffles.  At most
    ``max_rows + 1`` rows are fetched, so the check stays cheap when the
    answer is no.
    """
    fetched = _fetch(df, max_rows)
    return df if fetched is None else fetched[1]


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: text and binary values by length, 16 for each column besides."""
    sized = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    return sum((F.coalesce(F.octet_length(F.col(c)), F.lit(0)) for c in sized), F.lit(16 * len(df.columns)))


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows and ``BROADCAST_BYTES`` bytes.

    Up to ``DEFAULT_LOCAL_ROWS`` rows the fetched copy is broadcast; above that
    the rows and bytes (of at most ``max_rows + 1`` rows) decide; beyond the limit
    the DataFrame is returned unmarked and joins fall back to a shuffle.
    """
    local_limit = min(max_rows, DEFAULT_LOCAL_ROWS)
    fetched = _fetch(df, local_limit)
    if fetched is not None:
        return F.broadcast(fetched[1])
    if max_rows > local_limit:
        size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")).first()
        if size["rows"] <= max_rows and (size["bytes"] or 0) <= BROADCAST_BYTES:
            return F.broadcast(df)
    return df


def offset_bucket(col: str, width: int):
    """Bucket of an offset: integer division, monotone in the offset, no floating point."""
    return F.expr(f"`{col}` div {int(width)}")


def _width_for(n_ranges: int, exploded: dict[int, int]) -> int:
    budget = 3 * n_ranges + 10_000
    for w in BUCKET_WIDTHS:
        if exploded.get(w, 0) <= budget:
            return w
    return BUCKET_WIDTHS[-1]


def choose_bucket_width(ranges: DataFrame, start: str = "start_offset", end: str = "end_offset") -> int:
    """The narrowest candidate width at which ranges touch about three buckets each on average.

    Narrow buckets keep few ranges per join key when ranges are short and
    dense (micro-batches), so a record is checked against a handful of ranges
    rather than every batch of a wide bucket; wide buckets keep long ranges
    (a retained partition) from repeating too often.  One small aggregate
    over the range table decides.
    """
    span = F.greatest(F.col(end) - F.col(start), F.lit(0))
    stats = ranges.where(F.col(end) > F.col(start)).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.ceil(span / F.lit(w)) + F.lit(1)).alias(f"w{w}") for w in BUCKET_WIDTHS],
    ).collect()[0]
    return _width_for(stats["n"] or 0, {w: stats[f"w{w}"] or 0 for w in BUCKET_WIDTHS})


def _width_from_rows(rows: list, start: str, end: str) -> int:
    """``choose_bucket_width`` over ranges already fetched to the driver."""
    spans = [r[end] - r[start] for r in rows if r[start] is not None and r[end] is not None and r[end] > r[start]]
    exploded = {w: sum(-(-span // w) + 1 for span in spans) for w in BUCKET_WIDTHS}
    return _width_for(len(spans), exploded)


def _bucketed_ranges(ranges: DataFrame, start: str, end: str, width: int) -> DataFrame:
    first = offset_bucket(start, width)
    last = F.expr(f"(`{end}` - 1) div {int(width)}")
    return ranges.where(F.col(end) > F.col(start)).withColumn(
        _BUCKET, F.explode(F.sequence(first, last))
    )


def _extents(renamed: DataFrame, start: str, end: str) -> list:
    """Lowest start and highest end of the ranges per partition, or over all if there are many partitions."""
    extents = renamed.where(F.col(start) < F.col(end)).groupBy("_r_topic", "_r_partition").agg(F.min(start).alias(start), F.max(end).alias(end))
    bounds = collect_bounded(extents, DEFAULT_LOCAL_ROWS)
    if bounds is None:
        everywhere = extents.agg(F.min(start).alias(start), F.max(end).alias(end))
        bounds = everywhere.select(F.lit(None).alias("_r_topic"), F.lit(None).alias("_r_partition"), start, end).collect()
    return bounds


def records_in_ranges(
    records: DataFrame,
    ranges: DataFrame,
    *,
    start: str = "start_offset",
    end: str = "end_offset",
    bucket_width: int | None = None,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Pair each range row with every record of its (topic, partition) in [start, end).

    ``ranges`` needs ``topic``, ``partition``, ``start`` and ``end`` columns and
    may carry any others (their names must differ from the record columns).
    Empty ranges give nothing; overlapping ranges pair a record once each.
    ``bucket_width=None`` picks the width from the ranges
    (``choose_bucket_width``).  ``broadcast_rows=None`` leaves the join
    strategy to Spark.  With ``how="left_semi"`` each record row is kept once
    if any range holds it, and with ``how="left_anti"`` if none does; only the record
    columns are returned.  Topics, partitions and offsets of the ranges reach the scan
    (not with ``left_anti``, which needs the records outside); records with a block column
    (see ``record_columns``) are read only from the folders that ranges touch.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError("how must be 'inner', 'left_semi' or 'left_anti'")
    block = block_of(records)
    renamed = ranges.withColumnRenamed("topic", "_r_topic").withColumnRenamed("partition", "_r_partition")
    fetched = _fetch(renamed, DEFAULT_LOCAL_ROWS) if broadcast_rows is not None else None
    if fetched is not None:
        # Small range table: fetched once, width chosen and buckets built from that copy.
        local, base = fetched
        if bucket_width is None:
            bucket_width = _width_from_rows(local, start, end)
        if block and block[1] % bucket_width:
            bucket_width = block[1]
        if bucket_width <= 0:
            raise ValueError("bucket_width must be positive")
        bucketed = _bucketed_ranges(base, start, end, bucket_width)
        spans = [r[end] - r[start] for r in local if r[start] is not None and r[end] is not None and r[end] > r[start]]
        exploded = sum(-(-span // bucket_width) + 1 for span in spans)
        if exploded <= broadcast_rows:
            bucketed = F.broadcast(bucketed)
    else:
        if broadcast_rows is not None:
            # Written once; the checks and the join below read that copy.
            ranges = renamed = stored(renamed, "ranges")
        if bucket_width is None:
            bucket_width = choose_bucket_width(ranges, start, end)
        if block and block[1] % bucket_width:
            bucket_width = block[1]
        if bucket_width <= 0:
            raise ValueError("bucket_width must be positive")
        bucketed = _bucketed_ranges(renamed, start, end, bucket_width)
        if broadcast_rows is not None:
            bucketed = bounded_broadcast(bucketed, broadcast_rows)
    if how != "left_anti":
        records = records.where(_scan_bounds(_extents(renamed, start, end) if fetched is None else local, start, end))
    keyed = records.withColumn(_BUCKET, offset_bucket("offset", bucket_width))
    cond = (
        (keyed["topic"] == bucketed["_r_topic"])
        & (keyed["partition"] == bucketed["_r_partition"])
        & (keyed[_BUCKET] == bucketed[_BUCKET])
        & (keyed["offset"] >= bucketed[start])
        & (keyed["offset"] < bucketed[end])
    )
    if block:
        # Folders without a range are skipped when the query runs.
        cond = cond & (keyed[block[0]] == F.call_function("div", bucketed[_BUCKET], F.lit(block[1] // bucket_width)))
    if how != "inner":
        return keyed.join(bucketed, cond, how).drop(_BUCKET)
    joined = keyed.join(bucketed, cond, "inner")
    return joined.drop(keyed[_BUCKET]).drop(bucketed[_BUCKET]).drop("_r_topic", "_r_partition")


def range_record_counts(
    records: DataFrame,
    ranges: DataFrame,
    keys: list[str],
    *,
    start: str = "start_offset",
    end: str = "end_offset",
    bucket_width: int | None = None,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per ``keys`` of the ranges: records, tombstones and payload_bytes of distinct records inside.

    Copies of a record count once per range group.  Only the record key, a
    NULL flag and the payload length cross the shuffles; groups without
    records are absent (callers left-join and fill 0).
    """
    slim = record_columns(
        records,
        F.col("value").isNull().alias("_tomb"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("_bytes"),
    )
    range_cols = list(dict.fromkeys([*keys, "topic", "partition", start, end]))
    paired = records_in_ranges(
        slim, ranges.select(*range_cols), start=start, end=end,
        bucket_width=bucket_width, broadcast_rows=broadcast_rows,
    )
    record_key = list(dict.fromkeys([*keys, "topic", "partition", "offset"]))
    per_record = paired.groupBy(*record_key).agg(
        F.first("_tomb").alias("_tomb"), F.first("_bytes").alias("_bytes")
    )
    return per_record.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_tomb"), F.lit(1))).alias("tombstones"),
        F.sum("_bytes").cast("bigint").alias("payload_bytes"),
    )


def filter_to_ranges(
    records: DataFrame,
    ranges: DataFrame,
    *,
    start: str = "start_offset",
    end: str = "end_offset",
    predicate_ranges: int = PREDICATE_RANGES,
) -> DataFrame:
    """Records of ``records`` inside any range of their (topic, partition), each row at most once.

    A few ranges (as for a snapshot of one topic) become one predicate that
    Parquet can push down; more ranges use the bucketed join as a left semi
    join, so a record held by two ranges still appears once.
    """
    few = collect_bounded(ranges.select("topic", "partition", start, end), predicate_ranges)
    if few is None:
        return records_in_ranges(records, ranges, start=start, end=end, how="left_semi")
    cond = F.lit(False)
    for row in few:
        lo, hi = row[start], row[end]
        if lo is None or hi is None or hi <= lo:
            continue
        cond = cond | (
            (F.col("topic") == F.lit(row["topic"]))
            & (F.col("partition") == F.lit(row["partition"]))
            & (F.col("offset") >= F.lit(lo))
            & (F.col("offset") < F.lit(hi))
        )
    return records.where(cond)
