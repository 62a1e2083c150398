"""Comparing two multisets of landed payloads by digests.

Rows are reduced to a digest where they are read.  Digests fall into buckets, and each
bucket's digests are added up, which gives the same sum in any order.  Only buckets
whose sums differ between the sides are compared value by value, so two sides that
agree shuffle nothing but sums, and no payload ever leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets whose sums are compared; also the most rows fetched from them.
BUCKETS = 1 << 13

COUNTS = ("batch_rows", "stream_rows", "only_in_batch", "only_in_stream")


def digest(value: Column) -> Column:
    """SHA-256 of a text as 32 bytes; NULL stays NULL."""
    return F.unhex(F.sha2(value.cast("binary"), 256))


def compare_multisets(left: DataFrame, right: DataFrame, column: str = "value") -> DataFrame:
    """One row: batch_rows, stream_rows, only_in_batch, only_in_stream.

    ``left`` is the batch side and ``right`` the stream side.  NULL is one value; for
    each value the excess of one side over the other is summed.  Two different
    payloads would have to share a SHA-256 digest to be miscounted.
    """
    sides = [side.select(digest(F.col(column)).alias("digest"), F.lit(n).alias("side")) for n, side in enumerate((left, right), 1)]
    return compare_digests(sides[0].unionByName(sides[1]))


def bucket_sums(rows: DataFrame) -> DataFrame:
    """Per bucket of ``rows`` (digest, side 1 or 2): rows of either side, and how far the sums of their digests are apart."""
    sign = F.when(F.col("side") == 1, 1).otherwise(-1)
    # Sums of 64-bit numbers need more than 64 bits.
    apart = lambda seed: F.sum((F.xxhash64("digest", F.lit(seed)) * sign.cast("decimal(1,0)")).cast("decimal(38,0)"))
    return rows.groupBy(_bucket().alias("bucket")).agg(
        F.count_if(F.col("side") == 1).alias("batch_rows"), F.count_if(F.col("side") == 2).alias("stream_rows"), apart(1).alias("one"), apart(2).alias("two")
    )


def _bucket() -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(BUCKETS)).cast("int")


def compare_digests(rows: DataFrame) -> DataFrame:
    """The comparison row for rows of both sides, each a ``digest`` and its ``side`` (1 batch, 2 stream).

    Reads ``rows`` once, and once more if any bucket differs.
    """
    sums = bucket_sums(rows).collect()
    differing = [(row.bucket,) for row in sums if row.batch_rows != row.stream_rows or row.one or row.two]
    doubtful = {bucket for bucket, in differing}
    alike = [row for row in sums if row.bucket not in doubtful]
    totals = [sum(row[name] for row in alike) for name in COUNTS[:2]]
    known = rows.sparkSession.createDataFrame([(*totals, 0, 0)], ", ".join(f"{name} bigint" for name in COUNTS))
    if not differing:
        return known
    buckets = F.broadcast(rows.sparkSession.createDataFrame(differing, "bucket int"))
    apart = count_values(rows.join(buckets, _bucket() == F.col("bucket"), "left_semi"))
    return known.unionByName(apart).agg(*(F.sum(name).alias(name) for name in COUNTS))


def count_values(rows: DataFrame) -> DataFrame:
    """The comparison row for rows as in ``compare_digests``, counted digest by digest in one pass."""
    per_value = rows.groupBy("digest").agg(F.count_if(F.col("side") == 1).alias("one"), F.count_if(F.col("side") == 2).alias("two"))
    more = lambda one, two: F.sum(F.greatest(F.col(one) - F.col(two), F.lit(0)))
    counts = zip(COUNTS, (F.sum("one"), F.sum("two"), more("one", "two"), more("two", "one")), strict=True)
    return per_value.agg(*(F.coalesce(count, F.lit(0)).cast("bigint").alias(name) for name, count in counts))
