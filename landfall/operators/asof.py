"""As-of join: for each row, the latest row of another table at or before its time.

Spark has no as-of join.  Joining on the keys and ``right_time <= left_time``
would pair every row with every earlier row of its key, which grows with the
square of the history.  Instead both tables are split into time buckets:

1. per (keys, bucket), the latest right row of that bucket (an aggregation);
2. per (keys, bucket), the latest right row of strictly earlier buckets, by a
   running ``last(..., ignorenulls)`` over the small per-bucket summary;
3. within each (keys, bucket), left and right rows are ordered by time (right
   first on ties, since the bound is inclusive) and each left row takes the
   latest right row before it, falling back to the carry-in of step 2.

Every window is bounded by one key's rows in one bucket, so a hot key is
spread over its buckets; no pairs are ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 86_400


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_columns: Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Left rows with ``right_columns`` of the latest right row (same ``by`` keys, time <= left time).

    Left rows without such a right row get NULLs.  When several right rows
    share the latest time, any one is taken (they should be equal).  Right
    column names must not clash with left ones.
    """
    by = list(by)
    right_columns = list(right_columns)
    width = F.lit(int(bucket_seconds) * 1_000_000)

    def bucket(col: str):
        return F.floor(F.unix_micros(F.col(col)) / width)

    payload = F.struct(F.col(right_time).alias("_t"), *[F.col(c) for c in right_columns])
    r = right.select(*by, bucket(right_time).alias("_b"), F.col(right_time).alias("_time"), payload.alias("_r"))
    lrow = F.struct(*[F.col(c) for c in left.columns])
    lft = left.select(*by, bucket(left_time).alias("_b"), F.col(left_time).alias("_time"), lrow.alias("_l"))

    # Step 1 and 2: latest right row of each bucket, carried into later buckets.
    per_bucket = r.groupBy(*by, "_b").agg(F.max_by("_r", "_r._t").alias("_last"))
    left_buckets = lft.select(*by, "_b").distinct().withColumn("_last", F.lit(None).cast(per_bucket.schema["_last"].dataType))
    buckets = per_bucket.unionByName(left_buckets).groupBy(*by, "_b").agg(F.max_by("_last", "_last._t").alias("_last"))
    earlier = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*by, "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))

    # Step 3: within a bucket, right rows sort before left rows of the same time.
    no_left = F.lit(None).cast(lft.schema["_l"].dataType).alias("_l")
    no_right = F.lit(None).cast(r.schema["_r"].dataType).alias("_r")
    stacked = r.select(*by, "_b", "_time", F.lit(0).alias("_side"), "_r", no_left).unionByName(
        lft.select(*by, "_b", "_time", F.lit(1).alias("_side"), no_right, "_l")
    )
    within = Window.partitionBy(*by, "_b").orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = stacked.withColumn("_match", F.last("_r", ignorenulls=True).over(within)).where(F.col("_side") == 1)
    joined = matched.join(carry, [*by, "_b"], "left")
    best = F.coalesce(F.col("_match"), F.col("_carry"))
    return joined.select(
        *[F.col("_l").getField(c).alias(c) for c in left.columns],
        *[best.getField(c).alias(c) for c in right_columns],
    )
