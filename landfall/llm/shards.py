"""Sharding by rendezvous hashing.

Every shard draws a weighted score for every record key and the highest score
wins.  The scores of the other shards do not change when one is added or removed,
so only the records it wins or gives up move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.common import documents, stored, text_of

SHARDS = 24

#: Rows numbered together in one task.
ROWS_PER_RANGE = 50_000


def _score(key: Column, shard: int, weight: float) -> Column:
    """Weight over an exponential draw: a shard wins in proportion to its weight."""
    draw = (F.pmod(F.xxhash64(key, F.lit(shard)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.struct((F.lit(-float(weight)) / F.ln(draw)).alias("score"), F.lit(shard).alias("shard"))


def winning_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that ``key`` belongs to; a shard of weight 0 gets nothing."""
    scores = [_score(key, shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Each row's shard and its gapless slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard, slot and
    grown_shard, the shard once one more of weight 1 exists.  A NULL text has size
    8; a NULL doc_id is placed by its text; repeated rows share a shard and get slots
    of their own.  No rows give no rows.
    """
    text = text_of()
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.xxhash64("doc_id"))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key"))
    ranges = docs.count() // (ROWS_PER_RANGE * len(weights)) + 1
    placed = stored(
        rows.select(
            "doc_id",
            "size",
            "text_crc32",
            winning_shard(F.col("key"), weights).alias("shard"),
            winning_shard(F.col("key"), [*weights, 1.0]).alias("grown_shard"),
            F.pmod(F.xxhash64("key", "text_crc32"), F.lit(ranges)).alias("range"),
        ),
        "shard-rows",
    )
    # Slots: number the rows of each range of a shard by itself, then add the rows of the ranges before it.
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "range").count().select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(starts, ["shard", "range"]).select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 equal shards, and its shard if there were 25."""
    placed = assign_shards(documents(spark, tables_dir), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
