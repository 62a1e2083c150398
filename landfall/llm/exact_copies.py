"""Exact duplicate removal: two passes over a Bloom filter of repeated text hashes.

The first pass marks the filter's cells that more than one row falls into.  The
second looks each row up: a row with an unshared cell is the only one with its
text and passes straight through; only the others are shuffled and compared by
their full SHA-256.  Texts are equal when they differ in white space alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.common import documents, join_groups, stored, text_of
from landfall.session import fresh_folder

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Filter cells per row, and the most cells: 2**30 bits are 128 MB in each executor.
#: A corpus that outgrows them is split by its hashes, and each part has a filter of its own.
BITS_PER_ROW = 16
MOST_BITS = 1 << 30

# Cells per stored bitmap, fixed by bitmap_construct_agg.
BITMAP_BITS = 32768
# A row falls into one cell of each half of the filter.
HALVES = (0, 1)


def text_hash(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text without its white space."""
    return F.sha2(F.translate(text, WHITE_SPACE, ""), 256)


def _cell(key: Column, half: int, cells: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(half)), F.lit(cells))


def by_hash(rows: DataFrame, key: str, total: int, work: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """``work`` on ``rows`` and their number, in parts by a hash of ``key`` if one filter would not hold all.

    Equal keys share a part.  Parts are written without a shuffle and done in turn, so
    that only one filter is in memory at a time.
    """
    parts = -(-total * BITS_PER_ROW // MOST_BITS)
    if parts <= 1:
        return work(rows, total)
    spark = rows.sparkSession
    split, done = fresh_folder(spark, "hash-parts"), fresh_folder(spark, "hash-parts-done")
    # The whole row is one column, so the name of the part clashes with none.
    rows.select(F.struct("*").alias("row"), F.pmod(F.xxhash64(key, F.lit(len(HALVES))), F.lit(parts)).cast("int").alias("part")).write.partitionBy("part").parquet(split)
    stored_rows = spark.read.schema(T.StructType([T.StructField("row", rows.schema), T.StructField("part", T.IntegerType())])).parquet(split)
    for part in range(parts):
        found = work(stored_rows.filter(F.col("part") == part).select("row.*"), total // parts + 1)
        found.write.mode("append").parquet(done)
    return spark.read.schema(found.schema).parquet(done)


def repeated_cells(keys: DataFrame, key: str, rows: int) -> tuple[DataFrame, int]:
    """First pass: bitmaps of the cells that several rows of ``keys`` fall into, and the cells per half."""
    cells = BITMAP_BITS
    while cells < rows * BITS_PER_ROW // 2:
        cells *= 2
    marks = [F.struct(F.lit(half).alias("half"), _cell(F.col(key), half, cells).alias("cell")) for half in HALVES]
    shared = keys.select(F.explode(F.array(*marks)).alias("m")).groupBy("m.half", "m.cell").count().filter("count > 1")
    bitmaps = shared.groupBy("half", F.floor(F.col("cell") / BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("cell") % BITMAP_BITS).alias("bits")
    )
    return stored(bitmaps, "repeated-cells"), cells


def flag_repeated(rows: DataFrame, key: str, flag: str, bitmaps: DataFrame, cells: int) -> DataFrame:
    """Second pass: column ``flag`` is false only where no other row has this ``key``."""
    columns = [F.col(c) for c in rows.columns]
    found = F.lit(True)
    for half in HALVES:
        cell = _cell(F.col(key), half, cells)
        part = bitmaps.filter(F.col("half") == half).select(F.col("part").alias(f"_part{half}"), F.col("bits").alias(f"_bits{half}"))
        rows = rows.join(F.broadcast(part), F.floor(cell / BITMAP_BITS) == F.col(f"_part{half}"), "left")
        at = (cell % BITMAP_BITS).cast("int")
        byte = F.conv(F.hex(F.substring(F.col(f"_bits{half}"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found = found & F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    return rows.select(*columns, found.alias(flag))


def _first(*then: str | Column) -> list[Column]:
    """Order in which rows with one text stay: the longest original, the smallest doc_id, NULL after all others."""
    return [-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), *then]


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  The longest original
    text stays, then the smallest doc_id.  A NULL text counts as empty; rows that
    repeat a doc_id with an equal text are marked alike; a NULL doc_id loses ties.
    No rows give no rows.
    """
    text = text_of()
    keys = stored(docs.select("doc_id", text_hash(text).alias("text_sha256"), F.char_length(text).alias("n_chars")), "text-hashes")
    return by_hash(keys, "text_sha256", keys.count(), _mark)


def _mark(keys: DataFrame, total: int) -> DataFrame:
    rows = flag_repeated(keys, "text_sha256", "repeated", *repeated_cells(keys, "text_sha256", total))
    single = rows.filter(~F.col("repeated")).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    several = rows.filter("repeated").drop("repeated")
    best = F.min_by(F.struct("doc_id", "n_chars"), F.struct(*_first()))
    groups = stored(several.groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("group_size")), "text-groups")
    marked = join_groups(several, groups, "text_sha256", "group_size", total)
    kept = F.struct("doc_id", "n_chars").eqNullSafe(F.col("best"))
    return single.unionByName(marked.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, chosen as in ``mark_copies``, repeated rows included.

    Whole rows of possible copies meet in a partially aggregated shuffle; every
    other row stays where it is.
    """
    text = text_of()
    keyed = docs.select(F.struct("*").alias("row"), text_hash(text).alias("key"), F.char_length(text).alias("n_chars"), "doc_id", F.xxhash64("*").alias("mixed"))
    return by_hash(keyed, "key", docs.count(), _drop)


def _drop(keyed: DataFrame, total: int) -> DataFrame:
    rows = flag_repeated(keyed, "key", "repeated", *repeated_cells(keyed.select("key"), "key", total))
    several = rows.filter("repeated").groupBy("key").agg(F.min_by("row", F.struct(*_first("mixed"))).alias("row"))
    return rows.filter(~F.col("repeated")).select("row.*").unionByName(several.select("row.*"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_copies(documents(spark, tables_dir))
