"""Near-duplicate detection by SimHash fingerprints and pivot distance tables.

A fingerprint's pivot distances are its Hamming distances to fixed reference
fingerprints.  By the triangle inequality two fingerprints within ``d`` bits
differ by at most ``d`` in every distance, so pairs with a larger difference are
discarded before the fingerprints themselves are compared.

The references 0, 1, 11, 111, ... (binary) make this an equality join instead of a
scan of all pairs.  The distances to two neighbouring references differ by one,
up or down by the bit between them, and ``d`` changed bits change ``d`` of those 64
steps.  Cut into ``d`` + 2 blocks, at least two blocks of steps agree, and each pair
of blocks is a join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import documents, join_groups, map_batches, stored, text_of
from landfall.llm.components import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42

#: Shingles hashed at once, to bound memory on very long texts.
HASHES_AT_ONCE = 1 << 16

#: Further references of the distance table: fixed pseudo-random fingerprints.
PIVOTS = [xxhash.xxh64_intdigest(str(i), SEED) - (1 << 63) for i in range(16)]

#: Fingerprints sharing a join key up to which they are compared pair by pair; more
#: are linked through shared one-bit neighbours, which gives the same components.
PAIRED_GROUP = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit majority of the text's shingle hashes; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, HASHES_AT_ONCE):
        stop = min(shingles, start + HASHES_AT_ONCE)
        hashes = (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(start, stop))
        bits = np.unpackbits(np.fromiter(hashes, "<u8", stop - start).view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of every text as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", text_of().cast("binary").alias("text"))
    return map_batches(rows, run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def _distance(a: Column, b: Column | int) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _block_keys(value: Column, blocks: int) -> list[Column]:
    """For each pair of blocks, its number and the distance steps (bits) inside it."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    mask = {i: ((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)}
    signed = lambda bits: bits - (1 << 64) if bits >> 63 else bits
    pairs = enumerate(combinations(range(blocks), 2))
    return [F.struct(F.lit(n).alias("pair"), value.bitwiseAND(F.lit(signed(mask[i] | mask[j]))).alias("steps")) for n, (i, j) in pairs]


def near_links(values: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links a, b between distinct fingerprints whose components equal those of all pairs within ``most_bits``."""
    if most_bits != 2:
        raise ValueError("fingerprints are linked at two differing bits or fewer")
    value = F.col("fingerprint")
    keyed = values.select("fingerprint", F.explode(F.array(*_block_keys(value, most_bits + 2))).alias("key"))
    grouped = stored(keyed.select("fingerprint", "key.pair", "key.steps"), "pivot-keys")
    sizes = stored(grouped.groupBy("pair", "steps").count().filter("count > 1"), "pivot-key-sizes")

    distances = F.array(*(_distance(value, F.lit(pivot)).cast("tinyint") for pivot in PIVOTS))
    some = grouped.join(sizes.filter(F.col("count") <= PAIRED_GROUP), ["pair", "steps"]).select("pair", "steps", "fingerprint", distances.alias("distances"))
    groups = some.groupBy("pair", "steps").agg(F.sort_array(F.collect_list(F.struct("fingerprint", "distances"))).alias("members"))
    other = groups.select("members", F.explode("members").alias("a")).select("a", F.explode("members").alias("b")).filter("a.fingerprint < b.fingerprint")
    widest = F.array_max(F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x - y)))
    pairs = other.filter(widest <= most_bits).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    verified = pairs.filter(_distance(F.col("a"), F.col("b")) <= most_bits)

    # Two fingerprints are within two bits exactly if some value is within one bit of both.
    many = grouped.join(sizes.filter(F.col("count") > PAIRED_GROUP).select("pair", "steps"), ["pair", "steps"], "left_semi").select("fingerprint").distinct()
    flips = [F.lit(1 << bit if bit < 63 else -(1 << 63)) for bit in range(64)]
    neighbours = many.select("fingerprint", F.explode(F.array(value, *(value.bitwiseXOR(flip) for flip in flips))).alias("near"))
    met = neighbours.groupBy("near").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)
    shared = met.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).filter("a <> b")
    return verified.union(shared).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Group of near-duplicates of every row of ``docs``.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id reachable over links of at most ``most_bits`` differing bits.  A
    NULL or blank text has fingerprint 0 and links like any other; a NULL doc_id never
    names a group unless all of the group's are NULL.  No rows give no rows.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    values = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "distinct-fingerprints")
    roots = connected_components(near_links(values.select("fingerprint"), most_bits))
    rooted = values.join(roots, values["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", "copies", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(firsts, "root").select("fingerprint", "component_id", "copies"), "near-groups")
    found = join_groups(rows, named, "fingerprint", "copies", rows.count())
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest doc_id.

    Rows without a doc_id come last, and a hash of the whole row decides between equal
    ids.  Both together tell rows apart; of rows alike in every column one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("*").alias("row"))
    marked = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words, most_bits)
    counted = marked.groupBy(F.col("doc_id").alias("key"), (F.col("doc_id") == F.col("component_id")).alias("stays")).count()
    several = stored(counted.filter("NOT stays OR count > 1").select("key", "stays"), "near-copies")
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    alike = rows.join(several.filter("stays"), "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return rows.join(several, "key", "left_anti").select("row.*").unionByName(alike.select("row.*"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return near_duplicates(documents(spark, tables_dir))
