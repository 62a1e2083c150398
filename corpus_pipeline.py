"""Turn the documents table into packed training sequences.

Each stage takes what the one before it kept: low-quality documents go, then exact
copies, then near-duplicates; secrets are masked and the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import documents, load, stored
from landfall.llm.exact_copies import drop_copies
from landfall.llm.packing import pack
from landfall.llm.quality import keep_good
from landfall.llm.secrets import mask_secrets
from landfall.llm.simhash import drop_near_duplicates
from landfall.llm.token_counts import TOKENIZER_FILE


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality ranking learned from the labels table accepts."""
    return keep_good(docs, load(spark, tables_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their lengths counted again."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences, by the tokenizer in TOKENIZER_DIR."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_duplicates),
    ("secret scans", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next one reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
