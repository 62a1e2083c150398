"""Token counts of whole texts by a byte-level BPE tokenizer, without keeping the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import documents, map_batches, text_of
from landfall.llm.word_encoder import by_bytes, length_encoder

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def count_tokens(docs: DataFrame, tokenizer_path: str, context_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether a text is longer than ``context_tokens``.

    Texts are read in groups of bounded size, long ones cut at safe boundaries.  A
    NULL text counts as empty, with no tokens; repeated rows and NULL ids are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = length_encoder(tokenizer_path)
        for batch in batches:
            counts = [sum(parts) for texts in by_bytes(batch.column(1).to_pylist()) for parts in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = text_of()
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = map_batches(rows, run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > context_tokens)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, by the byte-level tokenizer in TOKENIZER_DIR."""
    return count_tokens(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
