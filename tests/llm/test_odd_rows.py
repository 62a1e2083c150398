"""Every corpus operator on rows that real tables hold too: NULLs, repeats, long texts, clashing columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from landfall.llm import exact_copies, fingerprints, host_rules, packing, periodic_runs, pieces, pii, quality, secrets, shards, simhash, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BPE, PIECES = os.path.join(TOKENIZERS, token_counts.TOKENIZER_FILE), os.path.join(TOKENIZERS, pieces.MODEL_FILE)
SCHEMA = "doc_id long, text string, source string, keep_id string, fingerprint int, row string, score string, key string, _ int, `a.b` int"

# Texts and the password in them are made up for the test.
LONG = "word, and more words " * 20_000
ROWS = [(1, "one two three four"), (1, "one two three four"), (2, None), (3, ""), (None, "no id"), (4, LONG), (5, "one  two three four"), (6, "password: hunter2abc\nnext"), (None, None)]


@pytest.fixture(scope="module", params=["long", "string"])
def docs(spark, request):
    """The rows with ids of either kind."""
    rows = spark.createDataFrame([(i, t, *[None] * 8) for i, t in ROWS], SCHEMA)
    return rows.withColumn("doc_id", F.col("doc_id").cast(request.param))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 2), None) for i in range(8)] + [(9, None, None)], "doc_id long, quality int, toxic int")


#: Operators that return one row for each row.
PER_ROW = {
    "copies": exact_copies.mark_copies,
    "tokens": lambda d: token_counts.count_tokens(d, BPE),
    "pieces": lambda d: pieces.digest_pieces(d, PIECES),
    "spans": lambda d: pieces.encode_pieces(d, PIECES),
    "versions": lambda d: fingerprints.compare_versions(d, other="source"),
    "secrets": lambda d: secrets.find_secrets(d, secrets.learn_tagger(d)).select("row.doc_id", "spans", "clean"),
    "masked": secrets.mask_secrets,
    "shards": lambda d: shards.assign_shards(d, [1.0, 2.0]),
    "pii": pii.find_pii,
    "simhash": simhash.near_duplicates,
    "judged": host_rules.judge,
    "runs": periodic_runs.describe_runs,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_row_for_each_row(docs, name):
    ids = [row.doc_id for row in PER_ROW[name](docs).collect()]
    assert sorted(map(str, ids)) == sorted(str(i) for i, _ in ROWS)


@pytest.mark.parametrize("name", PER_ROW)
def test_no_rows_give_no_rows(docs, name):
    assert PER_ROW[name](docs.limit(0)).count() == 0


def test_stages_keep_the_columns(docs, labels):
    for kept in (exact_copies.drop_copies(docs), simhash.drop_near_duplicates(docs), quality.keep_good(docs, labels), secrets.mask_secrets(docs)):
        assert kept.dtypes == docs.dtypes
        assert kept.count() > 0
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_one_row_stays_for_each_text(docs):
    kept = exact_copies.drop_copies(docs).select("doc_id", "text").collect()
    assert sorted((str(i), t and t[:12]) for i, t in kept) == sorted([("2", None), ("None", "no id"), ("4", LONG[:12]), ("5", "one  two thr"), ("6", "password: hu")])


def test_one_row_stays_for_each_group_of_near_duplicates(spark):
    near, other, third = "one two three four", "some other words here", "and a third text"
    rows = [(1, near), (2, near), (2, other), (None, near), (None, third), (None, third), (3, "clean text of its own"), (3, "another one, as clean"), (4, None), (4, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], rows[2], rows[4], *rows[6:9]]))


def test_packing_odd_rows(docs):
    packed = packing.pack(docs, BPE)
    assert packed.agg(F.sum("length")).first()[0] == token_counts.count_tokens(docs, BPE).agg(F.sum("n_tokens")).first()[0] + len(ROWS)
    assert packing.pack(docs.limit(0), BPE).count() == 0
