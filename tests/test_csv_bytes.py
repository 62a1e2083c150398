"""Exact bytes of the default CSV dialect for awkward payloads, from the batch and the streaming writer."""

from __future__ import annotations

import glob
import os

import pytest

from landfall.operators.records import decode_payload
from landfall.plans import stream_jobs
from landfall.sinks.csv import write_csv
from landfall.sources.archive import TopicArchive
from landfall.sources.envelope import ENVELOPE_SCHEMA
from landfall.streaming.ingest import drain_available

# Payload bytes (made up for this test) and the exact bytes the landing writes for each.
CASES = [
    (b"hello", b"hello\n"),
    (b"a,b", b'"a,b"\n'),
    (b'a"b', b'"a\\"b"\n'),
    (b'{"k": 69}', b'"{\\"k\\": 69}"\n'),
    (b"a\\b", b"a\\b\n"),
    (b"a\\,b", b'"a\\\\,b"\n'),
    (b"l1\nl2", b'"l1\nl2"\n'),
    (b"l1\r\nl2", b'"l1\r\nl2"\n'),
    (b"#c", b'"#c"\n'),
    (b"h\xc3\xa9\xe4\xb8\x96", b"h\xc3\xa9\xe4\xb8\x96\n"),
    (b"a\x00b", b"a\x00b\n"),
    (b"\xc2\xa0x", b"\xc2\xa0x\n"),
    (b"  pad\t", b"pad\n"),
    (b"tail\n", b'"tail"\n'),
    (b"\x01x", b"x\n"),
    (b"a\xffb", b"a\xef\xbf\xbdb\n"),
    (b"", b'""\n'),
    (b"   ", b'""\n'),
    (None, b""),
]


def landed_bytes(folder: str) -> bytes:
    parts = sorted(glob.glob(os.path.join(folder.replace("file:", ""), "part-*")))
    data = b""
    for p in parts:
        with open(p, "rb") as fh:
            data += fh.read()
    return data


@pytest.mark.parametrize("payload,expected", CASES, ids=[repr(c[0]) for c in CASES])
def test_batch_writer_bytes(spark, scratch, payload, expected):
    df = spark.createDataFrame([(payload,)], "value binary")
    write_csv(decode_payload(df).coalesce(1), scratch)
    assert landed_bytes(scratch) == expected


def test_stream_writer_bytes_equal_batch(spark, scratch):
    import datetime as dt

    rows = [(b"k", payload, "t", 0, i, dt.datetime(2026, 3, 1), 0) for i, (payload, _) in enumerate(CASES)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/src")
    drain_available(
        stream_jobs.start_topic_stream(spark, TopicArchive(f"{scratch}/src", "t"), f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
    )
    # Records may land in any order across files; compare the multiset of records.
    got = landed_bytes(f"{scratch}/out")
    for _, expected in CASES:
        if expected:
            assert expected in got
    assert len(got) == sum(len(e) for _, e in CASES)
