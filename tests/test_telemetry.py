"""Telemetry payloads as typed readings; the payloads below are made up for these tests."""

from __future__ import annotations

import pytest

from landfall.plans import telemetry
from landfall.sources.archive import TopicArchive
from tests.conftest import tables
from tests.oracle import assert_same
from tests.test_streaming import envelopes


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    assert_same(telemetry.telemetry_readings_table(spark, tables(scale)), tables(scale), telemetry.TELEMETRY_READINGS_SQL)


def test_odd_payloads(spark, scratch):
    readable = {
        b' {"device": " a\\u0000\\n", "seq": 9223372036854775807, "samples": [1, null, 2.5]}\n': (" a\x00\n", 2**63 - 1, None, [1.0, None, 2.5]),
        b'{"device": 5, "seq": "5", "temp_c": 1e3, "samples": [1, "2"]}': (None, None, 1000.0, None),
        b'{"seq": 9223372036854775808, "temp_c": ' + b"9" * 5000 + b"}": (None, None, float("inf"), None),
        b'{"device": "\\ud800x", "seq": true, "Temp_c": 1}': ("�x", None, None, None),
        b"{}": (None, None, None, None),
    }
    unreadable = [b"", b" ", b"[]", b"5", b"{} {}", b"{'a': 1}", b'{"a": NaN}', b'{"a": 01}', b'{"a": "\xff"}', b"\xef\xbb\xbf{}", b'{"a": 1,}', b"[" * 100_000]
    payloads = [*readable, *unreadable, None]
    envelopes(spark, [(0, offset, value) for offset, value in enumerate(payloads)]).write.parquet(f"{scratch}/archive")
    telemetry.land_readings(spark, TopicArchive(f"{scratch}/archive", "t"), f"{scratch}/out")
    rows = telemetry.read_readings(spark, f"{scratch}/out").orderBy("offset").select("device", "seq", "temp_c", "samples").collect()
    assert [tuple(row) for row in rows] == list(readable.values())
    kept = telemetry.read_readings(spark, f"{scratch}/out", readable=False).orderBy("offset").collect()
    assert [bytes(row.value) for row in kept] == unreadable
