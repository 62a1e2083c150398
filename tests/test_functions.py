"""Payload expressions against plain Python definitions, on awkward bytes built here."""

from __future__ import annotations

import random

from landfall.functions.payload import LANDING_TRIM_CHARS, landed_text, landing_loss, payload_length, payload_text

# Payloads made up for these tests: blanks, control bytes, invalid and truncated UTF-8, NUL.
CASES = [
    None, b"", b" ", b"\t\r\n", b"\x00", b"\x00a", b"a\x00", b" a ", b"a", b"\xff", b" \xff", b"\xff ",
    b"\xc3", b"\xc3\xa9", b"\xe2\x82\xac ", b"\xed\xa0\x80", b"\xf0\x9f\x98\x80", b"\xf0\x9f\x98", b"#x",
    b"\xc2\xa0", b"a\r\nb", b"\x01\x02", b"\x7f", b"\x21", b"\x20\x21\x20",
]


def python_loss(v):
    if v is None:
        return "tombstone"
    text = v.decode("utf-8", "replace")
    trimmed = text.strip(LANDING_TRIM_CHARS)
    if trimmed == "":
        return "becomes_null"
    try:
        v.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    return "trimmed" if trimmed != text else None


def test_expressions_match_python(spark):
    rnd = random.Random(9)
    cases = list(CASES)
    for _ in range(2000):
        cases.append(bytes(rnd.choice([0x00, 0x09, 0x20, 0x41, 0x80, 0xbf, 0xc3, 0xe2, 0xed, 0xf0, 0xff]) for _ in range(rnd.randrange(6))))
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, value binary")
    rows = df.select(
        "i",
        landing_loss("value").alias("loss"),
        payload_text("value").alias("text"),
        landed_text("value").alias("landed"),
        landed_text("value", keep_whitespace=True).alias("kept"),
        payload_length("value").alias("n"),
    ).collect()
    for r in rows:
        v = cases[r.i]
        assert r.loss == python_loss(v), (v, r.loss)
        if v is None:
            assert r.text is None and r.landed is None and r.n == 0
            continue
        text = v.decode("utf-8", "replace")
        assert r.text == text
        assert r.landed == (text.strip(LANDING_TRIM_CHARS) or None)
        assert r.kept == (text or None)
        assert r.n == len(v)
