"""Property: landing then reading back equals dropping NULLs, trimming U+0000..U+0020, empty as NULL."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landfall.functions.payload import LANDING_TRIM_CHARS
from landfall.session import fresh_folder
from landfall.sinks.csv import read_landed, write_csv

ALPHABET = st.sampled_from(list('ab ,"\\\n\r\t#\x00\x01é世\xa0'))
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=200)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_round_trip(spark, texts):
    out = fresh_folder(spark, "prop")
    write_csv(spark.createDataFrame([(t,) for t in texts], "value string"), out)
    got = sorted((r.value for r in read_landed(spark, out).collect()), key=repr)
    want = sorted(((t.strip(LANDING_TRIM_CHARS) or None) for t in texts if t is not None), key=repr)
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_round_trip_keeping_whitespace(spark, texts):
    out = fresh_folder(spark, "prop-ws")
    write_csv(spark.createDataFrame([(t,) for t in texts], "value string"), out, keep_whitespace=True)
    got = sorted((r.value for r in read_landed(spark, out, keep_whitespace=True).collect()), key=repr)
    # An all-blank text may come back as itself or as NULL; compare the rest exactly.
    def norm(v):
        return None if v is None or v.strip(LANDING_TRIM_CHARS) == "" else v

    want = sorted((norm(t) for t in texts if t is not None), key=repr)
    assert sorted((norm(v) for v in got), key=repr) == want
