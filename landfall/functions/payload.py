"""Payload bytes as text, and the form in which CSV landing stores them.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the CSV writer strips them from both ends of a
# field unless told to keep leading and trailing white space.
LANDING_TRIM_CHARS = "".join(chr(code) for code in range(0x00, 0x21))


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def payload_text(col: str | Column = "value") -> Column:
    """Payload bytes read as UTF-8; each maximal invalid subpart becomes U+FFFD.

    A plain cast to string does not validate, and ``decode`` raises on bad
    bytes; ``make_valid_utf8`` repairs without failing.  NULL stays NULL and
    nothing is trimmed.
    """
    return F.make_valid_utf8(_col(col).cast("string"))


def landed_text(col: str | Column = "value", *, keep_whitespace: bool = False) -> Column:
    """The text a default CSV landing reads back for a payload.

    UTF-8 with repairs, leading and trailing U+0000 to U+0020 removed (unless
    ``keep_whitespace``), and an empty result as NULL.
    """
    text = payload_text(col)
    if not keep_whitespace:
        text = F.trim(text, F.lit(LANDING_TRIM_CHARS))
    return F.when(text != F.lit(""), text)


def payload_length(col: str | Column = "value") -> Column:
    """Payload length in bytes; a tombstone counts 0."""
    return F.coalesce(F.octet_length(_col(col)), F.lit(0)).cast("bigint")


def landing_loss(col: str | Column = "value") -> Column:
    """How default CSV landing loses or changes a payload, or NULL if it lands unchanged.

    The first that applies: 'tombstone' (NULL payload, no row is written),
    'becomes_null' (empty after trimming), 'invalid_utf8' (bytes repaired),
    'trimmed' (characters removed at the ends).  Inner line breaks are kept.

    Only the first and last byte decide whether trimming changes anything
    (bytes up to 0x20 are the trimmed characters themselves, and an invalid
    byte becomes U+FFFD, which is kept), so the one full pass over a payload
    is the UTF-8 validity check; a payload that trims to nothing is all such
    bytes and therefore valid.
    """
    raw = _col(col)
    blank = F.lit(bytes([0x20]))
    edge = (F.substring(raw, 1, 1) <= blank) | (F.substring(raw, -1, 1) <= blank)
    valid = F.is_valid_utf8(raw.cast("string"))
    all_blank = F.trim(raw.cast("string"), F.lit(LANDING_TRIM_CHARS)) == F.lit("")
    return (
        F.when(raw.isNull(), F.lit("tombstone"))
        .when(F.octet_length(raw) == 0, F.lit("becomes_null"))
        .when(edge & all_blank, F.lit("becomes_null"))
        .when(~valid, F.lit("invalid_utf8"))
        .when(edge, F.lit("trimmed"))
    )
